"""Secret scanning: fixed patterns, and formats learned from the secrets they find.

Credentials found by pattern are labelled strings.  Their prefix tree is folded
into a probabilistic automaton by merging states whose counts are statistically
compatible (the ALERGIA method); a second automaton is learned from ordinary
strings.  Every other string of a text is then scored by how much likelier its
format is under the first.
"""

from __future__ import annotations

import math
import re
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.storage import stored

ASSIGNMENT = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS_ID = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{6,}")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "learned")

Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """``start, end, kind`` of the secrets that the fixed patterns find, in order."""
    found, lowered = [], text.lower()
    if any(name in lowered for name in NAMES):
        found += [(m.start(), m.end(), "assign") for m in ASSIGNMENT.finditer(text)
                  if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), m.end(), "access") for m in ACCESS_ID.finditer(text)
              if m.end() - m.start() >= 20]
    found += [(*m.span(), "hex") for m in HEX_RUN.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def other_spans(text: str, found: list[Span]) -> list[tuple[int, int]]:
    """Where the candidates stand that touch no span of ``found``."""
    spans = [m.span() for m in CANDIDATE.finditer(text)]
    ends, touched = [end for _, end in spans], set()
    for start, end, _ in found:
        k = bisect_right(ends, start)
        while k < len(spans) and spans[k][0] < end:
            touched.add(k)
            k += 1
    return [span for k, span in enumerate(spans) if k not in touched]


_CLASS = {ord(c): s for chars, s in (("0123456789", "0"), ("abcdef", "a"), ("ghijklmnopqrstuvwxyz", "g"),
                                ("ABCDEF", "A"), ("GHIJKLMNOPQRSTUVWXYZ", "G")) for c in chars}
SYMBOLS = 12  # the five classes, six punctuation marks and the end


def shape(value: str) -> str:
    """Digits, hex letters and other letters as one symbol each; punctuation as it is."""
    return value.translate(_CLASS)


class FormatAutomaton:
    """A probabilistic automaton over shapes, inferred from examples.

    ``confidence`` is the risk of keeping two states of the same source apart.
    """

    def __init__(self, values: list[str], confidence: float = 0.05):
        self.arrive, self.end, self.next = [0], [0], [{}]
        for shaped, times in sorted(Counter(map(shape, values)).items()):
            state = 0
            self.arrive[0] += times
            for symbol in shaped:
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.arrive.append(0)
                    self.end.append(0)
                    self.next.append({})
                state = self.next[state][symbol]
                self.arrive[state] += times
            self.end[state] += times
        self.bound = math.sqrt(0.5 * math.log(2 / confidence))
        self._merge_states()

    def _differ(self, x: int, n: int, y: int, m: int) -> bool:
        """Hoeffding's test on two shares."""
        return bool(n and m) and abs(x / n - y / m) > self.bound * (n ** -0.5 + m ** -0.5)

    def _compatible(self, a: int, b: int) -> bool:
        stack = [(a, b)]
        while stack:
            a, b = stack.pop()
            n, m = self.arrive[a], self.arrive[b]
            if self._differ(self.end[a], n, self.end[b], m):
                return False
            for symbol in self.next[a].keys() | self.next[b].keys():
                x, y = self.next[a].get(symbol), self.next[b].get(symbol)
                if self._differ(self.arrive[x] if x is not None else 0, n,
                                self.arrive[y] if y is not None else 0, m):
                    return False
                if x is not None and y is not None:
                    stack.append((x, y))
        return True

    def _merge_states(self) -> None:
        """Fold each frontier state into the first settled one it agrees with, else settle it."""
        settled, queue = [0], [(0, s) for s in sorted(self.next[0])]
        own = {0}
        while queue:
            parent, symbol = queue.pop(0)
            state = self.next[parent][symbol]
            if state in own:
                continue
            match = next((s for s in settled if self._compatible(s, state)), None)
            if match is None:
                settled.append(state)
                own.add(state)
                queue += [(state, s) for s in sorted(self.next[state])]
                continue
            self.next[parent][symbol] = match
            stack = [(match, state)]
            while stack:  # the folded state is the root of a tree
                a, b = stack.pop()
                self.arrive[a] += self.arrive[b]
                self.end[a] += self.end[b]
                for s, child in self.next[b].items():
                    if s in self.next[a]:
                        stack.append((self.next[a][s], child))
                    else:
                        self.next[a][s] = child
                        if a in own:
                            queue.append((a, s))

    def score(self, value: str) -> float:
        """Mean log-likelihood of a symbol of ``value``, its end included."""
        state, total = 0, 0.0
        for symbol in shape(value):
            onward = self.next[state].get(symbol) if state is not None else None
            if onward is None:
                total -= math.log(SYMBOLS * (1 + (self.arrive[state] if state is not None else 0)))
                state = None
                continue
            # A merged state is reached over many edges: weigh this edge by the shares stored.
            total += math.log(self.shares[state][symbol])
            state = onward
        last = self.shares[state].get("", 1e-4) if state is not None else 1e-4
        return (total + math.log(last)) / (len(value) + 1)

    def fit_shares(self, values: list[str]) -> FormatAutomaton:
        """Count how often the examples take each edge of the merged automaton."""
        counts = [Counter() for _ in self.next]
        for value in values:
            state = 0
            for symbol in shape(value):
                counts[state][symbol] += 1
                state = self.next[state][symbol]
            counts[state][""] += 1
        self.shares = [{s: (c[s] + 0.1) / (sum(c.values()) + 0.1 * SYMBOLS)
                        for s in {*c, *self.next[i], ""}} for i, c in enumerate(counts)]
        return self


def labelled_strings(df: DataFrame, text: str = "text", each: int = 1500, longest: int = 128
                     ) -> DataFrame:
    """``label, value``: candidates of all texts, at most ``each`` distinct ones per group.

    Label 1 are credentials that the patterns find, 0 all other candidates; each
    label has a group of values under 16 characters and one of longer ones.
    Which are kept depends on a hash of the string, so copies of a text do not
    count twice and every part of the corpus has its chance.  Values over
    ``longest`` characters are scored but not learned from: folding them into an
    automaton takes time with the square of their length.
    """
    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list[dict[str, int]] = [{} for _ in range(4)]
        limit = [1 << 32] * 4

        def keep(label: int, values: set[str]) -> None:
            for value in values:
                group, place = 2 * label + (len(value) >= 16), zlib.crc32(value.encode())
                if place < limit[group] and len(value) <= longest:
                    own = kept[group]
                    own[value] = place
                    if len(own) > 2 * each:
                        least = sorted(own.items(), key=lambda x: (x[1], x[0]))[:each]
                        kept[group], limit[group] = dict(least), least[-1][1] + 1

        for batch in batches:
            for value in batch["text"]:
                value = value or ""
                found = pattern_spans(value)
                keep(1, {ASSIGNMENT.fullmatch(value[a:b])[2] if kind == "assign" else value[a:b]
                         for a, b, kind in found})
                keep(0, {value[a:b] for a, b in other_spans(value, found)} if found
                     else set(CANDIDATE.findall(value)))
        yield pd.DataFrame([(group, v, h) for group, own in enumerate(kept) for v, h in own.items()],
                           columns=["group", "value", "hash"])

    found = stored(df.select(F.col(text).cast("string").alias("text")).mapInPandas(
        pick, "group int, value string, hash long").distinct(), "strings")
    parts = [found.where(F.col("group") == group).orderBy("hash", "value").limit(each)
             for group in range(4)]
    return reduce(DataFrame.unionByName, parts).select(
        F.floor(F.col("group") / 2).cast("int").alias("label"), "value")


class SecretScanner:
    """Finds secrets by pattern, and by format as learned from ``labelled_strings``.

    Without examples of both labels only the patterns apply.  A format counts as
    a secret's when it is likelier by ``margin`` a character and by ``evidence``
    in all, both as natural logarithms: short strings need a telling format.
    """

    def __init__(self, examples: list[tuple[int, str]], margin: float = 1.0, evidence: float = 12.0):
        secret = sorted(v for label, v in examples if label)
        # Any ordinary string may also stand in capitals, as in headings.
        plain = sorted(w for label, v in examples if not label for w in (v, v.upper()))
        self.margin, self.evidence = margin, evidence
        self.known: dict[str, bool] = {}
        self.models = [FormatAutomaton(v).fit_shares(v) for v in (secret, plain)] \
            if secret and plain else None

    def suspicious(self, value: str) -> bool:
        """Whether a candidate has the format of a secret; the answer depends on its shape alone."""
        shaped = shape(value)
        if shaped not in self.known:
            if len(self.known) > 200_000:
                self.known.clear()
            secret, plain = self.models
            more = secret.score(value) - plain.score(value)
            self.known[shaped] = more > self.margin and more * (len(value) + 1) > self.evidence
        return self.known[shaped]

    def spans(self, text: str | None) -> tuple[list[Span], list[Span]]:
        """Spans of the patterns, and those of strings that only the learned format marks."""
        text = text or ""
        base = pattern_spans(text)
        marked = {v for v in set(CANDIDATE.findall(text)) if self.suspicious(v)} if self.models else ()
        return base, [(a, b, "learned") for a, b in other_spans(text, base)
                      if text[a:b] in marked] if marked else []


def learn_scanner(df: DataFrame, text: str = "text", each: int = 1500) -> SecretScanner:
    """Train on a sample of at most ``each`` strings per group, taken from all of ``df``."""
    return SecretScanner([tuple(r) for r in labelled_strings(df, text, each).collect()])


def secret_spans(scanner: SecretScanner, text: str | Column = "text") -> Column:
    """``array<struct<start, end, kind>>`` of each text, in code points, ends exclusive.

    Empty and null texts have none.
    """
    @F.pandas_udf("array<struct<start: long, end: long, kind: string>>")
    def spans(texts: pd.Series) -> pd.Series:
        def all_of(value):
            base, more = scanner.spans(value)
            return [{"start": s, "end": e, "kind": k}
                    for s, e, k in sorted(base + more, key=lambda x: (x[0], KINDS.index(x[2])))]
        return texts.map(all_of)
    return spans(text)


def redact(scanner: SecretScanner, text: str | Column = "text", mask: str = "[SECRET]") -> Column:
    """The text with every secret replaced by ``mask``; null stays null."""
    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        def clean(value):
            if value is None:
                return None
            base, more = scanner.spans(value)
            out, done = [], 0
            for start, end, _ in sorted(base + more):
                if end > done:
                    out += [value[done:start], mask] if start >= done else []
                    done = end
            return "".join(out) + value[done:]
        return texts.map(clean)
    return redacted(text)


def scan_documents(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, spans`` with the secrets of every row, after learning from all of ``df``."""
    return df.select(F.col(key), secret_spans(learn_scanner(df, text), F.col(text).cast("string"))
                     .alias("spans"))
