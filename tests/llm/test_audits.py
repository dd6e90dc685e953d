"""Filter orders, dataset manifests and languages, against plain statements of the same rules."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens.llm import filter_audit, jobs, language, merkle


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def plain_failures(rows):
    first = {}
    for r in rows:
        if r["doc_id"] is not None:
            text = r["text"] or ""
            first[text] = min(first.get(text, r["doc_id"]), r["doc_id"])
    for r in rows:
        text = r["text"] or ""
        own = words(text)
        yield r, "".join(name for name, fails in (
            ("A", len(own) < 200), ("B", 100 * len(set(own)) < 50 * len(own)),
            ("C", 100 * len(re.findall("[A-Z]", text)) > 2 * len(text)),
            ("D", re.search(r"[#$%&*|]", text)),
            ("E", r["doc_id"] is not None and r["doc_id"] > first[text])) if fails)


def plain_audit(docs, labels):
    """Apply the filters one after another, in all orders."""
    good, toxic = ({r["doc_id"] for r in labels if r[c] == 1} - {None} for c in ("quality", "toxic"))
    parts = defaultdict(list)
    for r, fails in plain_failures(docs):
        parts[r["source"] or ""].append((r["doc_id"], fails))
    out = {}
    for part, rows in parts.items():
        fair = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, name in enumerate(order, 1):
                lost = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                fair[name] += len(lost)
                out[part, order, step] = [
                    len(left), len(lost), sum(name in f for _, f in rows) - len(lost),
                    sum(f == name for _, f in rows), sum(i in good for i, _ in lost),
                    sum(i in toxic for i, _ in lost)]
        for (own, order, step), row in out.items():
            if own == part:
                row.append(fair[order[step - 1]])
    return out


def audited(df):
    rows = df.collect()
    out = {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails,
                                             r.good_lost, r.toxic_lost, r.shapley] for r in rows}
    assert len(out) == len(rows)
    return out


def test_filter_orders_match_plain_filtering(spark, data_dir, odd_texts):
    for folder in ("sf0.01", "odd"):
        path = f"{data_dir}/{folder}"
        docs, labels = (jobs.table(spark, path, t).collect() for t in ("documents", "labels"))
        assert audited(jobs.filter_interactions(spark, path)) == plain_audit(docs, labels)
    texts = [*odd_texts, "A B C " * 80, "a#b " * 300, None, "word"]
    rows = [(i if i != 4 else None, t, ("x", None, "")[i % 3], 7) for i, t in enumerate(texts)]
    rows += rows[:6]  # repeated rows
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, fails int")
    labels = spark.createDataFrame([(0, 1, None), (1, 0, 1), (None, 1, 1), (0, 0, 0), (15, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    assert audited(filter_audit.audit_filters(docs, labels)) == plain_audit(
        docs.collect(), labels.collect())
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0


def test_diagram_shares_nodes_and_visits_every_order():
    counts = np.arange(24).reshape(8, 3) // 12  # only the highest bit matters
    diagram = filter_audit.FailureDiagram(counts, "ABC")
    assert [len(level) for level in diagram.levels] == [1, 1, 1]
    seen = {tuple(diagram.order)}
    for level in filter_audit.adjacent_swaps(3):
        diagram.swap(level)
        seen.add(tuple(diagram.order))
        assert (diagram.root.weight == counts.sum(axis=0)).all()
    assert len(seen) == 6


def digest(*values):
    return hashlib.sha256("".join(values).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_root(level, place=None):
    """Root of a list of digests, and what stands beside one of them on the way."""
    beside = []
    while len(level) > 1:
        if place is not None:
            first = place // 8 * 8
            beside += [d for i, d in enumerate(level[first:first + 8], first) if i != place]
            place //= 8
        level = [digest(*level[i:i + 8]) for i in range(0, len(level), 8)]
    return level[0], beside


def plain_manifest(rows):
    """``doc_id: leaf, subroot, root, proof digest, root with the altered text`` by brute force."""
    columns = ("doc_id", "source", "lang", "n_chars", "text")
    groups = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["doc_id"]):
        groups[r["lang"]].append([r[c] for c in columns])
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    leaves = {n: [leaf(r) for r in groups[n]] for n in names}
    subroots = [plain_root(leaves[n])[0] for n in names]
    out = {}
    for g, name in enumerate(names):
        root, above = plain_root(subroots, g)
        for place, row in enumerate(groups[name]):
            _, beside = plain_root(leaves[name], place)
            found = list(row)
            if zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[4] is not None:
                found[4] = re.sub("[A-Z]", lambda m: m[0].lower(), row[4])
            changed = [*leaves[name]]
            changed[place] = leaf(found)
            changed = [*subroots[:g], plain_root(changed)[0], *subroots[g + 1:]]
            out[row[0]] = (leaves[name][place], subroots[g], root, digest(*beside, *above),
                           plain_root(changed)[0])
    return out


@pytest.mark.parametrize("levels", [1, 4])
def test_manifest_matches_plain_trees(spark, data_dir, odd_texts, monkeypatch, levels):
    whole = merkle.manifest  # with one level a task, there are several layers of blocks
    monkeypatch.setattr(merkle, "manifest", lambda *a, **b: whole(*a, **b, levels=levels))
    made = spark.createDataFrame(
        [(i, t, None if i < 9 else f"l{i % 11}", None, i) for i, t in enumerate(odd_texts * 3)],
        "doc_id long, text string, lang string, source string, n_chars long")
    odd = jobs.table(spark, f"{data_dir}/odd", "documents").where("doc_id < 300")
    for name, docs in (("made", made), ("odd", odd)):
        monkeypatch.setattr(jobs, "table", lambda *_, docs=docs: docs)
        found = jobs.tamper_check(spark, "").collect()
        assert {r.doc_id: tuple(r)[1:6] for r in found} == plain_manifest(docs.collect()), name
        assert len(found) == docs.count()
        assert all(r.verified == (r.folded_root == r.root) for r in found)
    assert {r.verified for r in found} == {True, False}


def test_manifest_of_repeated_and_missing_keys(spark):
    rows = [(None, "a"), (None, "a"), (3, "b"), (3, "b"), (3, None)]
    docs = spark.createDataFrame([(k, t, None, "x") for k, t in rows],
                                 "doc_id long, text string, lang string, root string")
    found = merkle.manifest(docs, ["doc_id", "text"]).collect()
    assert len(found) == 5 and all(r.verified for r in found)
    assert len({r.root for r in found}) == 1
    assert merkle.manifest(docs.limit(0), ["text"]).count() == 0
    single = merkle.manifest(docs.limit(1), ["text"]).first()
    assert single.leaf == single.subroot == single.root and not single.left


def test_languages_of_the_held_out_fold(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    found = jobs.language_predictions(spark, folder)
    docs = jobs.table(spark, folder, "documents")
    assert found.count() == docs.count()
    right = found.join(docs, "doc_id").where("held_out AND lang IS NOT NULL").agg(
        F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97


def test_odd_texts_and_few_languages(documents, odd_texts, spark):
    docs = documents(odd_texts)
    for langs in ([None], ["en"], ["en", "de"], [f"l{i}" for i in range(9)]):
        tagged = docs.withColumn("lang", F.element_at(F.array(*map(F.lit, langs)).cast("array<string>"),
                                                      (F.col("doc_id") % len(langs) + 1).cast("int")))
        model = language.train(tagged)
        found = docs.select("text", language.language(model).alias("f")).select("text", "f.*").collect()
        assert len(found) == len(odd_texts)
        for r in found:
            none = not any(c.isalpha() for c in r.text or "") or langs == [None]
            assert (r.lang == "und") == none and 0 <= r.score <= 1
    assert docs.limit(0).select(language.language(model)).count() == 0


@pytest.mark.parametrize("n", [2, 4, 5, 6, 40])
def test_codewords_stay_apart(n):
    code = language.codewords(n)
    apart = [(code[a] != code[b]).sum() for a in range(n) for b in range(a)]
    assert min(apart) >= max(1, code.shape[1] // 4)
    assert all(len(set(column)) == 2 for column in code.T)
