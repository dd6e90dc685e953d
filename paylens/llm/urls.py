"""Host reputation from labelled pages, and URL filtering by rules and reputation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.storage import attach, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Verdicts by host and start of path; the longest fitting rule wins.
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
         ("com/fr/", "allow"), ("com/de/", "block"))
#: Public suffixes of two labels, under which a registered domain has three.
LONG_SUFFIXES = ("ac.uk", "co.jp", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.mx",
                 "gov.uk", "org.uk")
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: str = "url") -> list[Column]:
    """``host`` (A-Z in lower case) and ``path``; both empty without a ``://``."""
    whole = F.coalesce(F.col(url), F.lit(""))
    return [F.translate(F.regexp_extract(whole, URL, 1), UPPER, LOWER).alias("host"),
            F.regexp_extract(whole, URL, 2).alias("path")]


def matching_rule(rules: tuple[tuple[str, str], ...] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; null if none does."""
    rule = verdict = F.lit(None).cast("string")
    for text, said in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, start = text.partition("/")
        fits = (((F.col("host") == domain) | F.col("host").endswith(f".{domain}"))
                & F.col("path").startswith(slash + start))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, said).otherwise(verdict)
    return rule, verdict


def _strength(groups: DataFrame, most: float = 1e4) -> float:
    """Pseudo-count of the beta prior, from how far groups stray from their parent's mean.

    The method of moments for a beta-binomial: more spread than coin tosses
    would give means a weaker prior.  ``groups`` has ``n, bad, mean``.
    """
    toss = F.col("mean") * (1 - F.col("mean"))
    spread, even, pairs = groups.where("n > 0").agg(
        F.sum(F.pow(F.col("bad") - F.col("n") * F.col("mean"), 2)), F.sum(F.col("n") * toss),
        F.sum(F.col("n") * (F.col("n") - 1) * toss)).first()
    excess = ((spread or 0) - (even or 0)) / pairs if pairs else 0
    return min(most, max(1.0, 1 / excess - 1)) if excess > 0 else most


def host_reputation(pages: DataFrame, bad: str = "bad", deviations: float = 1.645) -> DataFrame:
    """Posterior rate of bad pages per host: ``host, n, mean, low, high``.

    ``pages`` has ``host`` and a 0/1 (or null: unlabelled) column ``bad``.  The
    rate of a public suffix is shrunk to the overall rate, that of a registered
    domain to its suffix, that of a host to its domain; each level's beta prior
    is as strong as the data say.  A host without labels gets its domain's rate
    with the prior's width.  ``low`` and ``high`` lie ``deviations`` standard
    deviations of the posterior from its mean.  Only one row per level reaches
    the driver.
    """
    labels = F.split("host", r"\.")
    tail = F.substring_index("host", ".", -2)
    hosts = stored(
        pages.groupBy("host").agg(F.count(bad).alias("n"),
                                  F.coalesce(F.sum(bad), F.lit(0)).alias("bad"))
        .withColumn("suffix", F.when(tail.isin(*LONG_SUFFIXES), tail)
                    .otherwise(F.element_at(labels, -1)))
        .withColumn("domain", F.when(tail.isin(*LONG_SUFFIXES), F.substring_index("host", ".", -3))
                    .otherwise(tail)), "hosts")
    n, bad_pages = hosts.agg(F.sum("n"), F.sum("bad")).first()
    mean = F.lit(((bad_pages or 0) + 0.5) / ((n or 0) + 1))
    parents = None
    for level, above in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        keys = [level, above] if above else [level]
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        groups = (attach(groups, parents, [above]) if above else groups.withColumn("mean", mean))
        groups = stored(groups, level)
        strength = _strength(groups)
        a = F.col("bad") + strength * F.col("mean")
        total = F.col("n") + strength
        found = groups.withColumn("rate", a / total).withColumn("total", total)
        parents = stored(found.select(level, F.col("rate").alias("mean")), f"{level}-rates")
    width = deviations * F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("total") + 1))
    return stored(found.select(
        "host", "n", F.col("rate").alias("mean"),
        F.greatest(F.col("rate") - width, F.lit(0.0)).alias("low"),
        F.least(F.col("rate") + width, F.lit(1.0)).alias("high")), "reputation")


def judge_urls(pages: DataFrame, most_bad: float = 0.25, key: str = "page_id", url: str = "url",
               bad: str = "bad", rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``key, host, path, rule, verdict, bad_rate, bad_low`` for every row.

    A url that no rule fits is blocked when the lower posterior bound of its
    host's rate of bad pages exceeds ``most_bad``.  A null url, or one without
    ``://``, has an empty host and path, and shares the reputation of such urls.
    """
    rows = pages.select(F.col(key), *host_and_path(url), F.col(bad).alias("bad"))
    rule, verdict = matching_rule(rules)
    return attach(rows, host_reputation(rows), ["host"]).select(
        key, "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(F.col("low") > most_bad, "block").otherwise("allow"))
        .alias("verdict"), F.col("mean").alias("bad_rate"), F.col("low").alias("bad_low"))
