"""Operators that compare documents with each other or learn from them."""

import re
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paylens.llm import jobs, near, phrases, quality_net, toxicity


def plain_near(texts, threshold=0.8):
    """Class and number of links of each text, by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        size = min(5, len(words))
        sets[i] = {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} if words else set()
    links, root = defaultdict(int), {i: i for i in texts}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in combinations(sorted(texts), 2):
        small, large = sorted((len(sets[a]), len(sets[b])))
        if small and small >= threshold * large:
            both = len(sets[a] & sets[b])
            if both >= threshold * (small + large - both):
                links[a] += 1
                links[b] += 1
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {i: (top(i), links[i]) for i in texts}


def test_near_duplicates_match_all_pairs(spark, data_dir, documents, odd_texts, prose, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_TEXTS", 7)  # several blocks even for small groups
    base = prose(8, 150).split()
    copies = [" ".join(base[:k] + ["changed"] + base[k + 1:k + 90 + k]) for k in range(0, 60, 2)]
    docs = documents(odd_texts + copies + copies[:3] + [" ".join(base)])
    found = {r.doc_id: (r.class_id, r.n_links) for r in near.near_duplicates(docs).collect()}
    assert found == plain_near({r.doc_id: r.text for r in docs.collect()})
    docs = jobs.table(spark, f"{data_dir}/sf0.01", "documents")
    found = {r.doc_id: (r.class_id, r.n_links) for r in near.near_duplicates(docs).collect()}
    assert found == plain_near({r.doc_id: r.text for r in docs.collect()})
    assert near.near_duplicates(docs.limit(0)).count() == 0


def test_chains_of_texts_stay_in_small_groups(spark, documents, prose):
    words = prose(9, 400 * 10 + 200).split()
    chain = documents([" ".join(words[10 * k:10 * k + 200]) for k in range(400)])
    classes = near.signatures(chain, "doc_id", "text")
    met = defaultdict(set)
    for r in classes.collect():
        for band in enumerate(r.bands):
            met[band].add(r.id)
    candidates = {pair for ids in met.values() for pair in combinations(sorted(ids), 2)}
    sizes = near.candidate_groups(classes).groupBy("group").count().collect()
    assert sum(r["count"] * (r["count"] - 1) // 2 for r in sizes) < 4 * len(candidates)
    found = {r.doc_id: (r.class_id, r.n_links) for r in near.near_duplicates(chain).collect()}
    assert found == plain_near({r.doc_id: r.text for r in chain.collect()})


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(90, 95)], "a long, b long")
    found = {r.id: r.root for r in near.components(edges).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {95: 90}


def plain_overlap(docs, items, window=13):
    def words(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = defaultdict(set)
    sizes = set()
    for item, text in items:
        own = words(text)
        size = min(window, len(own))
        for k in range(len(own) - size + 1) if own else ():
            places[tuple(own[k:k + size])].add(str(item))
            sizes.add(size)
    out = {}
    for i, text in docs:
        own, hit, found = words(text), set(), set()
        for size in sizes:
            for k in range(len(own) - size + 1):
                if (w := tuple(own[k:k + size])) in places:
                    hit |= set(range(k, k + size))
                    found |= places[w]
        out[i] = len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)
    return out


def test_contamination_matches_a_plain_search(spark, data_dir, documents, odd_texts, prose):
    items = [(1, prose(20, 30)), (2, prose(21, 13)), (3, "Two words"), (4, None), (5, ""),
             (6, "the the the " * 8), (7, prose(20, 30)), (10, prose(22, 14) + " unseen")]
    passage = prose(20, 30).split()
    texts = odd_texts + [
        f"{prose(30, 50)} {' '.join(passage[3:16])} {prose(31, 9)}", " ".join(passage[:12]),
        f"x {prose(21, 13).upper()}! two, WORDS", "the " * 40, " ".join(passage[5:30] + passage[:20]),
        " ".join(reversed(passage)), f"{prose(22, 14)} end"]
    benchmark = spark.createDataFrame([(*i, "q", 3) for i in items],
                                      "item_id long, text string, term string, n long")
    for docs, tests in ((documents(texts), benchmark), (
            jobs.table(spark, f"{data_dir}/sf0.01", "documents"),
            jobs.table(spark, f"{data_dir}/sf0.01", "benchmark"))):
        found = {r.doc_id: (r.n_words, r.n_hit, list(r["items"]), r.contaminated)
                 for r in phrases.contamination(docs, tests).collect()}
        assert found == plain_overlap([(r.doc_id, r.text) for r in docs.collect()],
                                      [(r.item_id, r.text) for r in tests.collect()])
    turned = phrases.contamination(documents(texts), benchmark).where(
        F.col("doc_id") == len(texts) - 2).first()
    assert turned["near_items"] and not turned["items"]
    assert phrases.contamination(documents(texts), benchmark.limit(0)).count() == len(texts)
    assert phrases.contamination(documents(texts).limit(0), benchmark).count() == 0


def test_near_items_despite_unknown_and_repeated_words(spark, documents):
    words = [f"w{k}" for k in range(24)]
    items = [(1, " ".join(words[:12] + ["unseen"] + words[12:])), (2, "red fish blue fish"),
             (3, "red unseen")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents([" ".join(words), "blue fish red", "red fish"])
    found = {r.doc_id: (r.n_hit, list(r.near_items))
             for r in phrases.contamination(docs, benchmark).collect()}
    assert found == {0: (0, ["1"]), 1: (0, ["2"]), 2: (0, [])}


@pytest.mark.parametrize("job,label,least", [
    (jobs.toxicity_predictions, "toxic", 0.93), (jobs.quality_predictions, "quality", 0.94)])
def test_classifiers_on_the_held_out_fold(spark, data_dir, job, label, least):
    folder = f"{data_dir}/sf0.1"
    found = job(spark, folder)
    assert found.count() == jobs.table(spark, folder, "documents").count()
    right = found.join(jobs.table(spark, folder, "labels"), "doc_id").where("held_out").agg(
        F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
    assert right > least


def test_classifiers_score_odd_texts(documents, odd_texts, spark):
    docs = documents(odd_texts)
    for labels in ([], [(i, i % 2, i % 2) for i in range(15)], [(1, None, None)]):
        labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
        for column in (toxicity.toxicity_score(toxicity.train(docs, labels)),
                       quality_net.quality_score(quality_net.train(docs, labels))):
            assert all(0 <= r.s <= 1 for r in docs.select(column.alias("s")).collect())


def test_pipeline_keeps_clean_documents_once(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = jobs.table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
        assert 0.6 * docs.count() < after.count() <= docs.count(), name
    final = corpus_pipeline.run(spark, folder)
    assert final.columns == ["doc_id", "n_tokens", "ids"]
    assert final.select("doc_id").distinct().count() == final.count()


def test_pipeline_rows_with_missing_and_repeated_ids(spark, prose, tmp_path):
    copied, other, single, passage, clean = (prose(seed, 60) for seed in range(40, 45))
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")

    def kept(stage, rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        return sorted((tuple(r) for r in stage(spark, docs, str(tmp_path)).collect()), key=str)

    left = [(1, copied), (3, single), (3, single), (4, None), (None, copied), (None, None)]
    assert kept(corpus_pipeline.drop_near_duplicates, [*left, (2, copied), (2, other)]) == sorted(left, key=str)
    left = [(1, clean), (None, passage), (None, None), (4, None)]
    assert kept(corpus_pipeline.drop_contaminated, [*left, (5, passage), (5, clean)]) == sorted(left, key=str)
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_contaminated):
        assert kept(stage, []) == []
