"""Text, dictionary, nested-data and measurement operators.

Documents, dictionaries and readings built here are made up for the tests.
"""

import collections
import json
import math

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from paylens.operators import measures, nested, text
from paylens.plans import texts


def test_word_counts_example_and_case(spark):
    docs = spark.createDataFrame([(1, "Tú, tú niña_1"), (2, None), (3, "TÚ-tu ½ 3rd ٣٤ é")],
                                 "doc_id long, body string")
    got = {r.word: r["count"] for r in text.word_counts(docs, "body").collect()}
    want = collections.Counter(w for t in ["Tú, tú niña_1", "TÚ-tu ½ 3rd ٣٤ é"]
                               for w in brute.python_words(t))
    assert got == dict(want)
    assert got["tú"] == 3 and got["niña_1"] == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_word_counts_equal_python(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    rows = pq.read_table(f"{path}/text_files.parquet").to_pylist()
    want = collections.Counter(w for r in rows if r["body"] is not None
                               for w in brute.python_words(r["body"]))
    got = {r.word: r["count"] for r in texts.word_counts(spark, path).collect()}
    assert got == dict(want)


def test_word_index_groups_by_first_code_point(spark):
    counts = spark.createDataFrame([("zeta", 1), ("élan", 2), ("alpha", 3), ("apple", 1),
                                    ("_x", 1), ("9a", 1), ("ábc", 4)], "word string, count long")
    rows = text.word_index(counts).orderBy("letter", "position").collect()
    assert [(r.letter, r.position, r.word) for r in rows] == [
        ("9", 1, "9a"), ("_", 1, "_x"), ("a", 1, "alpha"), ("a", 2, "apple"),
        ("z", 1, "zeta"), ("á", 1, "ábc"), ("é", 1, "élan")]


def test_inversions_examples(spark):
    maps = spark.createDataFrame(
        [(1, 1, "a", "1"), (1, 2, "b", "2"), (1, 3, "c", "3"),
         (2, 1, "x", "apple"), (2, 2, "y", "banana"), (2, 3, "z", "banana"),
         (3, 1, "p", None), (3, 2, "q", None), (4, 1, "k", "Apple"), (4, 2, "m", "apple")],
        "map_id long, entry_no int, key string, value string")
    uniq = sorted(tuple(r) for r in text.invert_unique(maps).collect())
    assert uniq == [(1, "1", "a", False), (1, "2", "b", False), (1, "3", "c", False),
                    (2, None, None, True), (3, None, None, True),
                    (4, "Apple", "k", False), (4, "apple", "m", False)]
    multi = {(r.map_id, r.value): (r["keys"], r.n_keys) for r in text.invert_multi(maps).collect()}
    assert multi[(2, "banana")] == (["y", "z"], 2) and multi[(2, "apple")] == (["x"], 1)
    assert multi[(3, None)] == (["p", "q"], 2)
    tokens = {(r.map_id, r.word): r["count"] for r in text.value_token_counts(maps).collect()}
    assert tokens[(3, "none")] == 2 and tokens[(4, "apple")] == 2


def test_nested_split_example(spark):
    payload = json.dumps(["3.14", ["2.71", "bad"], {"a": "1.0", "b": "oops"}, ["5.5", ["9.9"]],
                          [100, None, "text", 1, 2, 3]])
    df = spark.createDataFrame([(1, payload), (2, '[1, 2'), (3, None)], "rec_id long, payload string")
    rows = nested.leaves(df).collect()
    numbers = sorted(r.number for r in rows if r.is_numeric)
    others = sorted((r.raw for r in rows if not r.is_numeric), key=str)
    assert numbers == sorted([3.14, 2.71, 1.0, 5.5, 100.0, 1.0, 2.0, 3.0, 9.9])
    assert others == sorted(["bad", "a", "b", "oops", None, "text"], key=str)
    assert {r.rec_id for r in rows} == {1}
    paths = {(r.path, r.kind): r.depth for r in rows}
    assert paths[("$[2].a", "key")] == 2 and paths[("$[3][1][0]", "value")] == 3


def test_python_float_reading(spark):
    # Made-up strings covering what float() accepts and rejects.
    cases = [" 42 ", "1e3", "1_000", "1__0", "_1", "1_", "NaN", "-inf", "+Infinity", "iNF",
             "0x1p3", "1d", "12,5", "", ".5", "5.", ".", "1e1_0", "٣.٥", " 7 ",
             "1.5e-3", "--1", "+.5e+2", "nan ", "infinit"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r[0] for r in df.select(nested.python_float(F.col("t"))).collect()]
    for c, g in zip(cases, got):
        want = brute._py_float(c)
        if want is None:
            assert g is None, c
        elif math.isnan(want):
            assert g is not None and math.isnan(g), c
        else:
            assert g == want, c


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nested_split_equals_python(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    recs = pq.read_table(f"{path}/nested_records.parquet").to_pylist()
    want = {(r[0], r[1], r[2]): r for rec in recs
            for r in brute.nested_leaves(rec["rec_id"], rec["payload"])}
    got = {(r[0], r[1], r[2]): tuple(r) for r in texts.nested_numeric_split(spark, path).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert (g[3], g[4], g[6]) == (w[3], w[4], w[6]), k
        if w[5] is None or math.isnan(w[5]):
            assert g[5] is None if w[5] is None else math.isnan(g[5])
        else:
            assert g[5] == w[5]


def test_bmi_examples(spark):
    rows = spark.createDataFrame(
        [(1, 74.0, 2.0), (2, 99.6, 2.0), (3, 119.6, 2.0), (4, 220.0, 2.0), (5, float("nan"), 1.7),
         (6, 70.0, None), (7, 70.0, 175.0), (8, 0.0, 1.7), (9, 99.6, 2.0)],
        "reading_id long, weight_kg double, height_m double")
    got = {r.reading_id: (r.valid, r.bmi, r.category)
           for r in measures.bmi_classify(rows).collect()}
    assert got[1] == (True, 18.5, "Normal weight")
    assert got[2] == (True, 24.9, "Overweight") and got[3] == (True, 29.9, "Obese")
    for k in (4, 5, 6, 7, 8):
        assert got[k] == (False, None, None)


def test_temperature_examples(spark):
    rows = spark.createDataFrame(
        [(1, 0.0, "C"), (2, 98.6, "f"), (3, 10.0, "K"), (4, 5.0, " C"), (5, None, "C"),
         (6, 273.15, "c"), (7, float("nan"), "F"), (8, 1.0, None)],
        "reading_id long, value double, unit string")
    got = {r.reading_id: (r.valid, r.celsius, r.fahrenheit, r.kelvin)
           for r in measures.temperature_convert(rows).collect()}
    assert got[1] == (True, 0.0, 32.0, 273.1)
    assert got[2] == (True, 37.0, 98.6, 310.1)
    assert got[6] == (True, 273.15, round(273.15 * 9 / 5 + 32, 1), round(273.15 + 273.15, 1))
    for k in (3, 4, 5, 7, 8):
        assert got[k] == (False, None, None, None)


_FLOAT_PIECES = ["", "+", "-", " ", "\t", "1", "0", "9", "_", ".", "e", "E", "5", "٣", "x",
                 "inf", "nan", "Infinity", "1_0", "2.5", "e-3", "d", ","]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.sampled_from(_FLOAT_PIECES), min_size=1, max_size=6)
                .map("".join), min_size=1, max_size=40))
def test_python_float_property(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(nested.python_float(F.col("t"))).collect()]
    for t, g in zip(texts, got):
        want = brute._py_float(t)
        if want is None:
            assert g is None, repr(t)
        elif math.isnan(want):
            assert g is not None and math.isnan(g), repr(t)
        else:
            assert g == want, repr(t)


def test_word_index_spreads_words_with_one_prefix(spark):
    words = spark.range(20_000).selectExpr("concat('prefix', lpad(id, 6, '0')) AS word", "id AS count")
    index = text.word_index(words)
    assert index.where("position <> count + 1 OR letter <> 'p'").isEmpty()
    sizes = [r["count"] for r in index.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 4 and max(sizes) < 6_000


def test_word_index_across_ranges_equals_python(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    rows = pq.read_table(f"{path}/text_files.parquet").to_pylist()
    counts = collections.Counter(w for r in rows if r["body"] is not None
                                 for w in brute.python_words(r["body"]))
    by_letter = collections.defaultdict(list)
    for w in counts:
        by_letter[w[0]].append(w)
    want = {w: (w[0], i + 1, counts[w]) for ws in by_letter.values()
            for i, w in enumerate(sorted(ws, key=lambda s: [ord(c) for c in s]))}
    got = text.word_index(texts.word_counts(spark, path)).collect()
    assert {r.word: (r.letter, r.position, r["count"]) for r in got} == want
