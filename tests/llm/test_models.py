"""Quality, language and neighbour search: held-out accuracy, recall against brute force, odd rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import languages, neighbours, quality
from tidewater.session import table

ODD = [(1, None), (2, ""), (3, "123 ... !"), (4, "ж"), (5, "word " * 50_000), (5, "word " * 50_000), (None, "the"), (6, "\n")]


@pytest.fixture(scope="module")
def odd_rows(spark):
    return spark.createDataFrame([(*r, 1.0, "x") for r in ODD], "doc_id long, text string, score double, lang_pred string")


def test_quality_on_held_out_documents(spark, sf0001):
    tables = os.path.join(os.path.dirname(sf0001), "sf0.01")
    rows = quality.run_quality_scores(spark, tables).join(table(spark, tables, "labels"), "doc_id") \
        .groupBy("held_out", "quality").agg(F.avg("predicted").alias("kept")).collect()
    kept = {(r.held_out, r.quality): r.kept for r in rows}
    assert kept[True, 1] >= 0.97 and kept[True, 0] <= 0.4


def test_quality_of_odd_rows(odd_rows):
    texts = ["A plain sentence about the harbour, number %d." % i for i in range(400)] + ["BUY!! NOW!! %d!!" % i for i in range(400)]
    model = quality.fit_quality(texts, [1] * 400 + [0] * 400)
    found = quality.score_quality(odd_rows, model).collect()
    assert len(found) == len(ODD) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    assert len({r.score for r in found if r.doc_id in (1, 2)}) == 1
    assert model.score("Another plain sentence about the harbour.") > 0.5 > model.score("BUY!! BUY!! NOW!!")
    assert quality.fit_quality([], []).score("a") == 0.5


def test_quality_is_learned_from_whole_texts(spark):
    opening = "The same opening stands before every text. " * 500
    texts = {1: opening + "A plain sentence about the harbour. " * 800, 0: opening + "BUY!! NOW!! CHEAP!! " * 1400}
    rows = [(i, f"{texts[i // 2 % 2]}{i}", i // 2 % 2) for i in range(80)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train_quality(frame.drop("quality"), frame.drop("text"))
    assert model.score(texts[1]) > 0.9 and model.score(texts[0]) < 0.1


def test_language_on_held_out_documents(spark, sf0001):
    tables = os.path.join(os.path.dirname(sf0001), "sf0.01")
    found = languages.run_languages(spark, tables).join(table(spark, tables, "documents"), "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] >= 0.95


def test_language_of_odd_rows(odd_rows):
    samples = {"xx": "aba cada", "yy": "oro poto", "zz": "жук шум"}
    known = [(f"{words} {i}", lang) for lang, words in samples.items() for i in range(30)]
    model = languages.fit_languages(np.stack([languages.ngram_features(t) for t, _ in known]), [lang for _, lang in known])
    found = languages.identify_languages(odd_rows, model).collect()
    assert len(found) == len(ODD)
    assert {(r.doc_id, r.lang_pred == "und") for r in found} == {(1, True), (2, True), (3, True), (4, False), (5, False), (None, False), (6, True)}
    best, score = model.predict(np.stack([languages.ngram_features(t) for t in samples.values()]))
    assert [model.languages[i] for i in best] == list(samples) and (score > 0.5).all()
    nothing = languages.fit_languages(np.zeros((0, languages.BUCKETS)), [])
    assert {r.lang_pred for r in languages.identify_languages(odd_rows, nothing).collect()} == {"und"}


def test_codewords_are_apart():
    for n in (1, 2, 3, 4, 40):
        code = languages.codewords(n)
        distances = (code[:, None] != code).sum(axis=2)[~np.eye(n, dtype=bool)]
        assert n == 1 or distances.min() >= 3


def brute_neighbours(vectors, query, k):
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in vectors.items()}
    return sorted((-float(unit[query] @ v), i) for i, v in unit.items() if i != query)[:k]


def test_neighbour_recall_and_scores(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 24))
    vectors = {i: (centres[i % 30] + 0.4 * rng.normal(size=24)).tolist() for i in range(3000)}
    frame = spark.createDataFrame([(i, v) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(frame, F.col("id") % 50 == 0).collect()
    hits = 0
    for query in range(0, 3000, 50):
        best = brute_neighbours(vectors, query, 5)
        rows = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5] and [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)
        hits += len({r.vec_id for r in rows} & {i for _, i in best})
    assert hits >= 0.9 * 5 * 60


def test_neighbours_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (7, [2.0, 0.0]), (3, [1.0, 0.0]), (4, [0.0, 1e-200]), (4, [0.0, 1e-200]), (50, [-1e200, 0.0]), (5, None), (6, []),
            (8, [0.0, 0.0]), (9, [None, 1.0]), (10, [nan, 1.0]), (11, [inf, 1.0]), (None, [1.0, 1.0]), (12, [1.0]), (100, None)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, rank int")
    found = neighbours.nearest_neighbours(frame, F.col("id") % 50 == 0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [
        (0, 3, 1), (0, 7, 1), (0, 4, 0), (0, 50, -1), (50, 4, 0), (50, 0, -1), (50, 3, -1), (50, 7, -1)]
    assert neighbours.nearest_neighbours(frame.limit(0), F.col("id") % 50 == 0).count() == 0


def test_probing_finds_every_code_within_the_radius():
    rng = np.random.default_rng(4)
    codes = rng.integers(0, 256, (2000, 3), dtype=np.uint8)
    tables = neighbours.SubstringTables(codes)
    for radius in range(25):
        expected = np.flatnonzero(np.bitwise_count(codes ^ codes[0]).sum(axis=1) <= radius)
        assert tables.within(codes[0], radius).tolist() == expected.tolist()


def test_bitmaps_mark_the_rows_near_each_value():
    codes = np.random.default_rng(6).integers(0, 256, (77, 2), dtype=np.uint8)
    tables = neighbours.SubstringTables(codes)
    for distance in (0, 2, 8):
        near = np.bitwise_count(codes.T[:, None] ^ np.arange(256, dtype=np.uint8)[:, None]) <= distance
        assert (np.unpackbits(tables.near_rows(distance), axis=2, count=77) == near).all()
