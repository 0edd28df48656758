"""Operators over whole tables against brute force, on small rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import bpe, neighbours, quality_rules
from strata.llm.near_duplicates import connected_components, near_duplicates
from strata.llm.neighbours import nearest_neighbours
from strata.llm.sharding import assign_shards


def plain_groups(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in texts}
    for i in texts:
        for j in texts:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = {k: min(a, b) if g in (a, b) else g for k, g in group.items()}
    return group


def test_near_duplicates_match_all_pairs(spark):
    pick = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    texts = dict(enumerate([None, "", "  ", "one", "One", "a b c d e", "A B c d e", "a b c d f"]))
    for _ in range(6):
        base = pick.choices(words, k=80)
        for _ in range(12):  # chains of copies, some of them too far from the first
            texts[len(texts)] = " ".join(base)
            if pick.random() < 0.7:
                base = [*base]
                base[pick.randrange(80)] = pick.choice(words)
    df = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, component_id int")
    rows = near_duplicates(df).collect()
    assert {r.doc_id: r.component_id for r in rows} == plain_groups(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_near_duplicates_of_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_nearest_neighbours(spark):
    vectors = np.random.default_rng(3).standard_normal((600, 16)).astype(np.float32)
    vectors[5] = vectors[6]  # a tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(df, df.where("vec_id % 20 = 0"), 10).toPandas()
    exact = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = exact[query].copy()
        scores[query] = -np.inf
        best = np.lexsort((np.arange(600), -scores))[:10]
        hits += len({*best} & {*own.vec_id})
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and np.allclose(own.score, scores[own.vec_id])
    assert found.query_id.nunique() == 30 and hits >= 0.9 * 300


def test_one_block_of_queries_is_searched_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "INDEX_BLOCK", 50)
    df = spark.range(400).selectExpr("id AS vec_id", "array(sin(id), cos(id), 1D) AS embedding")
    found = nearest_neighbours(df, df.where("vec_id % 20 = 0"), 5)
    assert "hashpartitioning(block" in found._jdf.queryExecution().optimizedPlan().toString() + found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 100


def test_fewer_neighbours_than_asked_for(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.0]), (2, [0.5, 0.0])], "vec_id long, embedding array<double>")
    assert [(r.vec_id, r.score) for r in nearest_neighbours(df, df.where("vec_id = 0"), 20).orderBy("rank").collect()] == [(1, 0.5), (2, 0.5)]


def test_shards_are_even_and_gapless(spark):
    # A third of the rows have one text.
    df = spark.range(3000).withColumn("text", F.when(F.col("id") % 3 == 0, "copy").otherwise(F.concat(F.lit("t"), F.repeat(F.lit("x"), (F.col("id") / 2 % 50).cast("int")), (F.col("id") / 2).cast("long"))))
    sizes = {"bytes": F.octet_length("text"), "rows": F.lit(1)}
    found = assign_shards(df, 8, sizes, F.col("text"), ("bytes", "rows"), doc_id="id").toPandas()
    assert len(found) == 3000
    by = found.groupby("shard")
    assert by.bytes.sum().max() < 1.05 * by.bytes.sum().mean() and by.size().max() < 1.05 * by.size().mean()
    assert all(sorted(s.slot) == list(range(len(s))) for _, s in by)


def test_shards_of_no_documents(spark):
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string"), 4, {"rows": F.lit(1)}, F.col("text"), ("rows",)).count() == 0


@pytest.mark.parametrize("label", [0, 1])
def test_one_label_gives_a_constant_score(spark, label):
    model = quality_rules.fit_rules(spark.createDataFrame([(0.5, label)] * 3 + [(0.1, None)], "x double, label int"))
    assert not model.rules and (model.constant > 0) == bool(label)


def test_rules_hold_on_new_texts(spark):
    good = lambda i: "the town had a good day and so it was %d times " % i * (i % 7 + 1)
    bad = lambda i: "BUY!! NOW$$ %d### " % i * (i % 7 + 1)
    docs = spark.createDataFrame([(i, (good if i % 2 else bad)(i), "s") for i in range(400)] + [(400, None, "s"), (401, "", "s")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    model = quality_rules.fit_rules(quality_rules.training_rows(docs, labels, "quality"))
    scores = {r.doc_id: r.score for r in quality_rules.score_quality(docs, model).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(300, 400)) and 0 <= scores[400] == scores[401] <= 1


def test_near_copies_with_null_and_repeated_ids(spark):
    copied, other = "one two three four five six seven eight", "some other text that nothing else in here is like"
    rows = [(None, copied), (5, copied), (5, copied), (3, copied + " "), (None, other), (7, None), (7, "a text of its own under a repeated id")]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert {tuple(r) for r in kept} == {*rows[3:]} and len(kept) == 4


def test_encoding_fails_on_ids_of_another_text(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "as it is 😀"), (2, None), (3, "")], "doc_id long, text string")
    assert [len(r.token_ids) > 0 for r in corpus_pipeline.encode(spark, docs, "").orderBy("doc_id").collect()] == [True, False, False]
    right = bpe.encode_texts
    monkeypatch.setattr(bpe, "encode_texts", lambda df, ranks: right(df.withColumn("other", F.concat("text", F.lit("!"))), ranks, text="other").drop("other"))
    with pytest.raises(Exception, match="decode to their text"):
        corpus_pipeline.encode(spark, docs, "").collect()


def test_a_task_that_encodes_or_decodes_has_one_python_process(spark):
    docs = spark.createDataFrame([(1, "one text"), (2, None)], "doc_id long, text string")
    plan = corpus_pipeline.encode(spark, docs, "")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1
