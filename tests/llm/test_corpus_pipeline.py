"""Every stage of the corpus pipeline on a small corpus made up here, with cases that it must catch."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

GOOD, JUNK = range(0, 300), range(300, 500)
COPY, NEAR, LEAK, SHARED = 1000, 1001, 1002, (1003, 1004)
LINE = "this line stands in two documents of the corpus"


def sentence(rng, n):
    return " ".join(rng.choice(["river", "stone", "walks", "under", "light", "early", "green", "house"]) + str(rng.randrange(900)) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(8)
    texts = {i: sentence(rng, 80) for i in GOOD} | {i: " ".join([f"OFFER{i}!!"] * 80) for i in JUNK}
    item = sentence(rng, 30)
    near = texts[4].split(" ")
    near[40] = "changed"
    texts |= {COPY: texts[3], NEAR: " ".join(near), LEAK: f"{sentence(rng, 40)} {item} {sentence(rng, 40)}"}
    texts |= {i: f"{sentence(rng, 60)}\n{LINE}" for i in SHARED}
    home = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t)) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{home}/documents.parquet")
    docs.where("doc_id < 500").select("doc_id", (F.col("doc_id") < 300).cast("int").alias("quality"), F.lit(0).alias("toxic")).write.parquet(f"{home}/labels.parquet")
    spark.createDataFrame([(1, item), (2, sentence(rng, 30))], "item_id long, text string").write.parquet(f"{home}/benchmark.parquet")
    return home


def test_each_stage_catches_its_cases_and_keeps_the_rest(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    stages = dict(corpus_pipeline.STAGES)

    def after(stage):
        out = stages[stage](spark, docs, tables)
        assert out.columns[:len(docs.columns)] == docs.columns
        return {r["doc_id"]: r for r in out.collect()}

    assert set(after("quality")) == set(before) - set(JUNK)
    lines = after("repeated lines")
    changed = {i for i in before if lines[i]["text"] != before[i]}
    assert changed == {COPY, SHARED[1]} and LINE not in lines[SHARED[1]]["text"]
    assert all(r["n_chars"] == len(r["text"]) for r in lines.values())
    left = set(after("near duplicates"))
    assert len(left & {3, COPY}) == len(left & {4, NEAR}) == 1 and set(before) - left <= {3, 4, COPY, NEAR}
    assert set(after("benchmark leaks")) == set(before) - {LEAK}
    mixed = after("source mix")
    for source in ("s0", "s1", "s2"):
        own = [r for r in mixed.values() if r["source"] == source]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], abs=0.51)


def test_stages_follow_each_other(spark, tables):
    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, tables).collect()}
    assert not set(got) & {*JUNK, LEAK} and set(got) <= {*GOOD, COPY, NEAR, *SHARED}
    assert len(set(got) & {4, NEAR}) <= 1 and all(r["taken"] > 0 for r in got.values())
    assert sum(LINE in r["text"] for r in got.values()) <= 1
