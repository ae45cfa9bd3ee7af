"""The corpus pipeline over a small table made up for the test."""

import os
import random
import tempfile

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
SHARED = "this line stands in every single document of the table"


def prose(n: int, insult: str = "") -> str:
    pick = random.Random(n)
    words = ["".join(pick.choices("abcdefghij", k=5)) for _ in range(80)]
    words[40] = insult or words[40]
    return " ".join(words)


@pytest.fixture(scope="module")
def data_dir(spark):
    """Every fifth document holds an insult; 200 is a copy of 101, apart from blanks."""
    texts = {i: prose(i, "scoundrel" if i % 5 == 0 else "") + "\n" + SHARED for i in range(1, 200)}
    texts |= {200: prose(101).replace(" ", "  ") + "\n" + SHARED, 201: None, 202: "", 203: prose(203) * 300}
    rows = [(i, t, None if i == 7 else "en", None if i % 9 == 0 else "s", None if t is None else len(t)) for i, t in texts.items()]
    folder = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(1, 150)], "doc_id long, quality int, toxic int").write.parquet(
        os.path.join(folder, "labels.parquet"))
    return folder


def test_each_stage_keeps_what_it_should(spark, data_dir):
    docs, ids = spark.read.parquet(os.path.join(data_dir, "documents.parquet")), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, data_dir), name.replace(" ", "_"))
        ids[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns or name == "packing"
        if name == "line dedup":
            assert docs.where(docs.text.contains(SHARED)).count() == 1
    clean = {i for i in range(1, 204) if i % 5 or i > 199}
    assert ids["toxicity"] == ids["line dedup"] == clean
    assert clean - ids["near-copies"] == {200, 202}
    assert ids["packing"] == ids["source mix"] <= ids["near-copies"] - {201}


def test_sequences_follow_the_written_order(spark):
    """Later files are larger, and documents differ in length: neither may change the order."""
    folder = os.path.join(tempfile.mkdtemp(prefix="corpus-"), "mixed")
    rows = [(i, " ".join([prose(i)] * (1 + i // 100 + i % 3)), "en", "s", 0) for i in range(400)]
    spark.createDataFrame(rows, SCHEMA).repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id").write.parquet(folder)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else few rows are a single pool
    packed = corpus_pipeline.pack_sequences(spark, spark.read.parquet(folder), "").orderBy("sequence_id", "offset").collect()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    ids = [r.doc_id for r in packed for _ in range(r.length)]
    quarters = [sum(ids[k : k + len(ids) // 4]) / (len(ids) // 4) for k in range(0, len(ids) - 3, len(ids) // 4)]
    assert {r.doc_id for r in packed} == set(range(400))
    assert all(b - a > 50 for a, b in zip(quarters, quarters[1:]))


def test_empty_tables_give_no_sequences(spark):
    folder = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame([], SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    assert corpus_pipeline.run(spark, folder).count() == 0
