"""From raw documents to training sequences.

Each stage is a function of (spark, docs, data_dir): the documents so far and the
folder with the other tables. Toxic documents go, repeated lines stay in one place,
one document of each group of near-copies stays, sources are mixed to their
weights, and the result is packed into sequences numbered in the order of training.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.llm.common import in_written_order, read, written
from supplyscope.llm.line_dedup import without_repeated_lines
from supplyscope.llm.mixing import in_training_order
from supplyscope.llm.packing import pack
from supplyscope.llm.simhash import one_of_each
from supplyscope.llm.toxicity import train_toxicity, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_toxic(docs, train_toxicity(docs, read(spark, data_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    cut = without_repeated_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return in_training_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack(in_written_order(docs), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True, in_order=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
