"""From raw documents to the token ids of a training mix.

    python corpus_pipeline.py /data/corpus

Every stage takes the documents that the one before it kept. The last one gives
their token ids. Stages are written to the session's shared folder and read again,
so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.bpe import encode_texts, tokenizer_path
from tripwise.llm.exact_dedup import drop_exact_duplicates
from tripwise.llm.mixing import mixed_documents
from tripwise.llm.near_dedup import drop_near_duplicates
from tripwise.llm.toxicity import drop_toxic
from tripwise.session import new_output_dir
from tripwise.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity score doesn't reject."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text again.

    A NULL or empty text has no ids and decodes to the empty text.
    """
    return encode_texts(docs, tokenizer_path(), ["doc_id", "source"]).select(
        "doc_id", "source", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.col("exact").alias("decodes"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = new_output_dir(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).show()
