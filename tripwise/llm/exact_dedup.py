"""Exact deduplication behind a two-pass Bloom filter.

The first pass sets two bits of a blocked Bloom filter for every text hash and
keeps only the bits that were set twice. The second pass tests every hash
against those bits. Only rows whose bits were all set twice can be repeated, so
only they are shuffled and compared by SHA-256; all others pass straight
through as the single copy of their text.

The filter grows with the number of rows up to 64 MB, which bounds what is
broadcast. Beyond that size more rows pass the
filter and are shuffled, and the result stays exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.bloom import add_hits, block_count, build_filter
from tripwise.session import ensure_checkpoint_dir
from tripwise.sources.tables import read_table

def text_sha256(text: Column | str) -> Column:
    """SHA-256 of the UTF-8 text as 32 bytes; NULL counts as the empty text."""
    return F.unhex(F.sha2(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), 256))


def mark_possible_repeats(rows: DataFrame, hashes: DataFrame, n_rows: int) -> DataFrame:
    """Add ``may_repeat``: false only if no other row has the same ``sha``.

    ``hashes`` holds the ``sha`` column of the same ``n_rows`` rows; passing it
    apart lets the first pass read a narrower table than the second.
    """
    blocks = block_count(n_rows)
    return add_hits(rows, "sha", blocks, build_filter(hashes, "sha", blocks, least=2), "may_repeat")


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document with the fate of its text.

    Texts are equal only if identical; NULL counts as the empty text. Of equal
    texts the row with the largest ``doc_id`` stays (a NULL id loses to any
    other); among rows that repeat that id exactly one stays. Columns other
    than ``doc_id`` and ``text`` are not read. An empty table gives no rows.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    # Hash every text once; later steps read the narrow rows from the shared folder.
    signed = (documents.select("doc_id", text_sha256("text").alias("sha"))
              .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    marked = mark_possible_repeats(signed, signed, signed.count())
    single = marked.where(~F.col("may_repeat")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "sha")
    repeated = marked.where("may_repeat")
    # Combined before the shuffle, so a text in a third of all rows sends one row per task.
    # The checkpoint puts them into a stage of their own, so that Spark can split such a text in the join.
    groups = repeated.groupBy("sha").agg(F.max(F.struct("doc_id", "row")).alias("keep"),
                                         F.count(F.lit(1)).alias("group_size")).checkpoint()
    compared = repeated.join(groups, "sha").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "sha")
    return single.unionByName(compared).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("sha")).alias("text_sha256"))


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row for each distinct text, all columns kept.

    The row with the largest ``doc_id`` stays, as in ``exact_duplicates``.
    Rows whose text cannot be repeated are never shuffled.
    """
    whole = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
                             text_sha256("text").alias("sha"))
    marked = mark_possible_repeats(whole, whole.select("sha"), documents.count())
    repeated = (marked.where("may_repeat").groupBy("sha")
                .agg(F.max_by("row", F.struct("row.doc_id")).alias("row")))
    return marked.where(~F.col("may_repeat")).select("row.*").unionByName(repeated.select("row.*"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat a text, and which row of each text stays."""
    return exact_duplicates(read_table(spark, root, "documents"))
