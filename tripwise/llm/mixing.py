"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a row of slots, each filled with one block of words from one source.
Slot ``i`` takes the point ``frac(i * golden ratio)`` and reads its source off
the cumulative target shares, so every stretch of the mix, however short, holds
the sources close to their weights. The ``k``-th slot of a source takes the
``k``-th block of its documents, which lie in hashed order and start again when
they run out. The blocks of a source have equally many words (the last one may
be shorter), and together they hold exactly its target.

Everything is built from DataFrame functions. A source may hold any share of the
rows: positions come from two-level running totals, and slots meet blocks on
(source, block number).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.llm.running_totals import chunk_count, running_total
from tripwise.operators.lookup import bounded_broadcast
from tripwise.session import ensure_checkpoint_dir
from tripwise.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)         # of the sources in code-point order, repeating
MIX_SHARE = 1.5             # words of the mix for each word of the documents
MOST_REPEATS = 2            # a source gives at most so many times its words
BLOCK_WORDS = 256           # about so many words fill a slot

# Multiples of this odd number modulo 2^31 are the golden-ratio sequence.
POINT_RANGE = 2 ** 31
GOLDEN_STEP = 1_327_217_885


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = MIX_SHARE,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to ``sizes``, which has one row per source with its source_size.

    Targets are in proportion to the weights but stop at ``most_repeats`` times
    the source's size; what is cut off goes to the other sources by weight until
    no target is too large. With sources in order of cap over weight the cut ones
    come first, and the level that the others share is the largest level that any
    split of that order gives.
    """
    whole = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    wished = F.array(*[F.lit(float(w)) for w in weights])
    capped = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    return (sizes
            .withColumn("weight", F.element_at(wished, (F.row_number().over(by_name) - 1) % len(weights) + 1))
            .withColumn("cap", F.col("source_size") * F.lit(float(most_repeats)))
            .withColumn("level", (F.sum("source_size").over(whole) * share - capped) / sharing)
            .withColumn("target", F.least("cap", F.max("level").over(whole) * F.col("weight")))
            .drop("weight", "cap", "level"))


def slot_schedule(targets: DataFrame, n_slots: int, n_sources: int) -> DataFrame:
    """The schedule as rows of (slot, source_key, block).

    A source whose share is too small for any of the ``n_slots`` points gets one
    slot after the regular ones, so that every source with a target has a slot.
    """
    whole, order = Window.partitionBy(), Window.orderBy("source_key")
    upto = F.sum("target").over(order.rowsBetween(Window.unboundedPreceding, 0)) / F.sum("target").over(whole)
    last = F.row_number().over(order) == F.count(F.lit(1)).over(whole)
    ranges = (targets.where("target > 0")
              .select("source_key", F.row_number().over(order).alias("place"),
                      F.when(last, 1.0).otherwise(upto).alias("high"))
              .withColumn("low", F.coalesce(F.lag("high").over(order), F.lit(0.0))))
    # A point meets only the sources that reach into its cell of [0, 1).
    cells = 4 * max(1, n_sources)
    in_cells = ranges.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * cells), F.least(F.floor(F.col("high") * cells), F.lit(cells - 1)))))
    point = F.col("id") % POINT_RANGE * GOLDEN_STEP % POINT_RANGE / F.lit(float(POINT_RANGE))
    regular = (targets.sparkSession.range(n_slots).select(F.col("id").alias("slot"), point.alias("point"))
               .withColumn("cell", F.floor(F.col("point") * cells))
               .join(bounded_broadcast(in_cells), "cell").where("low <= point and point < high")
               .select("slot", "source_key"))
    missed = (ranges.join(regular.groupBy("source_key").count(), "source_key", "left_anti")
              .select((F.lit(n_slots) + F.col("place")).alias("slot"), "source_key"))
    slots = (regular.unionByName(missed).withColumn("one", F.lit(1))
             .withColumn("chunk", F.floor(F.col("slot") / chunk_count(n_slots))))
    return running_total(slots, "source_key", "chunk", ["slot"], "one", "block").select("slot", "source_key", "block")


def measured_documents(documents: DataFrame) -> DataFrame:
    """Narrow rows of all documents with their size in words, kept in the shared folder."""
    ensure_checkpoint_dir(documents.sparkSession)
    return documents.select(
        "doc_id", "source",
        # Never NULL: "" stands for a NULL source and no other.
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("text").alias("text_hash"),
        F.monotonically_increasing_id().alias("row")).checkpoint()


def mix_sources(measured: DataFrame, weights=WEIGHTS, share: float = MIX_SHARE, most_repeats: int = MOST_REPEATS,
                block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """The mix of ``measured`` documents, and the targets of their sources.

    The mix has a row for each piece of a document in a slot: slot, row (of the
    document), first_word and words. A document that is taken twice has pieces
    from both passes. Documents without words are in no slot.
    """
    sizes = measured.groupBy("source_key").agg(
        F.max("source").alias("source"), F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    targets = (source_targets(sizes, weights, share, most_repeats)
               .withColumn("to_take", F.round("target").cast("long")).checkpoint())
    total = targets.agg(F.sum("target"), F.count(F.lit(1)), F.sum("rows")).first()
    words, n_sources, n_rows = total[0] or 0.0, total[1], total[2] or 0

    slots = slot_schedule(targets, math.ceil(words / block_words), n_sources).checkpoint()
    blocks = (targets.join(slots.groupBy("source_key").agg(F.count(F.lit(1)).alias("slots")), "source_key")
              .where("to_take > 0")
              .select("source_key", "source_size", "to_take",
                      F.ceil(F.col("to_take") / F.col("slots")).alias("block_size")))
    shuffled = F.xxhash64("doc_id", "text_hash")
    placed = running_total(
        measured.where("size > 0").select("source_key", "size", "row", shuffled.alias("place"))
        .withColumn("chunk", F.pmod("place", F.lit(chunk_count(n_rows)))),
        "source_key", "chunk", ["place", "row"], "size", "start")
    # Positions run on through the passes over a source: pass p begins at p * source_size.
    taken = (placed.join(bounded_broadcast(blocks), "source_key")
             .withColumn("pass", F.explode(F.sequence(F.lit(0), F.expr("(to_take - 1) div source_size"))))
             .withColumn("first", F.expr("pass * source_size + start"))
             .withColumn("end", F.expr("least(first + size, to_take)")).where("first < end")
             .withColumn("block", F.explode(F.expr("sequence(first div block_size, (end - 1) div block_size)"))))
    pieces = taken.select(
        "source_key", "block", "row",
        F.expr("greatest(first, block * block_size) - first").alias("first_word"),
        F.expr("least(end, (block + 1) * block_size) - greatest(first, block * block_size)").alias("words"))
    return pieces.join(slots, ["source_key", "block"]).select("slot", "row", "first_word", "words"), targets


def mixed_words(documents: DataFrame, **options) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    One row per document, also for those without words and those left out (0).
    A NULL text has no words; a NULL source is a source of its own and comes last.
    Repeated rows are documents of their own. Reruns give the same rows.
    """
    measured = measured_documents(documents)
    mix, targets = mix_sources(measured, **options)
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    return (measured.join(bounded_broadcast(targets.select("source_key", "source_size", "target")), "source_key")
            .join(taken, "row", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
                    "text_hash"))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """``documents`` with each row as often as the mix takes it, all columns kept.

    Whole documents only: one that the mix takes in part counts if that is at
    least half of it. Documents without words have nothing to mix and stay once.
    Rows that agree in doc_id and text get the same number of copies.
    """
    copies = (mixed_words(documents, **options)
              .withColumn("copies", F.when(F.col("size") == 0, 1).otherwise(F.expr("(2 * taken + size) div (2 * size)")))
              .groupBy("doc_id", "text_hash").agg(F.max("copies").alias("copies")).where("copies > 0")
              .select(F.struct("doc_id", "text_hash").alias("key"), "copies"))
    whole = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"),
                             F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"))
    return (whole.join(copies, "key").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("document.*"))


def weighted_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mixed_words(read_table(spark, root, "documents")).drop("text_hash")
