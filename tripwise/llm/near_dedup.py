"""Near-duplicate documents by weighted MinHash, banding and exact comparison.

1. Every text gets a signature (see ``bag_minhash``), cut into bands of four
   registers. Texts that agree in a band share a bucket.
2. Texts connected by buckets form a group. Within it, the shingles of all texts are
   compared with their counts (see ``set_links``), and texts are linked from a weighted
   Jaccard similarity of 0.8 on. No pairs of texts leave a task unless they connect.
3. Connected texts form a class. Identical texts are one text from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.bag_minhash import MOST_TEXTS, mix, shingle_bags, signatures
from tripwise.llm.bloom import add_hits, block_count, build_filter
from tripwise.llm.bpe import runs
from tripwise.llm.set_links import candidate_groups, connect_sets
from tripwise.session import ensure_checkpoint_dir
from tripwise.sources.tables import read_table

PERCENT = 80            # weighted Jaccard similarity from which texts are linked
BAND_REGISTERS = 4      # a pair at 0.8 misses all 20 bands once in 36,000 times
RUN_BYTES = 1_000_000   # texts signed at once; their points take up to 30 times as much memory


def _text_id():
    return F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text_id")


def _short_runs(texts: pa.Array) -> Iterator[pa.Array]:
    for run in runs(texts, RUN_BYTES):
        for at in range(0, len(run), MOST_TEXTS):
            yield run.slice(at, MOST_TEXTS)


def band_keys(texts: pa.Array) -> pa.Array:
    """One number for each band of each text; none for texts without words."""
    found = []
    for run in _short_runs(texts):
        signed = signatures(*shingle_bags(run), len(run))
        registers = signed.reshape(len(run), -1, BAND_REGISTERS)
        keys = np.broadcast_to(np.arange(registers.shape[1], dtype=np.uint64), registers.shape[:2])
        for k in range(BAND_REGISTERS):
            keys = mix(keys ^ registers[:, :, k])
        found += [k if s.any() else [] for k, s in zip(keys.view(np.int64), signed, strict=True)]
    return pa.array(found, pa.list_(pa.int64()))


def pack_bags(texts: pa.Array) -> pa.Array:
    """The shingles of each text as different 64-bit numbers, a repeated shingle as often as it occurs.

    The plain Jaccard similarity of these sets is the weighted one of the bags.
    """
    found = []
    for run in _short_runs(texts):
        text, shingle, weight = shingle_bags(run)
        copy = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
        shingle = np.repeat(shingle, weight)
        element = np.where(copy == 0, shingle, mix(shingle ^ mix(copy.astype(np.uint64))))
        ends = np.searchsorted(np.repeat(text, weight), np.arange(len(run) + 1))
        found += [element[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return pa.array(found, pa.binary())


def text_components(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(id, component) of all texts that are linked to others by a similarity of ``percent`` or more."""
    bands = F.arrow_udf(band_keys, "array<long>")
    bags = F.arrow_udf(pack_bags, "binary")
    texts = documents.select(_text_id(), F.coalesce("text", F.lit("")).alias("text"))
    signed = texts.select(F.col("text_id").alias("id"), bands("text").alias("bands")).dropDuplicates(["id"])
    groups = candidate_groups(signed.select("id", F.explode("bands").alias("bucket")).checkpoint())
    groups = groups.withColumnRenamed("id", "text_id")
    blocks = block_count(groups.count())
    # Most texts share no bucket; the filter keeps them out of the shuffle.
    packed = (add_hits(texts, "text_id", blocks, build_filter(groups, "text_id", blocks), "hit").where("hit")
              .select("text_id", bags("text").alias("elements")).dropDuplicates(["text_id"])
              .join(groups, "text_id").select("group", F.col("text_id").alias("id"), "weight", "elements").checkpoint())
    return connect_sets(packed, percent)


def near_duplicates(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, class_id, class_size, kept (and its text_id).

    Documents of a class are linked by pairs of similar texts. The class is named for
    its smallest doc_id, and that document is kept; a NULL id is chosen only if there
    is no other, and of rows that repeat the id one is kept. NULL counts as the empty
    text. Texts without words are only like identical ones.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    components = text_components(documents, percent).checkpoint()
    rows = (documents.select("doc_id", _text_id()).withColumn("row", F.monotonically_increasing_id())
            .join(components.withColumnRenamed("id", "text_id"), "text_id", "left")
            .withColumn("component", F.coalesce("component", "text_id")).checkpoint())
    # Once the classes are stored, Spark can split a large one in the join.
    classes = rows.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"),
        F.count(F.lit(1)).alias("class_size")).checkpoint()
    return rows.join(classes, "component").select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "class_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_id")


def drop_near_duplicates(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``documents`` with one document of each class, all columns kept.

    Rows that agree in doc_id and text count as one document. Only rows that may have
    to go are shuffled.
    """
    dropped = (near_duplicates(documents, percent).groupBy(F.struct("doc_id", "text_id").alias("key"))
               .agg(F.max("kept").alias("kept")).where("not kept").select("key").checkpoint())
    whole = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"),
                             F.struct("doc_id", _text_id()).alias("key"))
    blocks = block_count(dropped.count())
    marked = add_hits(whole, "key", blocks, build_filter(dropped, "key", blocks), "hit")
    stays = marked.where("hit").join(dropped, "key", "left_anti")
    return marked.where("not hit").select("document.*").unionByName(stays.select("document.*"))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents that are copies of each other but for small changes."""
    return near_duplicates(read_table(spark, root, "documents")).drop("text_id")
