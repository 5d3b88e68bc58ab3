"""Document fingerprints made of closed syncmers.

A passage of ``PASSAGE`` characters is an anchor if, of all its pieces of ``PIECE``
characters, the one with the smallest hash is the first or the last. That depends on
the passage alone, so a passage that two texts share is an anchor in both or in
neither, whatever lies around it. A fingerprint lists the anchors of a text with
their places, and two texts are alike as far as they share anchors in like places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.llm.bag_minhash import mix
from tripwise.sources.tables import read_table

PIECE = 8
PIECES = 16                         # in a passage; both must be powers of two
PASSAGE = PIECE + PIECES - 1
MOVED = 0.25                        # of the longer text: how far a shared anchor may have moved
RUN_CHARS = 1_000_000
NO_DOC_ID = -2 ** 63                # orders a NULL doc_id after all others

ANCHOR = np.dtype([("hash", ">u4"), ("place", ">u4")])


def _windows(values: np.ndarray, size: int, join) -> np.ndarray:
    """``join`` over each ``size`` neighbours, a power of two, by doubling."""
    step = 1
    while step < size:
        values = join(values[:-step], values[step:], step)
        step *= 2
    return values


def fingerprints(texts: list[str]) -> list[np.ndarray]:
    """The anchors of each text in order. A text shorter than a passage is one anchor;
    the empty text has none."""
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    found = [np.array([(xxhash.xxh32_intdigest(t.encode()), 0)] if t else [], ANCHOR) if len(t) < PASSAGE else None
             for t in texts]
    chars = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(np.uint64)
    if len(chars) < PASSAGE:
        return found
    base = 0x9E3779B97F4A7C15

    def chain(a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        return a * np.uint64(pow(base, step, 2 ** 64)) + b

    piece = _windows(chars, PIECE, chain)
    order = mix(piece)
    least = _windows(order, PIECES, lambda a, b, _: np.minimum(a, b))
    last = order[PIECES - 1:]
    at = np.flatnonzero((order[:len(least)] == least) | (last == least))
    text = np.searchsorted(ends, at, "right")
    inside = at + PASSAGE <= ends[text]
    at, text = at[inside], text[inside]
    whole = _windows(piece, PIECES, chain)
    value = (mix(whole[at]) >> np.uint64(32)).astype(np.uint32)
    # In a run of one repeated passage only the first counts.
    new = np.ones(len(at), bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    at, text, value = at[new], text[new], value[new]
    anchors = np.empty(len(at), ANCHOR)
    anchors["hash"], anchors["place"] = value, at - (ends - sizes)[text]
    cuts = np.searchsorted(text, np.arange(len(texts) + 1))
    return [anchors[cuts[i]:cuts[i + 1]] if f is None else f for i, f in enumerate(found)]


def likeness(left: np.ndarray, right: np.ndarray, longer: int) -> float:
    """Share of anchors that two fingerprints have in common, from 0 to 1.

    ``longer`` is the length of the longer text. Two empty fingerprints are alike.
    """
    if not len(left) or not len(right):
        return float(len(left) == len(right))
    a, i = np.unique(left["hash"], return_index=True)
    b, j = np.unique(right["hash"], return_index=True)
    _, x, y = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    moved = np.abs(left["place"][i[x]].astype(np.int64) - right["place"][j[y]].astype(np.int64))
    return 2 * int((moved <= MOVED * longer).sum()) / (len(a) + len(b))


def with_following(documents: DataFrame) -> DataFrame:
    """Rows of (doc_id, text, last) in partitions of descending doc_id.

    Each partition ends with rows marked ``last``: the document after its own ones,
    which also is the first of the next partition (after the last partition, the first
    document of all). So every document meets its successor with one shuffle. Rows
    that share a doc_id are ordered by a hash of their text.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "place", F.struct(F.coalesce("doc_id", F.lit(NO_DOC_ID)).alias("id"), F.xxhash64("text").alias("tie")))
    keyed = keyed.withColumn("number", F.col("place.id").cast("double"))
    bounds = keyed.approxQuantile("number", [i / parts for i in range(1, parts)], 1 / (4 * parts)) if parts > 1 else []
    splits = [-float("inf"), *sorted(set(bounds)), float("inf")]
    if len(splits) > 2:
        keyed = Bucketizer(splits=splits, inputCol="number", outputCol="part").transform(keyed)
    else:
        keyed = keyed.withColumn("part", F.lit(0.0))
    keyed = keyed.withColumn("part", F.col("part").cast("int"))
    upwards = Window.orderBy("part")
    firsts = (keyed.groupBy("part").agg(F.max("place").alias("place"))      # one row for each partition
              .select("part", "place", F.coalesce(F.lead("part").over(upwards), F.first("part").over(upwards)).alias("before")))
    own = F.struct(F.col("part").alias("to"), F.lit(False).alias("last"))
    following = F.struct(F.col("before").alias("to"), F.lit(True).alias("last"))
    return (keyed.join(F.broadcast(firsts), ["part", "place"], "left")
            .withColumn("copy", F.explode(F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, following))))
            .select("doc_id", "text", "place", "copy.last", "copy.to")
            .repartitionById(len(splits) - 1, "to")
            .sortWithinPartitions("last", F.col("place").desc()).select("doc_id", "text", "last"))


def compare_edited(documents: DataFrame) -> DataFrame:
    """Fingerprints of all documents and of edited ones, and how alike they are.

    In the edited text the last half of the characters (rounded down) is replaced by as
    many from the beginning of the next document in descending order of doc_id. One row
    per document: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next. NULL counts as the empty text.
    """
    def judge(doc_ids: list, texts: list[str]) -> pa.RecordBatch:
        """All but the last of ``texts``, which only follows."""
        halves = [len(t) // 2 for t in texts[:-1]]
        edited = [t[:len(t) - n] + after[:n] for t, after, n in zip(texts, texts[1:], halves)]
        own, new = fingerprints(texts), fingerprints(edited)
        rows = range(len(edited))
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.array(doc_ids, pa.int64()),
            "n_chars": pa.array([len(t) for t in texts[:-1]], pa.int64()),
            "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
            "fingerprint": [own[i].tobytes().hex() for i in rows],
            "edited_fingerprint": [new[i].tobytes().hex() for i in rows],
            "near_edited": [likeness(own[i], new[i], max(len(texts[i]), len(edited[i]))) for i in rows],
            "near_next": [likeness(own[i], own[i + 1], max(len(texts[i]), len(texts[i + 1]))) for i in rows],
        })

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text, last in zip(*batch.columns, strict=True):
                texts.append(text.as_py())
                if last.as_py():        # more of them can only be repeated rows
                    yield judge(doc_ids, texts)
                    return
                doc_ids.append(doc_id.as_py())
                size += len(texts[-1])
                if size > RUN_CHARS and len(texts) > 1:
                    yield judge(doc_ids[:-1], texts)
                    doc_ids, texts, size = doc_ids[-1:], texts[-1:], len(texts[-1])

    return with_following(documents).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, compared with edited texts and with other documents."""
    return compare_edited(read_table(spark, root, "documents"))
