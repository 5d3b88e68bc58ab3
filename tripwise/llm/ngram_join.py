"""Similarity join of documents by their sets of word n-grams.

Two documents are linked if 100 x intersection >= 90 x union of their sets. The
overlaps come from blocked products of the matrix of documents by n-grams (see
``set_links``). Documents must first be brought into groups that may be alike,
without losing a link:

The n-grams of a set are dealt to cells by hash. Sizes bound by how many n-grams two
linked sets may differ, and there is one cell more than that. So at least one cell
holds the same n-grams in both, and its content is the bucket in which they meet.
Unlike a single shared phrase, a whole cell is hardly ever the same by chance. An
empty cell would say nothing; sets that have one are dealt again by other hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.bag_minhash import mix
from tripwise.llm.bloom import add_hits, block_count, build_filter
from tripwise.llm.bpe import runs
from tripwise.llm.set_links import candidate_groups, connect_sets
from tripwise.llm.words import BETWEEN_SPACES, split_words
from tripwise.session import ensure_checkpoint_dir
from tripwise.sources.tables import read_table

NGRAM_WORDS = 3
PERCENT = 90
DEALS = 3           # a link is missed only if all equal cells are empty in three deals
RUN_BYTES = 4_000_000
SIGNATURE = "struct<set_id: binary, size: bigint, keys: array<bigint>>"


def ngram_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and 64-bit hash of all different n-grams, in this order.

    A text of fewer than ``length`` words has one n-gram, one without words none.
    """
    text, word, words = split_words(texts, BETWEEN_SPACES)
    hashed = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words.to_pylist()), np.uint64, len(words))[word]
    size = np.bincount(text, minlength=len(texts))
    place = np.arange(len(text)) - (np.cumsum(size) - size)[text]
    starts = np.flatnonzero((place == 0) | (place <= size[text] - length))
    value = np.zeros(len(starts), np.uint64)
    for k in range(length):
        inside = place[starts] + k < size[text[starts]]
        value = mix(value ^ np.where(inside, hashed[np.minimum(starts + k, len(text) - 1)], np.uint64(0)))
    text = text[starts]
    order = np.argsort(value)
    order = order[np.argsort(text[order].astype(np.min_scalar_type(len(texts))), kind="stable")]
    text, value = text[order], value[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    return text[new], value[new]


def size_classes(largest: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Where size classes begin, and the largest size that is linked to one in each class."""
    begins = [1]
    while begins[-1] <= largest:
        begins.append(max(begins[-1] + 1, begins[-1] * 3 // 2))
    begins = np.array(begins)
    return begins[:-1], (begins[1:] - 1) * 100 // percent


def cell_keys(text: np.ndarray, ngram: np.ndarray, n_texts: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and 64-bit key of all filled cells of the given sets.

    Two sets with 100 x intersection >= ``percent`` x union share a key. A set takes
    part in each size class that holds a size it may be linked to, or its own.
    """
    size = np.bincount(text, minlength=n_texts)
    begins, reach = size_classes(int(size.max(initial=0)), percent)
    found = []
    own = np.searchsorted(begins, size, "right") - 1
    level = 0
    while True:
        group = own - level
        taking = (group >= 0) & (size <= reach[np.maximum(group, 0)]) & (size > 0)
        if not taking.any():
            break
        cells = 2 * reach[np.maximum(group, 0)] * (100 - percent) // (100 + percent) + 1
        for deal in range(DEALS):
            some = taking[text]
            t, value = text[some], ngram[some]
            if deal:
                value = mix(value + np.uint64(deal))
                order = np.lexsort((value, t))
                t, value = t[order], value[order]
            # Cells grow with the hash, so those of a text lie in order.
            cell = ((value >> np.uint64(32)) * cells[t].astype(np.uint64)) >> np.uint64(32)
            first = np.flatnonzero(np.r_[True, (t[1:] != t[:-1]) | (cell[1:] != cell[:-1])])
            content = np.add.reduceat(mix(value), first)
            place = cell[first] + (group[t[first]].astype(np.uint64) << np.uint64(40)) + (np.uint64(deal) << np.uint64(60))
            found.append((t[first], mix(content ^ mix(place))))
            taking = taking & (np.bincount(t[first], minlength=n_texts) < cells)
            if not taking.any():
                break
        level += 1
    if not found:
        return text[:0], ngram[:0]
    text, key = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(text, kind="stable")
    return text[order], key[order]


def sign_sets(texts: pa.Array, length: int, percent: int) -> pa.Array:
    """For each text: an id of its n-gram set, the set's size, and the keys of its cells."""
    signed = []
    for run in runs(texts, RUN_BYTES):
        text, ngram = ngram_sets(run, length)
        size = np.bincount(text, minlength=len(run))
        ids = np.zeros((len(run), 2), np.uint64)
        filled = np.flatnonzero(size)
        if len(filled):
            starts = (np.cumsum(size) - size)[filled]
            ids[filled] = np.stack([np.add.reduceat(mix(ngram ^ np.uint64(k)), starts) for k in (1, 2)], axis=1)
        owner, key = cell_keys(text, ngram, len(run), percent)
        ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(run)))])
        signed.append(pa.StructArray.from_arrays(
            [pa.array([x.tobytes() for x in ids], pa.binary()), pa.array(size, pa.int64()),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(key.view(np.int64)))], ["set_id", "size", "keys"]))
    return pa.concat_arrays(signed)


def pack_sets(texts: pa.Array, length: int) -> pa.Array:
    """The n-gram set of each text as 64-bit numbers."""
    packed = []
    for run in runs(texts, RUN_BYTES):
        text, ngram = ngram_sets(run, length)
        ends = np.searchsorted(text, np.arange(len(run) + 1))
        packed += [ngram[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return pa.array(packed, pa.binary())


def linked_documents(documents: DataFrame, length: int = NGRAM_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    ``n_shingles`` is the number of different n-grams, ``component_id`` the smallest
    doc_id that links lead to, its own included; a NULL id counts only where there is
    no other. NULL is the empty text. Texts without words are linked with nothing. Rows
    that repeat an id are documents of their own. Columns other than ``doc_id`` and
    ``text`` are not read, and an empty table gives no rows.
    """
    ensure_checkpoint_dir(documents.sparkSession)

    @F.arrow_udf(SIGNATURE)
    def sign(texts: pa.Array) -> pa.Array:
        return sign_sets(texts, length, percent)

    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        return pack_sets(texts, length)

    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", F.unhex(F.md5(text)).alias("text_id"), text.alias("text"))
    signed = texts.select("doc_id", "text_id", sign("text").alias("signed")).select("doc_id", "text_id", "signed.*").checkpoint()
    keys = signed.select(F.col("set_id").alias("id"), F.explode("keys").alias("bucket"))
    # Most buckets hold one set. A bucket's smallest and largest hash tell that before anything else is shuffled.
    mark = F.xxhash64("id")
    shared = (keys.groupBy("bucket").agg(F.min(mark).alias("low"), F.max(mark).alias("high"))
              .where("low != high").select("bucket").checkpoint())
    blocks = block_count(shared.count())
    members = (add_hits(keys, "bucket", blocks, build_filter(shared, "bucket", blocks), "hit").where("hit")
               .select("bucket", "id").distinct().join(shared, "bucket", "left_semi").checkpoint())
    groups = candidate_groups(members)

    # One text stands for each set that shares a bucket; only those texts are read again.
    chosen = (signed.groupBy(F.col("set_id").alias("id")).agg(F.max("text_id").alias("text_id"))
              .join(groups, "id").checkpoint())
    blocks = block_count(chosen.count())
    sets = (add_hits(texts, "text_id", blocks, build_filter(chosen, "text_id", blocks), "hit").where("hit")
            .select("text_id", pack("text").alias("elements")).dropDuplicates(["text_id"])
            .join(chosen, "text_id").select("group", "id", "weight", "elements").checkpoint())
    components = connect_sets(sets, percent).withColumnRenamed("id", "set_id").checkpoint()

    rows = (signed.select("doc_id", "set_id", "size").join(components, "set_id", "left")
            .select("doc_id", "size", F.when(F.col("size") > 0, F.coalesce("component", "set_id")).alias("component")).checkpoint())
    smallest = rows.where("size > 0").groupBy("component").agg(F.min("doc_id").alias("smallest")).checkpoint()
    return rows.join(smallest, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"))


def document_links(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose sets of three-word shingles overlap by 90 percent, as components."""
    return linked_documents(read_table(spark, root, "documents"))
