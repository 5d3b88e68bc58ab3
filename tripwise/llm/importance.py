"""Draw documents like those of a target collection, by importance resampling.

Features are runs of words, hashed to buckets by the CRC-32 of their text. A document
weighs more the more of its features are commoner in the target than in all
documents. Adding Gumbel noise to the weights and keeping the highest scores draws
documents without replacement in proportion to their weights.

Few words make up most of a corpus. Their CRC states are worked out once and sent to
all tasks, with the buckets of frequent pairs. A CRC can be continued, so the
state of a word leads to every longer feature that begins with it. Rare words and pairs are
hashed where they occur. Both ways give the same buckets, so bucket totals are exact.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.bpe import runs
from tripwise.llm.words import LETTERS_AND_DIGITS, split_words
from tripwise.session import ensure_checkpoint_dir
from tripwise.sources.tables import read_table

BUCKETS = 10_000
SEED = 2024
PERCENT_DRAWN = 10
LEAST_WORDS = 20
HEAD = 50_000               # frequent words, and frequent pairs, that are sent to all tasks
HEAD_LETTERS = 40           # longer words are never sent
FREQUENT = 20_000           # a feature is frequent if it makes up this part of some run of texts
RUN_BYTES = 8_000_000


@dataclass
class Head:
    """CRC states of frequent words and buckets of frequent pairs of them."""

    words: pa.Array = field(default_factory=lambda: pa.array([], pa.string()))
    states: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint32))
    pairs: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))    # in order; see ``pair_key``
    buckets: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def pair_key(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """One number for two word numbers of the head; negative if one is missing."""
        return np.where((first < 0) | (second < 0), -1, first * len(self.words) + second)


def _place_in(words: pa.Array, head: pa.Array) -> np.ndarray:
    return pc.index_in(words, value_set=head).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)


def features(texts: pa.Array, longest: int, buckets: int, head: Head) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and bucket of all features of 1 to ``longest`` words, and the words of each text."""
    text, word, words = split_words(texts, LETTERS_AND_DIGITS)
    sizes = np.bincount(text, minlength=len(texts))
    raw = words.cast(pa.binary())
    known = _place_in(words, head.words)
    state = np.zeros(len(words), np.uint32)
    state[known >= 0] = head.states[known[known >= 0]]
    tail = np.flatnonzero(known < 0)
    state[tail] = [zlib.crc32(w) for w in raw.take(pa.array(tail)).to_pylist()]
    owners, places = [text], [state[word] % buckets]
    spaced = [b" " + w for w in raw.to_pylist()] if longest > 1 else []
    run, run_states = word, state       # which different feature begins at each word, and its CRC
    for length in range(2, longest + 1):
        within = text[length - 1:] == text[:len(text) - length + 1]
        first, last = run[:len(within)][within], word[length - 1:][within]
        pair, run_of = np.unique(first * len(words) + last, return_inverse=True)
        before, after = pair // max(1, len(words)), pair % max(1, len(words))
        found = np.full(len(pair), -1, np.int64)
        if length == 2 and longest == 2 and len(head.pairs):
            # Longer features need the state of a pair, not only its bucket.
            key = head.pair_key(known[before], known[after])
            at = np.minimum(np.searchsorted(head.pairs, key), len(head.pairs) - 1)
            found = np.where(head.pairs[at] == key, head.buckets[at], -1)
        states = np.zeros(len(pair), np.uint32)
        rest = np.flatnonzero(found < 0)
        states[rest] = [zlib.crc32(spaced[b], int(s)) for b, s in zip(after[rest], run_states[before[rest]], strict=True)]
        owners.append(text[:len(within)][within])
        places.append(np.where(found < 0, states % buckets, found)[run_of])
        run = np.zeros(len(within), np.int64)
        run[within] = run_of
        run_states = states
    return np.concatenate(owners), np.concatenate(places).astype(np.int64), sizes


def frequent_features(texts: pa.Array, longest: int) -> Iterator[tuple[str, int]]:
    """Words, and pairs if ``longest`` allows them, that make up a good part of a run, with their number."""
    for run in runs(texts, RUN_BYTES):
        text, word, words = split_words(run, LETTERS_AND_DIGITS)
        least = max(2, len(word) // FREQUENT)
        count = np.bincount(word, minlength=len(words))
        yield from ((words[int(w)].as_py(), int(count[w])) for w in np.flatnonzero(count >= least))
        if longest > 1:
            within = text[1:] == text[:-1]
            pair, count = np.unique(word[:-1][within] * len(words) + word[1:][within], return_counts=True)
            for p, n in zip(pair[count >= least].tolist(), count[count >= least].tolist(), strict=True):
                yield f"{words[p // len(words)].as_py()} {words[p % len(words)].as_py()}", n


def find_head(documents: DataFrame, longest: int, buckets: int) -> Head:
    """The head of the vocabulary: at most ``HEAD`` words and as many pairs, of bounded length."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(frequent_features(batch["text"], longest))
            yield pa.record_batch([pa.array([f for f, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())],
                                  ["feature", "n"])

    counts = (documents.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(count, "feature string, n long")
              .where(F.length("feature") <= HEAD_LETTERS).groupBy("feature").agg(F.sum("n").alias("n")))
    pair = F.contains("feature", F.lit(" "))
    top = counts.where(~pair).orderBy(F.desc("n"), "feature").limit(HEAD).select("feature")
    words = [r.feature for r in top.collect()]
    head = Head(pa.array(words, pa.string()), np.array([zlib.crc32(w.encode()) for w in words], np.uint32))
    if longest > 1:
        pairs = [r.feature for r in counts.where(pair).orderBy(F.desc("n"), "feature").limit(HEAD).collect()]
        ends = [_place_in(pa.array([p.split(" ")[k] for p in pairs], pa.string()), head.words) for k in (0, 1)]
        key = head.pair_key(*ends)
        order = np.argsort(key)
        head.pairs = key[order]
        head.buckets = np.array([zlib.crc32(p.encode()) % buckets for p in pairs], np.int64)[order]
        head.pairs, head.buckets = head.pairs[head.pairs >= 0], head.buckets[head.pairs >= 0]
    return head


def bucket_totals(documents: DataFrame, longest: int, buckets: int, head) -> np.ndarray:
    """How many features of all ``documents`` fall into each bucket."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for run in runs(batch["text"], RUN_BYTES):
                total += np.bincount(features(run, longest, buckets, head.value)[1], minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.record_batch([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    rows = (documents.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(add, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    for bucket, n in rows:
        totals[bucket] = n
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to the weight: its log odds in thousandths, each bucket counted once more."""
    s_all, t_all, n = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log(float((t + 1) * (s_all + n)) / float((s + 1) * (t_all + n))))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def importance_scores(documents: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS,
                      seed: int = SEED) -> DataFrame:
    """One row per document: doc_id, n_words, n_features, weight and score.

    The score is the weight plus Gumbel noise that depends on ``seed`` and doc_id only.
    NULL texts have no features and weigh 0, as do all texts if both tables are empty.
    A NULL id has the noise of the empty id; rows that repeat an id share theirs.
    Other columns than ``doc_id`` and ``text`` are not read.
    """
    context = documents.sparkSession.sparkContext
    head = context.broadcast(find_head(documents, longest, buckets))
    gains = context.broadcast(bucket_gains(bucket_totals(documents, longest, buckets, head),
                                           bucket_totals(target, longest, buckets, head)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for run in runs(batch["text"], RUN_BYTES):
                text, bucket, words = features(run, longest, buckets, head.value)
                # Sums of whole numbers below 2^53 are exact in doubles.
                weight = np.bincount(text, gains.value[bucket], len(run)).astype(np.int64)
                yield pa.record_batch([batch["doc_id"].slice(done, len(run)), pa.array(words),
                                       pa.array(np.bincount(text, minlength=len(run))), pa.array(weight)],
                                      ["doc_id", "n_words", "n_features", "weight"])
                done += len(run)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(weigh, f"doc_id {id_type}, n_words long, n_features long, weight long")
            .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))))


def rank_rows(rows: DataFrame, order: list) -> DataFrame:
    """Add ``rank``: 1, 2, 3... in ``order`` over all rows, without bringing them to one task."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Once stored, the number of a row holds its range in the upper bits, and its place there in the lower 33.
    placed = (rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
              .withColumn("_at", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("_at", 33)
    sizes = sorted(tuple(r) for r in placed.groupBy(part.alias("part")).count().collect())    # one row for each range
    before = np.cumsum([0] + [n for _, n in sizes])[:-1].tolist()
    starts = rows.sparkSession.createDataFrame(
        [(p, b) for (p, _), b in zip(sizes, before, strict=True)], "_part long, _before long")
    return (placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn("rank", F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1).drop("_at", "_part", "_before"))


def resample(documents: DataFrame, target: DataFrame, percent: int = PERCENT_DRAWN, least_words: int = LEAST_WORDS,
             longest: int = 1, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """``importance_scores`` with ``rank``: the place of the drawn documents, NULL for all others.

    ``percent`` of the documents with at least ``least_words`` words are drawn, rounded
    down. Equal scores are drawn in order of doc_id, a NULL id last.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    scored = importance_scores(documents, target, longest, buckets, seed).checkpoint()
    fit = scored.where(F.col("n_words") >= least_words)
    drawn = percent * fit.count() // 100
    ranked = rank_rows(fit, [F.desc("score"), F.asc_nulls_last("doc_id")])
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(F.col("n_words") < least_words), allowMissingColumns=True)


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Every document's weight as benchmark-like text, and the places of the drawn tenth."""
    drawn = resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
