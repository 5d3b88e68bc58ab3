"""Ranked lexical search of many items at once, by dense products of bounded tiles.

Each item is searched in all documents. Scores follow BM25 with whole numbers, so that
they are the same however documents are split. A task lays the impacts of a run of
documents out as a dense matrix (documents by terms), and multiplies it with the
matrix of terms by items. Both hold only the terms that a tile of items uses. Doubles
add whole numbers exactly up to 2^53; a tile has so few terms that no sum gets there.

A task keeps the best documents of each item, documents with equal scores in order of
doc_id, so that ties at the last place are settled alike everywhere.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.llm.words import LETTERS_AND_DIGITS, split_words, text_runs
from tripwise.sources.tables import read_table

BEST = 10
LENGTH_PERCENT = 90         # how far a document's length counts
ITEM_BYTES = 16_000_000     # of items that are sent to all tasks at once
TILE_ITEMS = 256
TILE_TERMS = 2048           # times the largest impact, 1000 * ln(2^64) * 10^6, this stays below 2^53
TILE_DOCUMENTS = 1000
RUN_BYTES = 2_000_000
LAST = np.iinfo(np.int64).max


@dataclass
class Items:
    """Items that are searched together: their ids, different terms, and (item, term) pairs by item."""

    ids: pa.Array
    vocabulary: pa.Array
    item: np.ndarray
    term: np.ndarray

    def tiles(self) -> Iterator[tuple[int, int, list[tuple[np.ndarray, np.ndarray]]]]:
        """First item and number of items of each tile, then its terms with their matrix (terms by items), in parts."""
        for start in range(0, len(self.ids), TILE_ITEMS):
            n = min(TILE_ITEMS, len(self.ids) - start)
            a, b = np.searchsorted(self.item, [start, start + n])
            terms, column = np.unique(self.term[a:b], return_inverse=True)
            parts = []
            for low in range(0, len(terms), TILE_TERMS):
                some = (column >= low) & (column < low + TILE_TERMS)
                matrix = np.zeros((min(TILE_TERMS, len(terms) - low), n))
                matrix[column[some] - low, self.item[a:b][some] - start] = 1
                parts.append((terms[low:low + TILE_TERMS], matrix))
            yield start, n, parts


def read_items(ids: pa.Array, texts: pa.Array) -> Items:
    text, word, words = split_words(texts, LETTERS_AND_DIGITS)
    pair = np.unique(text * max(1, len(words)) + word)
    return Items(ids, words, pair // max(1, len(words)), pair % max(1, len(words)))


def term_counts(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text; then text, term and number of all terms of the vocabulary that occur."""
    text, word, words = split_words(texts, LETTERS_AND_DIGITS)
    term = pc.index_in(words, value_set=vocabulary).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)[word]
    width = max(1, len(vocabulary))
    pair, count = np.unique((text * width + term)[term >= 0], return_counts=True)
    return np.bincount(text, minlength=len(texts)), pair // width, pair % width, count


def corpus_statistics(documents: DataFrame, items) -> tuple[int, int, np.ndarray]:
    """Documents with terms, terms with repeats, and the documents that hold each term of the items."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(items.value.vocabulary)
        total = np.zeros(size + 2, np.int64)
        for batch in batches:
            for run in text_runs(batch["text"], RUN_BYTES, TILE_DOCUMENTS):
                words, _, term, _ = term_counts(run, items.value.vocabulary)
                total[:size] += np.bincount(term, minlength=size)
                total[size:] += [np.count_nonzero(words), words.sum()]
        filled = np.flatnonzero(total)
        yield pa.record_batch([pa.array(filled), pa.array(total[filled])], ["term", "n"])

    total = np.zeros(len(items.value.vocabulary) + 2, np.int64)
    for term, n in documents.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        total[term] = n
    return int(total[-2]), int(total[-1]), total[:-2]


def best_rows(item: np.ndarray, score: np.ndarray, doc: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best rows of each item: highest score, then lowest document."""
    order = np.lexsort((doc, -score, item))
    ranked = item[order]
    first = np.searchsorted(ranked, ranked)
    return order[np.arange(len(order)) - first < k]


def search_chunk(documents: DataFrame, items: Items, id_type: str, k: int) -> DataFrame:
    """(item, item_id, doc_id, score) of the best documents that each task finds for ``items``."""
    shared = documents.sparkSession.sparkContext.broadcast(items)
    n_docs, n_terms, held = corpus_statistics(documents.select("text"), shared)
    weights = documents.sparkSession.sparkContext.broadcast(
        np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], np.int64))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        best = [np.empty(0, np.int64)] * 3              # item, score, doc_id
        floor = np.ones(len(items.ids), np.int64)       # the least score that may still count
        for batch in batches:
            ids = batch["doc_id"].fill_null(LAST).to_numpy(zero_copy_only=False)
            done = 0
            for run in text_runs(batch["text"], RUN_BYTES, TILE_DOCUMENTS):
                words, text, term, count = term_counts(run, items.vocabulary)
                length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * words * n_docs // max(1, n_terms)
                impact = weights.value[term] * (1_000_000_000 * count // (1000 * count + 8 * length[text]))
                found = [best]
                for start, n, parts in items.tiles():
                    scores = np.zeros((len(run), n), np.int64)
                    for terms, matrix in parts:
                        column = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
                        some = terms[column] == term
                        impacts = np.zeros((len(run), len(terms)))
                        impacts[text[some], column[some]] = impact[some]
                        scores += (impacts @ matrix).astype(np.int64)
                    # Everything that ties with the last place of this run stays for now.
                    last = np.partition(scores, -k, axis=0)[-k] if len(run) > k else 1
                    row, item = np.nonzero(scores >= np.maximum(last, floor[start:start + n]))
                    found.append([start + item, scores[row, item], ids[done + row]])
                best = [np.concatenate(x) for x in zip(*found, strict=True)]
                kept = best_rows(*best, k)
                best = [x[kept] for x in best]
                lowest = np.full(len(floor), LAST)
                np.minimum.at(lowest, best[0], best[1])
                floor = np.where(np.bincount(best[0], minlength=len(floor)) == k, lowest, 1)
                done += len(run)
        item, score, doc = best
        yield pa.record_batch([pa.array(item), items.ids.take(pa.array(item)), pa.array(doc, mask=doc == LAST), pa.array(score)],
                              ["item", "item_id", "doc_id", "score"])

    return documents.mapInArrow(search, f"item long, item_id {id_type}, doc_id long, score long")


def search(documents: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` best documents of each row of ``queries`` (item_id, text): item_id, rank, doc_id, score.

    Only scores above 0 count. Equal scores are in order of doc_id, a NULL id last. Texts
    without terms, NULL among them, find nothing and are never found. Repeated rows
    of either table stand for themselves. ``queries`` are sent to all tasks in chunks of
    about ``ITEM_BYTES``, each with two passes over the documents.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    queries = queries.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = size // ITEM_BYTES + 1
    results = []
    for chunk in range(chunks):
        table = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(chunks)) == chunk).toArrow()
        items = read_items(table["item_id"].combine_chunks(), table["text"].combine_chunks())
        results.append(search_chunk(documents, items, queries.schema["item_id"].dataType.simpleString(), k).withColumn("chunk", F.lit(chunk)))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    place = F.row_number().over(Window.partitionBy("chunk", "item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
