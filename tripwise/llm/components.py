"""Connected components of links between texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TASK_LINKS = 1_000_000      # so many links are solved in one task; more take steps over all tasks


def roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` numbers the smallest that the links ``a``, ``b`` lead to."""
    root = np.arange(n)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return root
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links = pa.Table.from_batches(batches)
    coded = pa.chunked_array(links["a"].chunks + links["b"].chunks).combine_chunks().dictionary_encode()
    order = pc.sort_indices(coded.dictionary)
    place = np.empty(len(order), np.int64)
    place[order.to_numpy()] = np.arange(len(order))
    ends = place[coded.indices.to_numpy()].reshape(2, -1)
    ids = coded.dictionary.take(order)
    yield pa.record_batch([ids, ids.take(pa.array(roots(*ends, len(ids))))], ["id", "component"])


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for all ids in ``links`` (a, b); the component is its smallest id.

    Many links are solved in steps. Every step points the larger neighbours of an id at
    the smallest one, then the smaller ones, until all links of a component lead to its
    smallest id. Steps are written to the checkpoint folder. A well-connected id only
    ever meets narrow rows, in joins that Spark can split.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = edges.checkpoint()
    n_links = edges.count()
    if 0 < n_links <= TASK_LINKS:
        kind = edges.schema["a"].dataType.simpleString()
        return edges.coalesce(1).mapInArrow(_solve, f"id {kind}, component {kind}")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                  .unionByName(least.where("least < a").select("a", F.col("least").alias("b")))
                  .where("a != b").distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        edges = (larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b")))
                 .where("a != b").distinct().checkpoint())
        # Unchanged links have the same number and the same sum of hashes.
        new = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if new == state:
            return (edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
                    .unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct())
        state = new
