"""Which sets of a group overlap enough, by blocked products of their incidence matrix.

A group holds sets that may be alike, such as the shingles of texts that share a
bucket. Groups are cut into blocks of bounded size. Within a block, the incidence
matrix (sets by elements) is multiplied with its own transpose, a tile of elements
at a time. That adds up the overlap of all pairs, which never leave the task. After
each tile, pairs are discarded whose overlap can't reach what their sizes demand.

Copies of one text mostly lie close to one of them. This leader joins every block of
its group, so that one round connects most sets across blocks. Only sets that are
still apart from the leader are then compared with the other blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.components import connected_components

BLOCK_SETS = 1024           # sets of a block
BLOCK_ELEMENTS = 1_000_000  # elements of a block, unless one set has more
TILE = 2048                 # elements multiplied at once


def overlapping(row: np.ndarray, element: np.ndarray, n: int, percent: int) -> np.ndarray:
    """Which of ``n`` sets are alike: a matrix of booleans.

    ``row`` and ``element`` list the elements of the sets, without repeats. Two sets
    are alike if 100 x intersection >= ``percent`` x union.
    """
    alike = np.zeros((n, n), bool)
    size = np.bincount(row, minlength=n)
    # An intersection is at least ``percent`` of the larger set, so a set needs that many shared elements.
    while len(row):
        _, column, count = np.unique(element, return_inverse=True, return_counts=True)
        shared = count[column] > 1
        hopeful = 100 * np.bincount(row[shared], minlength=n) >= percent * size
        keep = shared & hopeful[row]
        if keep.all():
            break
        row, element = row[keep], element[keep]
    if not len(row):
        return alike
    alive, place = np.unique(row, return_inverse=True)
    total = size[alive][:, None] + size[alive][None, :]
    needed = -(-percent * total // (100 + percent))
    left = np.bincount(place)
    overlap = np.zeros(needed.shape, np.int64)
    order = np.argsort(column, kind="stable")
    place, column = place[order], column[order]
    ends = np.searchsorted(column, np.arange(0, column[-1] + 1 + TILE, TILE))
    active = np.ones(len(alive), bool)
    for a, b in zip(ends[:-1], ends[1:], strict=True):
        rows = np.flatnonzero(active)
        if len(rows) < 2:
            break
        number = np.cumsum(active) - 1
        some = active[place[a:b]]
        tile = np.zeros((len(rows), TILE), np.float32)     # exact: a tile adds at most 2048 to an overlap
        tile[number[place[a:b][some]], column[a:b][some] % TILE] = 1
        overlap[np.ix_(rows, rows)] += (tile @ tile.T).astype(np.int64)
        left = left - np.bincount(place[a:b], minlength=len(left))
        open_pairs = overlap + np.minimum(left[:, None], left[None, :]) >= needed
        np.fill_diagonal(open_pairs, False)
        active &= open_pairs.any(axis=1)
    reached = (overlap >= needed) & active[:, None] & active[None, :]
    np.fill_diagonal(reached, False)
    alike[np.ix_(alive, alive)] = reached
    return alike


def first_of_class(alike: np.ndarray) -> np.ndarray:
    """For each row, the first row that it is connected with."""
    first = np.full(len(alike), -1)
    for start in range(len(alike)):
        if first[start] >= 0:
            continue
        reached = np.zeros(len(alike), bool)
        reached[start] = True
        new = reached.copy()
        while new.any():
            new = alike[new].any(axis=0) & ~reached
            reached |= new
        first[reached] = start
    return first


def _links(blocks: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Links (a, b) that connect the alike sets of each block, one for each set at most."""
    def link(table: pa.Table) -> pa.Table:
        ids, sets = table["id"].combine_chunks(), [np.frombuffer(x.as_py(), np.uint64) for x in table["elements"]]
        sizes = [len(x) for x in sets]
        first = first_of_class(overlapping(np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets), len(sets), percent))
        linked = np.flatnonzero(first != np.arange(len(first)))
        return pa.table([ids.take(pa.array(linked)), ids.take(pa.array(first[linked]))], ["a", "b"])

    return (blocks.select(*keys, "id", "elements").groupBy(*keys)
            .applyInArrow(link, "a binary, b binary").where("a != b"))


def candidate_groups(members: DataFrame) -> DataFrame:
    """(id, group, weight) of all ids that share buckets, from different rows (bucket, id).

    Ids belong to one group if buckets connect them. The weight tells with how many
    others an id shares buckets, so it is largest in the middle of a group.
    """
    buckets = members.groupBy("bucket").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("size")).where("size > 1")
    # Once the buckets are stored, Spark can split a large one in this join.
    placed = members.join(buckets.checkpoint(), "bucket").select("id", "first", "size").checkpoint()
    groups = connected_components(placed.select(F.col("id").alias("a"), F.col("first").alias("b")))
    reach = placed.groupBy("id").agg(F.sum("size").alias("weight"))
    return groups.withColumnRenamed("component", "group").join(reach, "id").checkpoint()


def connect_sets(sets: DataFrame, percent: int) -> DataFrame:
    """(id, component) of the sets that are alike, from (group, id, weight, elements).

    ``elements`` are the different elements as packed 64-bit numbers. The set with the
    largest ``weight`` leads its group. Sets without any like them are left out. No id may repeat.
    """
    sizes = sets.groupBy("group").agg(
        F.max(F.struct("weight", "id")).alias("leader"), F.count(F.lit(1)).alias("n"),
        F.sum(F.length("elements") / 8).alias("elements"))
    groups = (sizes.where("n > 1").select(
        "group", F.col("leader.id").alias("leader"),
        F.ceil(F.greatest(F.col("n") / BLOCK_SETS, F.col("elements") / BLOCK_ELEMENTS)).alias("blocks")).checkpoint())
    placed = (sets.join(groups, "group").withColumn("block", F.pmod(F.xxhash64("id"), "blocks")))
    leads = F.col("id") == F.col("leader")
    every_block = F.when(leads, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("block"))
    links = _links(placed.withColumn("block", F.explode(every_block)), ["group", "block"], percent).checkpoint()
    components = connected_components(links).checkpoint()
    large = groups.where("blocks > 1")
    if large.isEmpty():
        return components
    # Sets that are apart from their group's leader meet those of all other blocks.
    placed = (placed.where("blocks > 1").join(components, "id", "left")
              .withColumn("component", F.coalesce("component", "id")).checkpoint())
    led = placed.where(leads).select("group", F.col("component").alias("main"))
    placed = placed.join(led, "group").withColumn("apart", F.col("component") != F.col("main")).checkpoint()
    spread = (placed.groupBy("group").agg(F.count_if("apart").alias("n"), F.sum(F.when(F.col("apart"), F.length("elements") / 8)).alias("size"))
              .where("n > 0").select("group", F.ceil(F.greatest(F.col("n") / BLOCK_SETS, F.col("size") / BLOCK_ELEMENTS)).alias("parts")))
    part = F.pmod(F.xxhash64("id", F.lit(1)), "parts")
    placed = placed.join(spread, "group")
    columns = ["group", "id", "elements", "block", "part"]
    meeting = (placed.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(*columns)
               .unionByName(placed.where("apart").withColumn("part", part)
                            .withColumn("home", F.col("block"))
                            .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                            .where("block != home").select(*columns)))
    more = _links(meeting, ["group", "block", "part"], percent).checkpoint()
    return connected_components(more.unionByName(components.select(F.col("id").alias("a"), F.col("component").alias("b"))))
