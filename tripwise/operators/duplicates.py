"""Exact repeated rows: counting them and re-expanding them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.operators.lookup import bounded_broadcast
from tripwise.session import ensure_checkpoint_dir

# Row hashes are 8 bytes each, so more of them than of lookup rows can be sent to every executor.
BROADCAST_MAX_HASHES = 1_000_000


def row_key(cols: list[str]) -> Column:
    """128 bits that tell rows apart by the values of ``cols``.

    NULL equals NULL and NaN equals NaN. Finding repeated rows by it shuffles a few
    bytes in place of all columns.
    """
    # Hashes skip NULLs, so which columns are NULL is hashed too.
    missing = F.concat(*[F.isnull(c).cast("int").cast("string") for c in cols])
    return F.struct(F.xxhash64(missing, *cols).alias("a"), F.xxhash64(F.lit(1), missing, *cols).alias("b"))


def count_copies(df: DataFrame, cols: list[str], count_col: str = "copies") -> DataFrame:
    """One row per distinct value of ``cols`` with how often it occurs.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN. The count
    is combined map-side before the shuffle, so a value repeated in a third
    of all rows still sends one partial row per task.
    """
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))


def count_rare_copies(df: DataFrame, cols: list[str], count_col: str = "copies") -> DataFrame:
    """The result of ``count_copies``, for tables in which most rows occur once.

    Grouping by all columns makes every task hold whole rows, although hardly any
    combine. Here a first pass counts 64-bit hashes of the rows. A row whose hash
    occurs once has no copy and passes straight through; only the others are grouped
    by all columns, which also tells apart different rows with the same hash.

    The first pass runs at once; ``df`` is read again for the result.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Grouping returns -0.0 as 0.0, so rows that are not grouped do too.
    floats = {c for c, kind in df.dtypes if kind in ("float", "double")}
    rows = df.select(*[(F.col(c) + F.lit(0).cast("float")).alias(c) if c in floats else F.col(c) for c in cols])
    # Not kept as a column: Spark would restate what it equals for every later name of each column.
    row_hash = F.xxhash64(*cols)
    repeated = bounded_broadcast(
        rows.groupBy(row_hash.alias("_hash")).count().where("count > 1").select("_hash").checkpoint(), BROADCAST_MAX_HASHES)
    may_repeat = row_hash == F.col("_hash")
    once = rows.join(repeated, may_repeat, "left_anti").select(*cols, F.lit(1).cast("long").alias(count_col))
    return once.unionByName(count_copies(rows.join(repeated, may_repeat, "left_semi"), cols, count_col))


def expand_counts(df: DataFrame, count_col: str, chunk_rows: int = 100_000) -> DataFrame:
    """Repeat each row ``count_col`` times (rows with counts <= 0 vanish).

    A large count is first cut into chunks of at most ``chunk_rows``, and the
    chunks are spread over tasks before they are expanded, so one heavily
    repeated row is not written out by a single task.
    """
    n = F.col(count_col)
    chunks = (df.where(n > 0)
              .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.ceil(n / F.lit(chunk_rows)) - 1)))
              .withColumn("_size", F.least(F.lit(chunk_rows), n - F.col("_chunk") * F.lit(chunk_rows))))
    keys = [c for c in df.columns if c != count_col]
    # An explicit partition count: the chunk rows are tiny, and adaptive
    # execution would otherwise coalesce them back into a single task.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = chunks.repartition(parts, *[F.col(c) for c in keys], F.col("_chunk"))
    return (spread.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_size"))))
            .drop("_chunk", "_size", "_copy"))
