"""Streaming jobs over arriving trip rows.

Every job reads the trip tables as file streams, processes what is there
(``availableNow``) and keeps its progress in a checkpoint folder next to its
output, so a stopped job restarted on the same folder continues where it
stopped without losing or repeating rows. Sinks are either Spark's file sink
(exactly-once through its commit log) or ``foreachBatch`` writes keyed by the
batch id, which a replayed batch overwrites instead of duplicating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions import slot_label
from tripwise.operators.duplicates import count_rare_copies
from tripwise.plans.quality import (
    DEDUPE_TRIPS_SQL,
    QUARANTINE_BAD_TRIPS_SQL,
    QUARANTINE_COLUMNS,
    quarantine_reason,
    with_rule_checks,
)
from tripwise.sources.tables import GREEN, GREEN_LEGACY, HVFHV, read_table, ZONES
from tripwise.sources.trips import CANONICAL_COLUMNS, TRIP_FACTS_SQL, align_to, green_facts, hvfhv_facts
from tripwise.streaming.sources import (
    harmonized_green_stream,
    path_exists,
    stream_sources,
    trip_fact_stream,
)
from tripwise.functions import file_month, file_year


def _read_output(spark: SparkSession, path: str, schema) -> DataFrame:
    """What a stream wrote to ``path``; empty when no batch has written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _by_batch_id(path: str):
    """Write each micro-batch under ``batch_id=<id>``; a replay replaces it."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))
    return write


def running_zone_counts(spark: SparkSession, root: str, out: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Running trips per service and drop-off zone.

    A stateful streaming aggregate: its state holds one count per (service,
    zone), so it stays as small as the zone list however long the stream
    runs. After each batch the full, current table replaces the output.
    """
    facts = trip_fact_stream(spark, root, max_files_per_trigger)
    counts = (facts.where(F.col("dropoff_zone").isNotNull()).groupBy("service", "dropoff_zone")
              .agg(F.count(F.lit(1)).alias("trips")))
    _run(counts.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(f"{out}/result")),
         f"{out}/_checkpoint")
    return _read_output(spark, f"{out}/result", counts.schema)


def running_slot_counts(spark: SparkSession, root: str, out: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Running hour-of-day slot demand per service (NULL slot included)."""
    facts = trip_fact_stream(spark, root, max_files_per_trigger)
    counts = (facts.groupBy("service", F.hour("slot_ts").alias("_h")).agg(F.count(F.lit(1)).alias("trips"))
              .select("service", slot_label("_h").alias("slot"), "trips"))
    _run(counts.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(f"{out}/result")),
         f"{out}/_checkpoint")
    return _read_output(spark, f"{out}/result", counts.schema)


def window_15min_counts(spark: SparkSession, root: str, out: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Trips per service, pick-up zone and 15-minute pick-up window.

    The rows of each micro-batch are counted per window and the counts stored
    under its batch id; the totals are a grouped sum over them. The stream
    itself only carries rows, so it keeps no state, needs no watermark, and a
    row that arrives days late still counts once in its own window.
    """
    facts = trip_fact_stream(spark, root, max_files_per_trigger)
    t = facts.where(F.col("pickup_ts").isNotNull() & F.col("pickup_zone").isNotNull())

    def count(rows: DataFrame) -> DataFrame:
        w = F.window("pickup_ts", "15 minutes").alias("w")
        return (rows.groupBy("service", "pickup_zone", w).agg(F.count(F.lit(1)).alias("trips"))
                .select("service", "pickup_zone", F.col("w.start").alias("window_start"),
                        F.col("w.end").alias("window_end"), "trips"))

    store = _by_batch_id(f"{out}/partials")
    _run(t.writeStream.outputMode("append").foreachBatch(lambda batch, batch_id: store(count(batch), batch_id)),
         f"{out}/_checkpoint")
    schema = count(t).schema.add("batch_id", "long")
    return (_read_output(spark, f"{out}/partials", schema)
            .groupBy("service", "pickup_zone", "window_start", "window_end")
            .agg(F.sum("trips").cast("bigint").alias("trips")))


def dedupe_stream(spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drop repeated deliveries of identical rows from the arriving stream.

    Rows are equal only within one table and one monthly file, because the
    file name is itself a source column. Each micro-batch therefore drops its
    own repeats, then drops rows already stored for the same table and file
    by earlier batches (a partition-pruned read of the output) and writes
    the rest under its batch id. No streaming state or watermark is kept, so
    nothing is ever discarded as late, and a replayed batch replaces its own
    earlier attempt. Returns the distinct rows in canonical columns.
    """
    green, legacy, hvfhv = stream_sources(spark, root, max_files_per_trigger)
    wide = (green.withColumn("_table", F.lit(GREEN))
            .unionByName(align_to(legacy, green.schema).withColumn("_table", F.lit(GREEN_LEGACY)))
            .unionByName(hvfhv.withColumn("_table", F.lit(HVFHV)), allowMissingColumns=True))
    rows_path = f"{out}/rows"
    columns = wide.columns
    stored_schema = wide.schema.add("batch_id", "long")

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = count_rare_copies(batch, columns).select(*columns)
        if path_exists(spark, rows_path):
            files = [r.source_file for r in batch.select("source_file").distinct().collect()]
            earlier = (spark.read.schema(stored_schema).parquet(rows_path)
                       .where(F.col("source_file").isin(files) & (F.col("batch_id") < batch_id))
                       .select(*columns))
            same = [fresh[c].eqNullSafe(earlier[c]) for c in columns]
            fresh = fresh.join(earlier, same, "left_anti")
        # Writing sorts the rows of a task by file; Spark splits files that are too large for one task.
        (fresh.hint("rebalance", F.col("_table"), F.col("source_file"))
         .withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("_table", "source_file", "batch_id")
         .parquet(rows_path))

    _run(wide.writeStream.outputMode("append").foreachBatch(write), f"{out}/_checkpoint")
    stored = _read_output(spark, rows_path, stored_schema)
    is_green = F.col("_table") != F.lit(HVFHV)
    green_rows = green_facts(stored.where(is_green))
    hvfhv_rows = hvfhv_facts(stored.where(~is_green))
    return green_rows.unionByName(hvfhv_rows).select(*CANONICAL_COLUMNS)


def ingest_stream(spark: SparkSession, root: str, store: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Append arriving trip rows to the partitioned trip store (file sink,
    exactly-once across restarts); returns stored rows per service and
    reporting month."""
    green, legacy, hvfhv = stream_sources(spark, root, max_files_per_trigger)
    g = harmonized_green_stream(green, legacy).select(F.lit("green").alias("service"), "*")
    h = hvfhv.select(F.lit("hvfhv").alias("service"), "*")
    wide = g.unionByName(h, allowMissingColumns=True)
    wide = wide.withColumn("year", file_year("source_file")).withColumn("month", file_month("source_file"))
    _run(wide.writeStream.outputMode("append").format("parquet").option("path", store)
         .partitionBy("service", "year", "month"), f"{store}/_checkpoint")
    return (spark.read.parquet(store).groupBy("service", "year", "month")
            .agg(F.count(F.lit(1)).alias("rows")))


def quarantine_stream(spark: SparkSession, root: str, out: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate arriving rows: valid ones go to ``accepted``, failing ones to
    ``quarantine`` with the first rule they break (bad_distance, bad_zone,
    bad_time). Each micro-batch is written under its batch id to both
    outputs, so a replayed batch replaces its earlier attempt."""
    facts = trip_fact_stream(spark, root, max_files_per_trigger)
    zones = read_table(spark, root, ZONES)
    checked = with_rule_checks(facts, zones).withColumn("reason", quarantine_reason())

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _by_batch_id(f"{out}/accepted")(batch.where(F.col("reason").isNull()).select(
                *CANONICAL_COLUMNS), batch_id)
            _by_batch_id(f"{out}/quarantine")(batch.where(F.col("reason").isNotNull()).select(
                *QUARANTINE_COLUMNS), batch_id)
        finally:
            batch.unpersist()

    _run(checked.writeStream.outputMode("append").foreachBatch(write), f"{out}/_checkpoint")
    schema = checked.select(*QUARANTINE_COLUMNS).schema.add("batch_id", "long")
    return _read_output(spark, f"{out}/quarantine", schema).select(*QUARANTINE_COLUMNS)


# Final results of the streaming jobs equal these batch queries (DuckDB).
RUNNING_ZONE_COUNTS_SQL = TRIP_FACTS_SQL + """
SELECT service, dropoff_zone, COUNT(*) AS trips FROM trips WHERE dropoff_zone IS NOT NULL GROUP BY ALL
"""

RUNNING_SLOT_COUNTS_SQL = TRIP_FACTS_SQL + """
SELECT service, slot, COUNT(*) AS trips FROM trips GROUP BY ALL
"""

WINDOW_15MIN_COUNTS_SQL = TRIP_FACTS_SQL + """
SELECT service, pickup_zone, time_bucket(INTERVAL 15 MINUTE, pickup_ts) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, pickup_ts) + INTERVAL 15 MINUTE AS window_end, COUNT(*) AS trips
FROM trips WHERE pickup_ts IS NOT NULL AND pickup_zone IS NOT NULL GROUP BY ALL
"""

STREAM_INGEST_SQL = TRIP_FACTS_SQL + """
SELECT service, year, month, COUNT(*) AS rows FROM trips GROUP BY ALL
"""

STREAM_QUARANTINE_SQL = QUARANTINE_BAD_TRIPS_SQL.replace(
    "SELECT *, COUNT(*) AS copies FROM green_trips GROUP BY ALL",
    "SELECT *, 1 AS copies FROM green_trips").replace(
    "SELECT *, COUNT(*) AS copies FROM green_trips_legacy GROUP BY ALL",
    "SELECT *, 1 AS copies FROM green_trips_legacy").replace(
    "SELECT *, COUNT(*) AS copies FROM hvfhv_trips GROUP BY ALL",
    "SELECT *, 1 AS copies FROM hvfhv_trips")

STREAM_DEDUPE_SQL = DEDUPE_TRIPS_SQL.replace(", copies\nFROM checked", "\nFROM checked")
