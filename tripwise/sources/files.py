"""Reading lists of monthly files whose column types drift between files."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripwise.sources.trips import align_to


def read_monthly_files(spark: SparkSession, paths: list[str], schema: StructType | None = None) -> DataFrame:
    """Read monthly Parquet files as one table under ``schema``.

    Files are grouped by their own schema (read from the footers), each group
    is read in one scan, aligned to ``schema`` by column name with casts (a
    column a file lacks is NULL), and the groups are unioned. This reads
    files whose types disagree (e.g. a fee stored as int32 in some months and
    double in others), which one merged scan refuses, while the plan grows by
    one branch per distinct layout rather than per file. Without ``schema``
    the first file's schema is the target.
    """
    groups: dict[str, list[str]] = defaultdict(list)
    schemas: dict[str, StructType] = {}
    for p in paths:
        s = spark.read.parquet(p).schema
        groups[s.json()].append(p)
        schemas.setdefault(s.json(), s)
    target = schema or spark.read.parquet(paths[0]).schema
    frames = [align_to(spark.read.schema(schemas[k]).parquet(*ps), target) for k, ps in groups.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
