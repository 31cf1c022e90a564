"""Additive schema evolution: older files lack columns that newer ones carry."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_merged(spark: SparkSession, root: str) -> DataFrame:
    """Read a store whose files were written with older and newer schemas.

    Parquet footers are merged, so rows from older files read the newer
    nullable columns as NULL.
    """
    return spark.read.option("mergeSchema", "true").parquet(root)


def evolve_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Give ``df`` every column of ``schema`` (missing ones as typed NULLs), in schema order."""
    present = set(df.columns)
    return df.select(*[F.col(f.name).cast(f.dataType) if f.name in present
                       else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def union_offers(frames: list[DataFrame]) -> DataFrame:
    """Bag union of per-source frames by column name (duplicates kept; missing columns NULL)."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
