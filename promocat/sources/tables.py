"""Readers for the catalog's input tables and the shared work folder.

Every table is one Parquet dataset under a root folder (``<root>/<name>.parquet``).
Reads are lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the table ``name`` under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def records(spark: SparkSession, root: str, columns: list[str] | None = None,
            where: Column | None = None) -> DataFrame:
    """Feed records with each ``record_id`` once.

    A record landed twice carries the same ``record_id`` and identical values,
    so keeping any copy is exact, and a filter on record values can run before
    the de-duplicating shuffle.  Selecting the needed columns first keeps that
    shuffle narrow.
    """
    feed = table(spark, root, "feed_records")
    if where is not None:
        feed = feed.filter(where)
    if columns is not None:
        wanted = ["record_id"] + [c for c in columns if c != "record_id"]
        feed = feed.select(*wanted)
    return feed.dropDuplicates(["record_id"])


def latest_date_rows(snapshots: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """Rows of the greatest date.

    The date is a scalar subquery, so a store partitioned by it is pruned to one partition.
    """
    return snapshots.filter(F.col(date_col) == snapshots.agg(F.max(date_col)).scalar())


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` names shared storage.  Only a local
    session without that setting gets a private temporary folder, which is
    then also registered as its checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="promocat-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/promocat/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a folder (see ``work_dir``)."""
    if not spark.sparkContext.getCheckpointDir():
        base = spark.conf.get("spark.checkpoint.dir", None)
        if base:
            spark.sparkContext.setCheckpointDir(base)
        else:
            work_dir(spark, "checkpoints")
