"""Folders of snapshots that can be written again without deleting anything.

Every write goes to a folder of its own, ``rows/version=<n>-<random>``, with
one ``snapshot_id=<id>`` folder per snapshot.  When the rows are complete,
their snapshots are listed in the small table ``versions``; readers take the
last listed version of each snapshot.  So a later write replaces a snapshot
whoever wrote it before, an unfinished write is never seen, and snapshots
that a write does not hold stay as they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

VERSIONS_SCHEMA = "snapshot_id bigint, version string"


def read_or_none(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """The Parquet table at ``path``, or None while nothing was written there yet."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target):
        return None
    return spark.read.schema(schema).parquet(path)


def write_snapshots(df: DataFrame, path: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Write ``df`` to the new folder ``path``, one folder per snapshot.

    Rows are rebalanced by snapshot first, so the number of files follows the data.
    """
    writer = df.hint("rebalance", "snapshot_id").write.options(**(options or {}))
    writer.partitionBy("snapshot_id").format(fmt).save(path)


def replace_snapshots(
    df: DataFrame, folder: str, fmt: str = "parquet", options: dict[str, str] | None = None, apart: bool = True
) -> None:
    """Make the snapshots in ``df`` the current ones of ``folder``.

    With ``apart=False`` they share files, which suits many snapshots; every write
    to the folder must then do so.
    """
    spark = df.sparkSession
    known = read_or_none(spark, f"{folder}/versions", VERSIONS_SCHEMA)
    last = known.agg(F.max("version")).first()[0] if known is not None else None
    number = int(last.split("-")[0]) + 1 if last else 1
    version = f"{number:09d}-{uuid.uuid4().hex[:12]}"
    path = f"{folder}/rows/version={version}"
    if apart:
        write_snapshots(df, path, fmt, options)
    else:
        df.write.options(**(options or {})).format(fmt).save(path)
    written = spark.read.options(**(options or {})).schema(df.schema).format(fmt).load(path)
    listed = written.select("snapshot_id").distinct().withColumn("version", F.lit(version))
    listed.coalesce(1).write.mode("append").parquet(f"{folder}/versions")


def snapshot_folders(spark: SparkSession, folder: str) -> dict[int | None, str]:
    """Where the current rows of each snapshot lie, for readers that know nothing of versions.

    Each of these folders holds the plain files of one snapshot.
    """
    versions = spark.read.schema(VERSIONS_SCHEMA).parquet(f"{folder}/versions")
    latest = versions.groupBy("snapshot_id").agg(F.max("version").alias("version")).collect()
    names = {row["snapshot_id"]: "__HIVE_DEFAULT_PARTITION__" if row["snapshot_id"] is None else row["snapshot_id"] for row in latest}
    return {row["snapshot_id"]: f"{folder}/rows/version={row['version']}/snapshot_id={names[row['snapshot_id']]}" for row in latest}


def current_snapshots(
    spark: SparkSession, folder: str, schema: StructType, fmt: str = "parquet", options: dict[str, str] | None = None
) -> DataFrame:
    """The last written rows of every snapshot, with the columns of ``schema``."""
    with_version = StructType([*schema.fields]).add("version", StringType())
    rows = spark.read.options(**(options or {})).schema(with_version).format(fmt).load(f"{folder}/rows")
    versions = spark.read.schema(VERSIONS_SCHEMA).parquet(f"{folder}/versions")
    latest = versions.groupBy("snapshot_id").agg(F.max("version").alias("version"))
    return rows.join(latest, ["snapshot_id", "version"], "left_semi").select(*schema.names)
