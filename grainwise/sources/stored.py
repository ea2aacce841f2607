"""Stored tables that have a current version under a fixed name.

A refresh writes its tables as a new version beside the old one and then adds
one line to the name's list of versions. That line is what makes the new version
current, for all its tables at once: readers never see a table half written, and
a refresh that stops midway leaves the version before in place. Any session that
reaches the shared folder reads the current version by name.

Versions that are no longer current are kept, as running readers may still need
them; ``old_versions`` names their folders for a retention job.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from grainwise.session import work_path
from grainwise.sources.tables import write_table

VERSION = "number bigint, version string"


def _root(spark: SparkSession, base_dir: str, name: str) -> str:
    """Results of different source folders are kept apart."""
    source = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:16]
    return work_path(spark, "stored", name, source)


def _versions(spark: SparkSession, root: str) -> list:
    """All versions of a name, newest first; one short row per refresh."""
    try:
        rows = spark.read.schema(VERSION).parquet(f"{root}/versions")
        return rows.orderBy("number", "version", ascending=False).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def publish_stored(
    spark: SparkSession,
    base_dir: str,
    name: str,
    tables: Mapping[str, DataFrame],
    partition_by: Mapping[str, Sequence[str]] | None = None,
) -> dict[str, DataFrame]:
    """Write ``tables`` as the new current version of ``name``; return them read back.

    The tables may be computed from the version that they replace.
    ``partition_by`` names the columns that a table's files are parted by.
    """
    root, version = _root(spark, base_dir, name), uuid.uuid4().hex

    def write(table: str) -> DataFrame:
        return write_table(
            tables[table], f"{root}/{version}/{table}", (partition_by or {}).get(table)
        )

    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        written = dict(zip(tables, pool.map(write, tables)))
    number = next((row.number for row in _versions(spark, root)), 0) + 1
    line = spark.createDataFrame([(number, version)], VERSION).coalesce(1)
    line.write.mode("append").parquet(f"{root}/versions")
    return written


def read_stored(
    spark: SparkSession, base_dir: str, name: str, table: str | None = None
) -> DataFrame | None:
    """The current version of a stored table, or None if there is none yet.

    ``table`` names one of several tables that are refreshed together; by
    default it is the one called ``name``.
    """
    root = _root(spark, base_dir, name)
    newest = next(iter(_versions(spark, root)), None)
    return newest and spark.read.parquet(f"{root}/{newest.version}/{table or name}")


def old_versions(spark: SparkSession, base_dir: str, name: str) -> list[str]:
    """Folders of all versions of ``name`` that are no longer current."""
    root = _root(spark, base_dir, name)
    return [f"{root}/{row.version}" for row in _versions(spark, root)[1:]]
