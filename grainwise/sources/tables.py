"""Reading, conforming, writing and publishing tables.

Tables are folders (or single files) of Parquet named ``<base>/<name>.parquet``.
Writes replace a table whole; a job stopped midway and rerun leaves the same
table as an uninterrupted one, because every write is a deterministic
overwrite of the full result.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grainwise.sources.schemas import DECLARED


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def table_scan(
    spark: SparkSession,
    base_dir: str,
    name: str,
    columns: Sequence[str] | Mapping[str, str] | None = None,
    spread: bool = False,
) -> DataFrame:
    """Read a source table with its declared schema, then project and rename.

    ``columns`` is a list of names to keep, or a mapping of source name to
    output name. The projection reaches the Parquet scan, so only the named
    columns are read. ``spread`` applies ``spread_partitions`` (for facts).
    """
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    df = reader.parquet(table_path(base_dir, name))
    if spread:
        df = spread_partitions(df)
    if columns is None:
        return df
    if isinstance(columns, Mapping):
        return df.select(*[F.col(src).alias(dst) for src, dst in columns.items()])
    return df.select(*columns)


def spread_partitions(df: DataFrame) -> DataFrame:
    """Spread a fact read in fewer partitions than the cluster has cores.

    A table held in one file with one row group is scanned by one task, which
    then does every join and partial aggregate alone. Such a table is dealt
    round-robin over the default parallelism; a table already split at least
    that finely (any large table) is returned unchanged.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    current = df.rdd.getNumPartitions()
    if current >= target:
        return df
    return df.repartition(target)


def conform_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Give a table its declared column order and types.

    Columns are matched by name and cast; a declared column that is missing
    is an error rather than a silent NULL.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table lacks declared columns: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def inline_lookup(
    df: DataFrame,
    rows: Iterable[tuple],
    schema: str,
    on: str | Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Build a lookup from literal rows (NULLs allowed) and attach it.

    The literal rows are a fixed, tiny table, so broadcasting them is safe.
    """
    spark = df.sparkSession
    lookup = spark.createDataFrame(list(rows), schema)
    return df.join(F.broadcast(lookup), on=on, how=how)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Replace the table at ``path`` with ``df`` as zstd Parquet, then read it back.

    The overwrite is static whatever the session says, so a partitioned
    table loses partitions the new data lacks: the table is replaced whole.
    """
    writer = (
        df.write.mode("overwrite")
        .option("compression", "zstd")
        .option("partitionOverwriteMode", "static")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def save_table(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] | None = None,
    comment: str | None = None,
    path: str | None = None,
    database_path: str | None = None,
    bucket_by: tuple[int, Sequence[str]] | None = None,
) -> DataFrame:
    """Replace the catalog table ``[database.]name`` with ``df`` as zstd Parquet.

    The database is created first when missing, at ``database_path`` when
    given. With ``path`` the table's files live there (shared storage)
    instead of the warehouse folder. ``bucket_by = (buckets, columns)``
    hashes rows into that many buckets per column values and sorts each
    bucket: two tables bucketed alike on a join key are then joined without
    shuffling either side. The overwrite replaces the table whole.
    """
    spark = df.sparkSession
    if "." in name:
        database = name.rsplit(".", 1)[0]
        ddl = f"CREATE DATABASE IF NOT EXISTS {database}"
        if comment:
            ddl += " COMMENT '" + comment.replace("'", "''") + "'"
        if database_path:
            ddl += f" LOCATION '{database_path}'"
        spark.sql(ddl)
    writer = df.write.mode("overwrite").format("parquet").option("compression", "zstd")
    if path:
        writer = writer.option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        buckets, cols = bucket_by
        writer = writer.bucketBy(buckets, *cols).sortBy(*cols)
    writer.saveAsTable(name)
    return spark.table(name)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` under ``name`` and return the view; views may stack on views."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def row_count_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One labelled row count per table, stacked with UNION ALL."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
