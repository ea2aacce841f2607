"""Live monthly claims totals, kept current as claims arrive.

The claims table is read as a file stream. Exact distinct counts cannot be
kept by a streaming aggregation, so each micro-batch is reduced to one row per
(month, claim) and stored in a partials table partitioned by month and batch.
The months a batch touched are then recomputed from their partials and
replace only their own partitions of the result table.

Why this survives failures: the stream's checkpoint records which files each
batch read, and a batch replayed after a stop rewrites exactly its own
partials partitions (dynamic partition overwrite), so nothing is lost or
counted twice. Late rows simply land in their month's partitions; no
watermark drops them. Work per batch grows with the distinct claims of the
months it touched, not with the whole history.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainwise.session import is_local_dir, local_path, work_path
from grainwise.sources.schemas import DECLARED
from grainwise.sources.tables import table_path


def _file_columns():
    """Which file a row came from, for the record of files read."""
    return (
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_size").alias("size"),
    )


def stream_source_path(path: str) -> str:
    """A path a file stream can watch.

    A table that is a folder is watched as is. A single local file is turned
    into a one-file glob, since a file stream needs a folder or a pattern.
    """
    if is_local_dir(path) or not path.endswith(".parquet"):
        return path
    plain = local_path(path)
    return plain[:-1] + "[" + plain[-1] + "]"


def _partials(batch: DataFrame) -> DataFrame:
    """One row per (month, claim) of a batch: rows, billed and a denied flag."""
    return batch.groupBy(
        F.trunc("claim_date", "MM").alias("month"), F.col("claim_id")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("billed_amount").alias("billed"),
        F.max(F.col("claim_status") == "Denied").alias("denied"),
    )


def monthly_totals(partials: DataFrame) -> DataFrame:
    """Month totals from (month, claim) partials of any number of batches."""
    per_claim = partials.groupBy("month", "claim_id").agg(
        F.sum("rows").alias("rows"),
        F.sum("billed").alias("billed"),
        F.max("denied").alias("denied"),
    )
    return per_claim.groupBy("month").agg(
        F.sum("rows").cast("long").alias("claim_rows"),
        F.sum("billed").cast("decimal(28,2)").alias("total_billed"),
        F.count("claim_id").alias("claim_count"),
        F.count_if(F.col("denied")).alias("denied_claims"),
    )


def check_files_unchanged(spark: SparkSession, source_path: str, state_root: str) -> None:
    """Refuse to go on if a file that was already counted has been replaced or removed.

    A file stream reads every path once: it would neither count the new content
    nor take back the old.
    """
    try:
        seen = spark.read.parquet(f"{state_root}/files").select("path", "modified", "size")
    except AnalysisException:  # nothing has been read yet
        return
    now = spark.read.format("binaryFile").load(stream_source_path(source_path))
    now = now.select("path", F.col("modificationTime").alias("modified"), F.col("length").alias("size"))
    changed = [row.path for row in seen.exceptAll(now).limit(5).collect()]
    if changed:
        raise RuntimeError(
            f"files already counted were replaced or removed: {changed}; "
            f"to count everything anew, start the stream with a new state folder"
        )


def _batch_writer(state_root: str):
    partials_path, result_path = f"{state_root}/partials", f"{state_root}/result"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (
            batch.select("path", "modified", "size")
            .distinct()
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{state_root}/files")
        )
        (
            _partials(batch)
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month", "batch_id")
            .parquet(partials_path)
        )
        # The months this batch touched, read from its own partials partitions
        # (pruned by batch id) rather than from the source files again: at most
        # one row per calendar month.
        stored = spark.read.parquet(partials_path)
        months = stored.filter(F.col("batch_id") == batch_id).select("month").distinct().collect()
        touched = [r.month for r in months if r.month is not None]
        if not touched:
            return
        stored = stored.filter(F.col("month").isin(touched))
        (
            monthly_totals(stored)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month")
            .parquet(result_path)
        )

    return write_batch


def run_monthly_stream(
    spark: SparkSession,
    source_path: str,
    state_root: str,
    once: bool = True,
    max_files_per_batch: int = 1000,
):
    """Start (or resume) the stream over ``source_path``; state lives under ``state_root``.

    With ``once`` the stream processes everything available and stops, which
    is how a scheduled refresh runs it; otherwise it keeps running and the
    query handle is returned. Each micro-batch reads at most
    ``max_files_per_batch`` new files, so a large backlog is worked off in
    bounded batches.
    """
    check_files_unchanged(spark, source_path, state_root)
    stream = (
        spark.readStream.schema(DECLARED["claims"])
        .option("maxFilesPerTrigger", max_files_per_batch)
        # By default a file much older than the newest one is never read.
        .option("maxFileAge", "36500d")
        .parquet(stream_source_path(source_path))
    )
    writer = (
        stream.select("claim_id", "claim_date", "claim_status", "billed_amount", *_file_columns())
        .writeStream.foreachBatch(_batch_writer(state_root))
        .option("checkpointLocation", f"{state_root}/checkpoint")
    )
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.start()


def read_monthly_totals(spark: SparkSession, state_root: str) -> DataFrame:
    """The kept-current result table."""
    result = spark.read.parquet(f"{state_root}/result")
    return result.select("month", "claim_rows", "total_billed", "claim_count", "denied_claims")


def claims_monthly_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring the monthly totals up to date with every claim that has arrived, then read them."""
    source = table_path(base_dir, "claims")
    digest = hashlib.sha1(source.encode()).hexdigest()[:16]
    root = work_path(spark, "claims_monthly_stream", digest)
    run_monthly_stream(spark, source, root, once=True)
    return read_monthly_totals(spark, root)
