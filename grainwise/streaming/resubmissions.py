"""Denied claim submissions matched with their resubmissions as both arrive.

The submissions are read as two streams, denials and all submissions, and joined
on claim and sequence number. A resubmission counts up to 180 days after the
denial and rows may arrive a week late, so once that time is over a denial is
forgotten: what the join remembers is bounded by the submissions of about half a
year, however long the stream runs.

Denials and answers go to append-only tables whose lists of files are part of
the stream's own record, so a restart continues without losing or repeating rows.
Denials without an answer, those still waiting included, show when both tables
are read together.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainwise.session import work_path
from grainwise.sources.schemas import DECLARED
from grainwise.sources.tables import table_path
from grainwise.streaming.claims_stream import stream_source_path

LATE = "7 days"  # how late rows may arrive
WAIT_HOURS = 180 * 24  # how long a resubmission may take


def run_resubmission_stream(
    spark: SparkSession,
    source_path: str,
    state_root: str,
    once: bool = True,
    max_files_per_batch: int = 1000,
) -> list:
    """Start or resume the streams over ``source_path``; tables and progress lie under ``state_root``.

    With ``once`` everything available is processed before this returns, as a
    scheduled refresh runs it; otherwise the running queries are returned.
    """

    def arriving() -> DataFrame:
        return (
            spark.readStream.schema(DECLARED["claim_submissions"])
            .option("maxFilesPerTrigger", max_files_per_batch)
            # By default a file much older than the newest one is never read.
            .option("maxFileAge", "36500d")
            .parquet(stream_source_path(source_path))
        )

    denials = (
        arriving()
        .where("submission_status = 'Denied'")
        .select("claim_id", "submission_seq", F.col("submitted_at").alias("denied_at"))
    )
    answers = arriving().select(
        F.col("claim_id").alias("answered_claim"),
        (F.col("submission_seq") - 1).alias("answered_seq"),
        F.col("submitted_at").alias("resubmitted_at"),
        F.col("submission_status").alias("next_status"),
    )
    in_time = F.expr(
        "resubmitted_at >= denied_at AND "
        f"resubmitted_at <= denied_at + make_dt_interval(0, {WAIT_HOURS})"
    )
    matched = (
        denials.withWatermark("denied_at", LATE)
        .join(
            answers.withWatermark("resubmitted_at", LATE),
            (F.col("claim_id") == F.col("answered_claim"))
            & (F.col("submission_seq") == F.col("answered_seq"))
            & in_time,
        )
        .select("claim_id", "submission_seq", "resubmitted_at", "next_status")
    )
    queries = []
    for name, rows in (("denials", denials), ("answers", matched)):
        writer = (
            rows.writeStream.format("parquet")
            .option("path", f"{state_root}/{name}")
            .option("checkpointLocation", f"{state_root}/{name}_progress")
        )
        queries.append(writer.trigger(availableNow=True).start() if once else writer.start())
    if once:
        for query in queries:
            query.awaitTermination()
    return queries


def read_resubmission_waits(spark: SparkSession, state_root: str) -> DataFrame:
    """Every denial that has arrived, with its resubmission if there is one so far."""
    keys = "claim_id bigint, submission_seq bigint"
    denials = spark.read.schema(f"{keys}, denied_at timestamp").parquet(f"{state_root}/denials")
    answers = spark.read.schema(f"{keys}, resubmitted_at timestamp, next_status string").parquet(
        f"{state_root}/answers"
    )
    waited = F.unix_micros("resubmitted_at") - F.unix_micros("denied_at")
    return denials.join(answers, ["claim_id", "submission_seq"], "left").select(
        "claim_id", "submission_seq", "denied_at", "resubmitted_at", "next_status",
        (waited / 3_600_000_000).alias("wait_hours"),
    )


def resubmission_wait_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take in all submissions that have arrived, then list denials and how long each waited."""
    source = table_path(base_dir, "claim_submissions")
    digest = hashlib.sha1(source.encode()).hexdigest()[:16]
    root = work_path(spark, "resubmission_waits", digest)
    run_resubmission_stream(spark, source, root)
    return read_resubmission_waits(spark, root)
