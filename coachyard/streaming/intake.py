"""Streaming ingestion that casts and validates raw staged rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachyard.defaults import RUN_TIME
from coachyard.functions.times import DatetimeLike
from coachyard.schema.model import Table
from coachyard.schema.tables import DECLARED_TABLES
from coachyard.sources.releases import JobOutput, Release
from coachyard.sources.scratch import materialize
from coachyard.sources.staged import (
    QUARANTINE_COLUMNS,
    SOUND,
    classify_staged_rows,
    typed_column_exprs,
)
from coachyard.sources.station import Station
from coachyard.streaming.runner import TriggerConfig, run_stream
from coachyard.streaming.state import deduplicate_batch


def stream_staged_intake(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    run_time: DatetimeLike = RUN_TIME,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Route valid rows to ``staged_<table>`` and invalid rows to ``quarantine``, and count both.

    Key constraints are not checked because a parent row may arrive later, so valid rows go to
    separate staging tables.
    """
    station = Station.open(spark, source)
    is_declared = F.col("table_name").isin([table.name for table in DECLARED_TABLES])
    target_table = (
        F.when(is_declared, F.col("table_name"))
        .otherwise("unknown")
        .alias("target_table")
    )

    def write_table(release: Release, classified_df: DataFrame, table: Table) -> None:
        valid_df = classified_df.filter(
            f"target_table = '{table.name}' AND outcome = '{SOUND}'"
        )
        release.append(
            f"staged_{table.name}",
            valid_df.selectExpr("row_id", *typed_column_exprs(table)),
        )

    def write_batch(batch_df: DataFrame, release: Release) -> None:
        new_rows_df = deduplicate_batch(
            release, batch_df.distinct(), "row_id", "seen_rows"
        )
        classified_df = classify_staged_rows(new_rows_df, run_time).select(
            *QUARANTINE_COLUMNS, "texts", target_table
        )
        classified_df = materialize(classified_df, partition_by="target_table")
        rejected_df = classified_df.filter(f"outcome != '{SOUND}'").select(
            *QUARANTINE_COLUMNS
        )
        row_counts_df = classified_df.selectExpr(
            "*", "1 AS row_count", "row_id AS first_row_id", "row_id AS last_row_id"
        )
        release.concurrently(
            *(
                partial(write_table, release, classified_df, table)
                for table in DECLARED_TABLES
            ),
            lambda: release.append("quarantine", rejected_df),
            lambda: release.append(
                "intake_counts", _aggregate_outcome_counts(row_counts_df)
            ),
        )

    stream_df = pace.read(station, "staged_rows")
    published = run_stream(
        stream_df, JobOutput(station, output, "stream_staged_intake"), write_batch, pace
    )
    return _aggregate_outcome_counts(published.written("intake_counts"))


def _aggregate_outcome_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("target_table", "outcome").agg(
        F.sum("row_count").alias("row_count"),
        F.min("first_row_id").alias("first_row_id"),
        F.max("last_row_id").alias("last_row_id"),
    )
