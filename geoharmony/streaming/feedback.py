"""Employer-engagement returns ingested as they arrive.

Schools send feedback returns in batches through the year. Instead of
re-reading every return for each refresh, a Structured Streaming query
picks up new Parquet files in a landing folder and, per micro-batch:

1. writes the batch's returns into a new folder of the store, by year;
2. recomputes the per-year summary only for the years the batch touched,
   reading just those years of the store, and writes it to a new folder of
   the summary table.

Both tables only grow: nothing written earlier is replaced or deleted. Folders
are named ``batch_id=N/attempt=X`` and count only once Spark has marked them as
complete. A batch replayed after a failure therefore writes again whatever a
crash left unfinished, and skips what was finished, so no return is lost or
counted twice. ``read_summary`` takes, for each
year, the summary of the latest batch that touched it.

The summary has the columns of ``plans.feedback.feedback_year_summary``,
so the streaming and the batch form of the report agree.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geoharmony.plans.feedback import year_summary
from geoharmony.session import checkpoint_dir

FEEDBACK_SCHEMA = "urn bigint, year int, total_pupils int, num_hours double, num_employers_contacted int"
SUMMARY_SCHEMA = "year int, returns bigint, schools bigint, total_hours double, total_employers bigint, bad_pupils bigint, repeated_rows bigint"
SUMMARY_COLUMNS = ("year", "returns", "schools", "total_hours", "total_employers", "bad_pupils", "repeated_rows")


def feedback_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 64) -> DataFrame:
    """Streaming frame of the returns in the Parquet files of ``landing_dir``."""
    return (
        spark.readStream.schema(FEEDBACK_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


def complete_parts(spark: SparkSession, table_dir: str, batch_id: int | str = "*") -> list[str]:
    """Folders of a table, or of one batch in it, that were written to the end."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_dir.rstrip('/')}/batch_id={batch_id}/attempt=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(marker.getPath().getParent().toString() for marker in found or ())


def read_parts(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """All complete parts of a table, with their ``batch_id``; empty if there are none."""
    schema = f"{schema}, batch_id bigint"
    parts = complete_parts(spark, table_dir)
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table_dir).parquet(*parts).drop("attempt")


def _process_batch(store_dir: str, summary_dir: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        attempt = f"batch_id={batch_id}/attempt=a{uuid4().hex}"
        if not complete_parts(spark, store_dir, batch_id):
            batch.write.partitionBy("year").parquet(f"{store_dir.rstrip('/')}/{attempt}")
        if complete_parts(spark, summary_dir, batch_id):
            return
        # Years of one batch are few; only they are summarised again.
        years = [r["year"] for r in batch.select("year").distinct().collect()]
        if not years:
            return
        touched = read_parts(spark, store_dir, FEEDBACK_SCHEMA).where(F.col("year").isin(years)).drop("batch_id")
        year_summary(touched).write.parquet(f"{summary_dir.rstrip('/')}/{attempt}")

    return run


def start_feedback_summary(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    summary_dir: str,
    checkpoint: str | None = None,
    available_now: bool = False,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start the incremental feedback summary.

    ``checkpoint`` defaults to a folder under the session's shared
    checkpoint folder, so the query resumes where it stopped after a
    failure. ``available_now`` processes the files present and stops.
    """
    if checkpoint is None:
        checkpoint = f"{checkpoint_dir(spark).rstrip('/')}/feedback_summary_stream"
    writer = (
        feedback_stream(spark, landing_dir)
        .writeStream.foreachBatch(_process_batch(store_dir, summary_dir))
        .option("checkpointLocation", checkpoint)
        .queryName("feedback_summary")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_summary(spark: SparkSession, summary_dir: str) -> DataFrame:
    """The current per-year summary: for each year, the row of the latest batch that touched it."""
    rows = read_parts(spark, summary_dir, SUMMARY_SCHEMA)
    latest = rows.groupBy("year").agg(
        F.max_by(F.struct(*[c for c in SUMMARY_COLUMNS if c != "year"]), "batch_id").alias("s")
    )
    return latest.select(F.col("year").cast("int").alias("year"), "s.*")
