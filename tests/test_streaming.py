"""The incremental feedback summary agrees with the batch summary as files arrive."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from geoharmony.plans.feedback import year_summary
from geoharmony.streaming.feedback import read_summary, start_feedback_summary


def rows(df):
    return sorted(tuple(r) for r in df.select(
        "year", "returns", "schools", "total_hours", "total_employers", "bad_pupils", "repeated_rows").collect())


def test_stream_summary_matches_batch(spark, tiny_dir, scratch_dir):
    base = os.path.join(scratch_dir, "feedback_stream")
    landing, store, summary, cp = (os.path.join(base, p) for p in ("landing", "store", "summary", "cp"))
    fb = spark.read.parquet(f"{tiny_dir}/feedback.parquet")
    early = fb.where(F.col("year") <= 2019)
    late = fb.where(F.col("year") > 2019)
    early.write.parquet(os.path.join(landing, "part1"))
    start_feedback_summary(spark, os.path.join(landing, "*"), store, summary, cp, available_now=True).awaitTermination()
    assert rows(read_summary(spark, summary)) == rows(year_summary(early))

    # A later delivery repeats some returns of an earlier year; they count as repeats.
    late.write.parquet(os.path.join(landing, "part2"))
    fb.where(F.col("year") == 2018).limit(5).write.parquet(os.path.join(landing, "part3"))
    again = spark.read.parquet(os.path.join(landing, "part3"))
    start_feedback_summary(spark, os.path.join(landing, "*"), store, summary, cp, available_now=True).awaitTermination()
    assert rows(read_summary(spark, summary)) == rows(year_summary(fb.unionByName(again)))


def test_batch_left_unfinished_is_written_again(spark, tiny_dir, scratch_dir):
    base = os.path.join(scratch_dir, "feedback_stream_crash")
    landing, store, summary, cp = (os.path.join(base, p) for p in ("landing", "store", "summary", "cp"))
    fb = spark.read.parquet(f"{tiny_dir}/feedback.parquet")
    fb.write.parquet(os.path.join(landing, "part1"))
    for table in (store, summary):
        # What a crash during the write leaves: folders without the mark of a finished job.
        os.makedirs(os.path.join(table, "batch_id=0", "attempt=a0", "_temporary"))
        fb.limit(3).write.parquet(os.path.join(table, "batch_id=0", "attempt=a1"))
        os.rename(os.path.join(table, "batch_id=0", "attempt=a1", "_SUCCESS"), os.path.join(table, "batch_id=0", "attempt=a1", "_unfinished"))
    start_feedback_summary(spark, os.path.join(landing, "*"), store, summary, cp, available_now=True).awaitTermination()
    assert rows(read_summary(spark, summary)) == rows(year_summary(fb))
