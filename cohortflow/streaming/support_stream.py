"""Support request counts per channel and day, kept current while the chat export streams in.

The export lands as files in a folder; a Structured Streaming query reads them in
arrival order. Rows may arrive any time after their timestamp, so nothing is dropped
as late. Instead each micro-batch:

1. keeps the support bot's rows, keyed by a hash of every stored column (exact repeats
   share a key) and by the UTC day of their time;
2. appends to ``rows/`` (partitioned by day) only the keys not already stored for those
   days, so a replayed batch adds nothing;
3. recounts just the days the batch touched from ``rows/`` and replaces those days in
   ``counts/``.

Both steps are idempotent, so with the streaming checkpoint a stop and restart neither
loses nor double-counts rows. Work per batch is bounded by the days it touches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortflow.config import CourseParams
from cohortflow.functions.dates import epoch_to_ntz
from cohortflow.plans.support import CHAT_COLUMNS, answered
from cohortflow.schemas import CHAT_MESSAGES
from cohortflow.sinks.files import write_partition
from cohortflow.sinks.versions import exists

KEY = ["channel", "day"]
# Compressed size of the export files that one micro-batch takes.
BATCH_BYTES = 8 << 30


def support_rows(chat: DataFrame, bot_id: str) -> DataFrame:
    """Distinct support-bot rows with their UTC day, answered flag and a key over all columns."""
    rows = (
        chat.where(F.col("bot_id") == bot_id)
        .withColumn("day", F.to_date(epoch_to_ntz("ts")))
        .where(F.col("day").isNotNull())
        .withColumn("_key", F.sha2(F.to_json(F.struct(*CHAT_COLUMNS)), 256))
        .withColumn("answered", answered())
    )
    return rows.select("day", "_key", "channel", "answered").dropDuplicates(["day", "_key"])


def count_days(rows: DataFrame) -> DataFrame:
    """Counts per (channel, day): total distinct requests, answered, waiting."""
    return rows.groupBy(*KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.count_if("answered").cast("bigint").alias("answered"),
    ).withColumn("waiting", (F.col("total") - F.col("answered")).cast("bigint"))


def _batch_writer(out_dir: str, bot_id: str):
    rows_path = os.path.join(out_dir, "rows")
    counts_path = os.path.join(out_dir, "counts")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = support_rows(batch, bot_id).checkpoint(eager=True)
        # The days one batch touches are few (a batch covers a stretch of the export).
        days = [r.day for r in fresh.select("day").distinct().collect()]
        if not days:
            return
        if exists(spark, rows_path):
            stored = spark.read.parquet(rows_path).where(F.col("day").isin(days)).select("day", "_key")
            fresh = fresh.join(stored, ["day", "_key"], "left_anti")
        fresh.write.mode("append").partitionBy("day").parquet(rows_path)
        touched = spark.read.parquet(rows_path).where(F.col("day").isin(days))
        write_partition(count_days(touched), counts_path, "day")

    return write


def start_support_counts(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    params: CourseParams | None = None,
    bytes_per_trigger: int = BATCH_BYTES,
) -> StreamingQuery:
    """Process every file now in ``source_dir`` (then stop); rerun to pick up new files.

    A micro-batch takes files of up to ``bytes_per_trigger`` together, one at least, so that
    thousands of small exports don't become thousands of batches.
    """
    p = params or CourseParams()
    stream = spark.readStream.schema(CHAT_MESSAGES).option("maxBytesPerTrigger", bytes_per_trigger).parquet(source_dir)
    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(out_dir, p.support_bot_id))
        .trigger(availableNow=True)
        .start()
    )


def current_support_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current count per (channel, day)."""
    counts = spark.read.parquet(os.path.join(out_dir, "counts"))
    return counts.select(
        "channel", F.col("day").cast("date").alias("day"), "total", "answered", "waiting"
    )
