"""Alerts for support requests that wait too long for an answer, while the chat export streams in.

Time is what the messages say: a request is due when any message is later than it by the waiting
time. Rows may arrive in any order, so an answer can turn up after the alert, and the alert is then
withdrawn. Each micro-batch

1. adds its requests to ``requests/``, one row for each request and batch;
2. looks again at the days it touched, and at those that its latest message made due;
3. adds to ``alerts/`` what changed there: alerts raised, corrected (another name) or withdrawn.

Both tables are logs, partitioned by the requests' day and the batch. A batch that is run again
reads what was there before it and replaces only its own part, so that after a stop no alert is
lost or raised twice. Work per batch is bounded by the days it looks at.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortflow.config import CourseParams
from cohortflow.functions.dates import epoch_to_ntz
from cohortflow.functions.text import requester_name
from cohortflow.plans.support import answered
from cohortflow.schemas import CHAT_MESSAGES
from cohortflow.session import materialize
from cohortflow.sinks.versions import children
from cohortflow.streaming.support_stream import BATCH_BYTES

WAIT_HOURS = 24
KEY = ["day", "channel", "at"]
LOG = "channel string, at timestamp_ntz, requester string"
REQUESTS = f"{LOG}, answered boolean, day date, batch int"
ALERTS = f"{LOG}, change string, day date, batch int"


def _add(rows: DataFrame, path: str, number: int) -> None:
    """Add one batch's part to a log, replacing what an earlier try of the batch left."""
    numbered = rows.withColumn("batch", F.lit(number))
    numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(path)


def _log(spark: SparkSession, path: str, schema: str, days: set[dt.date] | None = None) -> DataFrame:
    """The rows of a log, of some days or of all."""
    stored = [name for name in children(spark, path) if name.startswith("day=")]
    if days is not None:
        stored = [name for name in stored if dt.date.fromisoformat(name.removeprefix("day=")) in days]
    if not stored:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/{name}" for name in stored])


def _latest(alerts: DataFrame) -> DataFrame:
    """The last change of each request's alert, as ``alert``."""
    return alerts.groupBy(*KEY).agg(F.max_by(F.struct("requester", "change"), "batch").alias("alert"))


def _take_in(batch: DataFrame, number: int, out_dir: str, bot_id: str, wait: dt.timedelta) -> None:
    spark = batch.sparkSession
    messages = batch.withColumn("at", epoch_to_ntz("ts")).withColumn("day", F.to_date("at")).where("at is not null")
    # Two values for each day of the batch: its latest message, and whether it has requests.
    request = F.coalesce(F.col("bot_id") == bot_id, F.lit(False))
    days = messages.groupBy("day").agg(F.max("at").alias("latest"), F.max(request).alias("asked")).collect()
    earlier = max((int(name) for name in children(spark, f"{out_dir}/clock") if int(name) < number), default=None)
    before = None if earlier is None else spark.read.parquet(f"{out_dir}/clock/{earlier}").first().clock
    clock = max([d.latest for d in days] + [before] * (before is not None), default=None)
    if clock is None:
        return
    spark.createDataFrame([(clock,)], "clock timestamp_ntz").write.mode("overwrite").parquet(f"{out_dir}/clock/{number}")

    asked = messages.where(request).groupBy(*KEY).agg(
        F.min(requester_name("text")).alias("requester"), F.max(answered()).alias("answered")
    )
    _add(asked, f"{out_dir}/requests", number)
    look = {d.day for d in days if d.asked}
    if before is not None:
        became_due = (clock - wait).date() - (before - wait).date()
        look |= {(before - wait).date() + dt.timedelta(days=n) for n in range(became_due.days + 1)}

    requests = _log(spark, f"{out_dir}/requests", REQUESTS, look).where(F.col("batch") <= number)
    now = requests.groupBy(*KEY).agg(F.min("requester").alias("requester"), F.max("answered").alias("answered"))
    known = _latest(_log(spark, f"{out_dir}/alerts", ALERTS, look).where(F.col("batch") < number))
    due = ~F.col("answered") & (F.col("at") <= F.lit(clock - wait).cast("timestamp_ntz"))
    standing = F.coalesce(F.col("alert.change") != "withdrawn", F.lit(False))
    change = (
        F.when(due & F.col("alert").isNull(), "raised")
        .when(due & standing & ~F.col("requester").eqNullSafe(F.col("alert.requester")), "corrected")
        .when(F.col("answered") & standing, "withdrawn")
    )
    changes = now.join(known, KEY, "left").withColumn("change", change).where("change is not null")
    _add(materialize(changes.select(*KEY, "requester", "change")), f"{out_dir}/alerts", number)


def start_request_alerts(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    params: CourseParams | None = None,
    wait_hours: int = WAIT_HOURS,
    bytes_per_trigger: int = BATCH_BYTES,
) -> StreamingQuery:
    """Process every file now in ``source_dir`` (then stop); rerun to pick up new files."""
    p, wait = params or CourseParams(), dt.timedelta(hours=wait_hours)
    stream = spark.readStream.schema(CHAT_MESSAGES).option("maxBytesPerTrigger", bytes_per_trigger).parquet(source_dir)
    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, number: _take_in(batch, number, out_dir, p.support_bot_id, wait))
        .trigger(availableNow=True)
        .start()
    )


def alert_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every alert raised, corrected or withdrawn, with the batch that did so."""
    return _log(spark, f"{out_dir}/alerts", ALERTS)


def current_alerts(spark: SparkSession, out_dir: str, wait_hours: int = WAIT_HOURS) -> DataFrame:
    """The requests that wait for an answer now: channel, ts, requester and when they were due."""
    standing = _latest(alert_changes(spark, out_dir)).where("alert.change != 'withdrawn'")
    due_at = F.timestamp_add("HOUR", F.lit(wait_hours), F.col("at")).alias("due_at")
    return standing.select("channel", F.col("at").alias("ts"), "alert.requester", due_at)
