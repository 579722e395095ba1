"""Support triage over the chat export: which help requests were answered, and who is waiting.

The export holds every channel; the day's window is a filter on the parsed time, so
the scan reads all rows in the window with no paging limit. Counting happens per
channel with partial aggregation before the shuffle, so the busy help channel costs
one pre-aggregated row per task rather than all its messages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.config import CourseParams
from cohortflow.functions.dates import epoch_to_ntz, midnight
from cohortflow.functions.text import requester_name as requester_expr

CHAT_COLUMNS = ["channel", "ts", "user", "bot_id", "text", "reactions", "latest_reply", "reply_count"]


def parse_chat_times(chat: DataFrame) -> DataFrame:
    """The export with ``ts`` read from epoch text as a UTC wall-clock time; non-numbers are dropped."""
    return chat.withColumn("ts", epoch_to_ntz("ts")).where(F.col("ts").isNotNull())


def day_window(p: CourseParams) -> F.Column:
    """From yesterday's midnight up to (not including) tomorrow's midnight."""
    start = midnight(p.as_of - dt.timedelta(days=1))
    end = midnight(p.as_of + dt.timedelta(days=1))
    return (F.col("ts") >= start) & (F.col("ts") < end)


def chat_history_scan(chat: DataFrame, p: CourseParams) -> DataFrame:
    """Every channel's messages in the two-day window, times parsed, repeats kept."""
    return parse_chat_times(chat).where(day_window(p)).select(*CHAT_COLUMNS)


def requester_names(chat: DataFrame, p: CourseParams) -> DataFrame:
    """The requester named by each support-bot message (repeats kept)."""
    return chat.where(F.col("bot_id") == p.support_bot_id).select("channel", "ts", requester_expr("text").alias("requester"))


def answered(reactions: str = "reactions", reply: str = "latest_reply") -> F.Column:
    """A request is answered when it has a reactions list (even empty) or a reply."""
    return F.col(reactions).isNotNull() | F.col(reply).isNotNull()


def support_requests(chat: DataFrame, p: CourseParams) -> DataFrame:
    """Distinct support-bot messages of the window with requester and answered flag."""
    window = chat_history_scan(chat, p).where(F.col("bot_id") == p.support_bot_id).distinct()
    return window.select("channel", "ts", requester_expr("text").alias("requester"), answered().alias("answered"))


def summary_text() -> F.Column:
    """The support summary sentence built from total, answered, waiting and waiting_names."""
    return F.concat(
        F.lit("From "), F.col("total").cast("string"), F.lit(" support requests: \n"),
        F.col("answered").cast("string"), F.lit(" were answered,\n"),
        F.col("waiting").cast("string"), F.lit(" were not answered\n\n"),
        F.array_join("waiting_names", ", "), F.lit(" are waiting for a reply"),
    )


def support_summary(chat: DataFrame, p: CourseParams) -> DataFrame:
    """Per channel of the export: request counts, waiting names newest first, and the summary."""
    requests = support_requests(chat, p)
    stamp = F.timestamp_diff("MICROSECOND", F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), F.col("ts"))
    per_channel = requests.groupBy("channel").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("answered")).alias("answered"),
        F.collect_list(F.when(~F.col("answered"), F.struct((-stamp).alias("k"), F.col("requester").alias("r")))).alias("_w"),
    )
    channels = chat.select("channel").distinct()
    joined = channels.join(per_channel, "channel", "left")
    names = F.transform(F.array_sort(F.coalesce("_w", F.array())), lambda x: x["r"])
    out = joined.select(
        "channel",
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        F.coalesce("answered", F.lit(0)).cast("bigint").alias("answered"),
        names.alias("waiting_names"),
    ).withColumn("waiting", (F.col("total") - F.col("answered")).cast("bigint"))
    out = out.withColumn("waiting_names", F.col("waiting_names").cast("array<string>"))
    return out.select("channel", "total", "answered", "waiting", "waiting_names", summary_text().alias("summary"))
