"""The day's agenda: calendar tabs stacked into events, described, merged with recurring items, rendered.

The calendar does not grow with the number of learners, so the agenda of a day is a
handful of rows. It is rendered once per day and joined to learners by date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.config import CALENDAR_FEEDS, CourseParams
from cohortflow.functions.dates import parse_calendar_date
from cohortflow.functions.text import pick, spark_format, stable_index

EVENT_COLUMNS = ["date", "starts", "ends", "name", "host", "description"]


def tagged_union(calendar: DataFrame, feeds: dict[str, str] = CALENDAR_FEEDS) -> DataFrame:
    """Stack the calendar tabs into one event table tagged with the event type.

    Each tab becomes a typed feed with its own columns (demos carry a difficulty,
    Q&A sessions a project); the feeds are stacked by name, and columns a feed lacks
    are null.
    """
    own_columns = {"Demo": ["difficulty"], "Q&A": ["project"]}
    stacked = None
    for sheet, kind in feeds.items():
        feed = calendar.where(F.col("sheet") == sheet).select(
            F.lit(kind).alias("type"), *EVENT_COLUMNS, *own_columns.get(kind, [])
        )
        stacked = feed if stacked is None else stacked.unionByName(feed, allowMissingColumns=True)
    return stacked.select("type", *EVENT_COLUMNS, "difficulty", "project")


def parse_dates(calendar: DataFrame, strict: bool = False) -> DataFrame:
    """Each distinct date text of the calendar with its parsed date (month first)."""
    texts = calendar.select(F.col("date").alias("date_text")).where(F.col("date_text").isNotNull()).distinct()
    return texts.select("date_text", parse_calendar_date("date_text", strict).alias("date"))


def events_on_date(calendar: DataFrame, p: CourseParams) -> DataFrame:
    """Events whose date text parses to ``as_of``; blank and unreadable dates never match."""
    return events_on_days(calendar, p, [p.as_of]).select(
        "type", "event_date", "starts", "ends", "name", "host", "description", "difficulty", "project"
    )


def description_slots(p: CourseParams) -> F.Column:
    """The values that fill an event's sentence, in order, by event type."""
    room = F.lit(str(p.demo_room))
    name, host, desc = F.col("name"), F.col("host"), F.col("description")
    return (
        F.when(F.col("type") == "Demo", F.array(host, name, host, desc, room, F.col("difficulty")))
        .when(F.col("type") == "Presentation", F.array(name, host, host, desc))
        .when((F.col("type") == "Q&A") & (F.col("project") == "Any"), F.array(host, host, desc, room))
        .when(F.col("type") == "Q&A", F.array(name, host, F.col("project"), host, desc, room))
        .otherwise(F.raise_error(F.concat(F.lit("unknown event type: "), F.coalesce(F.col("type"), F.lit("null")))))
    )


def _fill(template: str, n: int) -> F.Column:
    pattern = spark_format(template)
    return F.format_string(pattern, *[F.coalesce(F.element_at("slots", i + 1), F.lit("---")) for i in range(n)])


def describe(events: DataFrame, p: CourseParams) -> DataFrame:
    """Add ``slots`` and the sentence ``text`` describing each event."""
    w = p.wording
    with_slots = events.withColumn("slots", description_slots(p))
    text = (
        F.when(F.col("type") == "Demo", _fill(w.demo, 6))
        .when(F.col("type") == "Presentation", _fill(w.presentation, 4))
        .when((F.col("type") == "Q&A") & (F.col("project") == "Any"), _fill(w.qa_any, 4))
        .otherwise(_fill(w.qa_project, 6))
    )
    return with_slots.withColumn("text", text)


def event_description(calendar: DataFrame, p: CourseParams) -> DataFrame:
    """Slots and sentence for every calendar event."""
    return describe(tagged_union(calendar), p).select("type", "date", "starts", "ends", "name", "slots", "text")


def recurring_items(spark: SparkSession, p: CourseParams) -> DataFrame:
    """The fixed daily items as rows, with their listed order."""
    rows = [(i, name, starts, ends) for i, (name, starts, ends) in enumerate(p.recurring_items)]
    return spark.createDataFrame(rows, "listed INT, name STRING, starts STRING, ends STRING")


def events_on_days(calendar: DataFrame, p: CourseParams, days: Sequence[dt.date]) -> DataFrame:
    """Events whose date text parses to one of ``days``."""
    events = tagged_union(calendar).withColumn("event_date", parse_calendar_date("date", p.strict_dates))
    return events.where(F.col("event_date").isin(list(days)))


def agenda_items(calendar: DataFrame, p: CourseParams, days: Sequence[dt.date] | None = None) -> DataFrame:
    """Recurring items plus each day's described events; duplicates kept. Defaults to ``as_of``.

    Recurring items are repeated for every day by exploding a literal list of days, so
    no join is needed; the result has an ``as_of`` column naming the day.
    """
    days = list(days) if days is not None else [p.as_of]
    spark = calendar.sparkSession
    recurring = recurring_items(spark, p).select(
        F.lit("recurring").alias("kind"),
        F.lit(None).cast("string").alias("type"),
        "starts",
        "ends",
        "name",
        F.col("name").alias("text"),
        "listed",
        F.lit(None).cast("string").alias("description"),
        F.lit(None).cast("string").alias("host"),
        F.explode(F.array(*[F.lit(d) for d in days])).alias("as_of"),
    )
    events = describe(events_on_days(calendar, p, days), p).select(
        F.lit("event").alias("kind"), "type", "starts", "ends", "name", "text",
        F.lit(None).cast("int").alias("listed"), "description", "host", F.col("event_date").alias("as_of"),
    )
    return recurring.unionByName(events)


def agenda_order(items: DataFrame) -> DataFrame:
    """Add ``item_pos``: by start and end text, recurring items first on ties, then events by name."""
    w = Window.partitionBy("as_of").orderBy(
        F.col("starts").asc_nulls_first(),
        F.col("ends").asc_nulls_first(),
        F.when(F.col("kind") == "recurring", 0).otherwise(1),
        F.col("listed").asc_nulls_last(),
        F.col("name").asc_nulls_first(),
        F.col("description").asc_nulls_first(),
        F.col("host").asc_nulls_first(),
        F.col("text").asc_nulls_first(),
    )
    return items.withColumn("item_pos", F.row_number().over(w).cast("bigint"))


def intro_index(day: str, p: CourseParams) -> F.Column:
    """Which opening line a day's agenda has; the same on every rerun."""
    return stable_index(F.date_format(day, "yyyy-MM-dd"), len(p.wording.agenda_intros))


def agenda_intro(calendar: DataFrame, p: CourseParams) -> DataFrame:
    """The opening line of every day that the calendar names, on any of its sheets."""
    days = calendar.select(parse_calendar_date("date", p.strict_dates).alias("day")).where("day is not null").distinct()
    chosen = days.withColumn("intro_idx", intro_index("day", p))
    return chosen.withColumn("intro", pick(p.wording.agenda_intros, F.col("intro_idx")))


def agenda_text(calendar: DataFrame, p: CourseParams, days: Sequence[dt.date] | None = None) -> DataFrame:
    """One row per day (default ``as_of``): the ordered agenda lines and the full agenda text."""
    ordered = agenda_order(agenda_items(calendar, p, days))
    line = F.concat(
        F.lit("- "), F.coalesce("starts", F.lit("")), F.lit("-"), F.coalesce("ends", F.lit("")), F.lit(": "),
        F.coalesce("text", F.lit("")),
    )
    per_day = ordered.groupBy("as_of").agg(F.array_sort(F.collect_list(F.struct("item_pos", line.alias("line")))).alias("_l"))
    lines = F.transform("_l", lambda x: x["line"])
    return per_day.select(
        F.col("as_of").cast("date"),
        F.size(lines).cast("bigint").alias("n_items"),
        lines.alias("lines"),
        F.concat(
            pick(p.wording.agenda_intros, intro_index("as_of", p)),
            F.lit("\n"),
            F.array_join(F.transform(lines, lambda s: F.concat(s, F.lit("\n"))), ""),
            F.lit("\n"),
        ).alias("text"),
    )


def instructor_digest(calendar: DataFrame, p: CourseParams) -> DataFrame:
    """The agenda between the instructors' header and footer."""
    w = p.wording
    return agenda_text(calendar, p).select(
        "as_of",
        "n_items",
        F.concat(F.lit(w.instructor_header + "\n"), F.col("text"), F.lit(w.instructor_footer)).alias("text"),
    )
