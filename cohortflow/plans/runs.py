"""The scheduled jobs: the daily agenda run, the staff progress report and the support summary.

Each run validates its parameters before reading anything, reads the tables with
their declared schemas, writes its outputs under one output folder, and returns the
rows it wrote, read back from storage. Nothing depends on the wall clock, so a rerun
for the same day replaces exactly that day's outputs.

Output layout under ``out_dir``:

- ``checklist/``, ``checklists/`` and ``checklist_archive/``: see ``plans/checklists.py``.
- ``progress_report/``: the staff progress report (CSV with a header).
- ``outbox/as_of=<yyyy-MM-dd>/``: the personal messages to deliver, one partition per day.
- ``support_summary/as_of=<yyyy-MM-dd>/``: support summaries per channel.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cohortflow.config import CourseParams
from cohortflow.functions.text import dashes_if_null
from cohortflow.plans import agenda as A
from cohortflow.plans import messages as MS
from cohortflow.plans import roster as R
from cohortflow.plans import rooms as M
from cohortflow.plans import support as S
from cohortflow.plans.checklists import publish_checklist
from cohortflow.session import materialize
from cohortflow.sinks.files import read_lines, replace_partition, write_report
from cohortflow.sources.tables import CourseTables

PROGRESS_REPORT_SCHEMA = StructType(
    [StructField(c, StringType()) for c in ("first_name", "last_name", "project", "milestone", "task")]
)

OUTBOX_COLUMNS = ["as_of", "user_id", "channel", "route", "text"]


def progress_report_rows(roster: DataFrame) -> DataFrame:
    """Report rows in report order, missing values shown as '---'."""
    order = R.progress_order(roster).withColumnRenamed("position", "row_no")
    return roster.join(order, "user_id").select(
        "row_no",
        "user_id",
        dashes_if_null("first_name").alias("first_name"),
        dashes_if_null("last_name").alias("last_name"),
        dashes_if_null("project_name").alias("project"),
        dashes_if_null("milestone").alias("milestone"),
        dashes_if_null("task").alias("task"),
    )


def publish_progress_report(roster: DataFrame, out_dir: str) -> DataFrame:
    """Replace the progress report under ``out_dir`` and return it as read back."""
    path = os.path.join(out_dir, "progress_report")
    rows = progress_report_rows(roster).drop("user_id")
    write_report(rows, path, numbered=False)
    return read_lines(roster.sparkSession, path, PROGRESS_REPORT_SCHEMA)


def write_outbox(messages: DataFrame, out_dir: str, p: CourseParams) -> DataFrame:
    """Write the day's messages to the outbox partition for ``as_of`` and return it as read back."""
    rows = messages.drop("as_of", "greeting_idx")
    back = replace_partition(rows, os.path.join(out_dir, "outbox"), "as_of", p.as_of.isoformat())
    return back.select(F.lit(p.as_of).alias("as_of"), *rows.columns)


def daily_agenda_run(spark: SparkSession, folder: str, out_dir: str, params: CourseParams | None = None) -> DataFrame:
    """The daily batch: roster, rooms, checklist, progress report, archive and outbox for ``as_of``.

    The checklist that the output folder holds, with what staff entered, is stored under its own
    day before the new one replaces it.
    Rooms, checklist and messages follow ``params.by``. Returns the outbox rows for the
    day: as_of, user_id, group_name, project_name, room, route, channel, text.
    """
    p = (params or CourseParams()).validate()
    t = CourseTables(spark, folder)
    roster = materialize(M.grouped(R.learner_roster(t, p), p))
    seated = materialize(M.seating(roster, p))

    publish_checklist(MS.checklist(M.room_member_order(seated, roster), p), out_dir, p.as_of)
    publish_progress_report(roster, out_dir)

    agenda = A.agenda_text(t.calendar_entries, p)
    notice = MS.weekday_notice(M.extra_room(roster, seated, p), p)
    outbox = write_outbox(MS.personal_messages(seated, roster, agenda, notice, p), out_dir, p)
    return outbox.select("as_of", "user_id", "group_name", "project_name", "room", "route", "channel", "text")


def checklist_run(
    t: CourseTables,
    out_dir: str,
    params: CourseParams | None = None,
    progress: tuple[DataFrame, DataFrame] | None = None,
) -> None:
    """Publish the checklist of ``as_of`` alone.

    Runs for several days over the same quizzes and tasks can share one ``roster.stored_progress``.
    """
    p = (params or CourseParams()).validate()
    roster = materialize(M.grouped(R.learner_roster(t, p, progress), p))
    seated = materialize(M.seating(roster, p))
    publish_checklist(MS.checklist(M.room_member_order(seated, roster), p), out_dir, p.as_of)


def progress_report_run(spark: SparkSession, folder: str, out_dir: str, params: CourseParams | None = None) -> DataFrame:
    """Build the roster and replace the staff progress report; returns the report as written."""
    p = (params or CourseParams()).validate()
    t = CourseTables(spark, folder)
    return publish_progress_report(materialize(R.learner_roster(t, p)), out_dir)


def support_summary_run(spark: SparkSession, folder: str, out_dir: str, params: CourseParams | None = None) -> DataFrame:
    """Summarise support requests per channel for ``as_of`` and replace that day's summary."""
    p = (params or CourseParams()).validate()
    t = CourseTables(spark, folder)
    summary = S.support_summary(t.chat_messages, p)
    back = replace_partition(summary, os.path.join(out_dir, "support_summary"), "as_of", p.as_of.isoformat())
    return back.select(
        F.lit(p.as_of).alias("as_of"), "channel", "total", "answered", "waiting", "waiting_names", "summary"
    )
