"""Jobs over a folder of course tables: each takes a session and the folder and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Parameters default to the
course's settings in ``CourseParams``; pass ``params`` to run another day or size.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.config import CourseParams
from cohortflow.functions.text import capitalize_first, dashes_if_null, display_name as display_name_expr
from cohortflow.plans import activity as AC
from cohortflow.plans import coaching as CO
from cohortflow.plans import forecast as FC
from cohortflow.plans import history as H
from cohortflow.plans import roster as R
from cohortflow.plans import agenda as A
from cohortflow.plans import digests as D
from cohortflow.plans import messages as MS
from cohortflow.plans import reports as RP
from cohortflow.plans import rooms as M
from cohortflow.plans import rotation as RO
from cohortflow.plans import runs as RUN
from cohortflow.plans import support as S
from cohortflow.plans.checklists import archive_checklist
from cohortflow.session import materialize, scratch_dir
from cohortflow.sinks.files import read_table, replace_table
from cohortflow.sources.tables import CourseTables


def _setup(spark: SparkSession, folder: str, params: CourseParams | None) -> tuple[CourseTables, CourseParams]:
    p = (params or CourseParams()).validate()
    return CourseTables(spark, folder), p


# ---------------------------------------------------------------- enrolment filters


def enrolled_filter(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, _ = _setup(spark, folder, params)
    return R.enrolled_filter(t)


def normalize_keys(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, _ = _setup(spark, folder, params)
    return R.normalize_keys(t)


def active_learners(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, _ = _setup(spark, folder, params)
    return R.active_learners(t)


def started_filter(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return R.started_filter(t, p)


def placeholder_filter(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return R.placeholder_filter(t, p)


# ---------------------------------------------------------------- lessons, tasks, projects


def latest_quiz(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, _ = _setup(spark, folder, params)
    return R.latest_quiz(t)


def prune_and_rename(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, _ = _setup(spark, folder, params)
    return R.prune_and_rename(t)


def latest_lesson(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, _ = _setup(spark, folder, params)
    return R.latest_lesson(t)


def completed_tasks(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, _ = _setup(spark, folder, params)
    return R.completed_tasks(t)


def project_rank(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return R.project_rank(t, p)


def furthest_task(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return R.furthest_task(t, p)


def projects_touched(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, _ = _setup(spark, folder, params)
    return R.projects_touched(t)


def active_projects(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, _ = _setup(spark, folder, params)
    return R.active_projects(t)


def task_catalog(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, _ = _setup(spark, folder, params)
    return R.task_catalog_listing(t)


def milestone_last_task(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, _ = _setup(spark, folder, params)
    return R.milestone_last_task(t)


def milestone_first_task(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, _ = _setup(spark, folder, params)
    return R.milestone_first_task(t)


def project_final_task(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, _ = _setup(spark, folder, params)
    return R.project_final_task(t)


def enrich_learners(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return R.enrich_learners(t, p)


def dedupe_keep_last(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return R.dedupe_keep_last(t, p)


# ---------------------------------------------------------------- roster


def learner_roster(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return R.learner_roster(t, p)


def task_membership(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return R.task_membership(R.roster_with_flags(t, p))


def progress_status(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return R.learner_roster(t, p).select("user_id", "status")


def fold_small_group(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return R.learner_roster(t, p).select("user_id", "project_name", "group_name")


def group_filter(
    spark: SparkSession, folder: str, params: CourseParams | None = None, group: str = "Web Data Harvester"
) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return R.learner_roster(t, p).where(F.col("group_name") == group).select(
        "user_id", "group_name", "project_name", "status"
    )


def group_names(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    roster = M.grouped(R.learner_roster(t, p), p)
    return roster.groupBy("group_name").agg(F.count(F.lit(1)).cast("bigint").alias("learners"))


def previous_milestone_tasks(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return R.previous_milestone_tasks(R.learner_roster(t, p), t)


def roster_order(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return R.roster_order(materialize(R.learner_roster(t, p)))


def progress_order(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return R.progress_order(materialize(R.learner_roster(t, p)))


def fill_placeholders(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    roster = R.learner_roster(t, p)
    return roster.select(
        "user_id",
        *[dashes_if_null(c).alias(c) for c in ("lesson", "milestone", "task", "lesson_idx", "milestone_idx", "task_idx")],
    )


def progress_report(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return RUN.progress_report_rows(materialize(R.learner_roster(t, p)))


def roster_exclusions(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return R.roster_exclusions(t, p)


# ---------------------------------------------------------------- reports on the course


def milestone_pace_report(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, _ = _setup(spark, folder, params)
    return RP.milestone_pace_report(t)


def quiz_difficulty_report(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, _ = _setup(spark, folder, params)
    return RP.quiz_difficulty_report(t)


# ---------------------------------------------------------------- rooms


def rooms_and_roster(t: CourseTables, p: CourseParams) -> tuple[DataFrame, DataFrame]:
    """The roster and its full seating, each written once to the checkpoint folder.

    Jobs that need several views of the rooms start from these stored rows.
    """
    roster = materialize(M.grouped(R.learner_roster(t, p), p))
    return roster, materialize(M.seating(roster, p))


def chunk_with_tail_merge(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return M.chunked(materialize(R.learner_roster(t, p)), p)


def room_numbers(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return M.room_numbers(M.chunked(materialize(R.learner_roster(t, p)), p), p)


def rooms_by_project(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return M.seat_learners(materialize(R.learner_roster(t, p)), p)


def rooms_by_cohort(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return M.rooms_by_cohort(materialize(R.learner_roster(t, p)), p)


def extra_room(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    roster, seated = rooms_and_roster(t, p)
    return M.extra_room(roster, seated, p)


def member_cards(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    roster, seated = rooms_and_roster(t, p)
    return M.member_cards(seated, roster)


def room_mix(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    roster, seated = rooms_and_roster(t, p)
    return M.room_mix(seated, roster)


def room_member_order(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    roster, seated = rooms_and_roster(t, p)
    return M.room_member_order(seated, roster).select(
        "user_id", F.col("room").cast("bigint"), "mixed", "member_pos"
    )


def roommates(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    roster, seated = rooms_and_roster(t, p)
    return M.roommates(seated, roster)


# ---------------------------------------------------------------- names


def capitalize_names(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, _ = _setup(spark, folder, params)
    return t.learner_accounts.select(
        "user_id", *[capitalize_first(c).alias(c) for c in ("first_name", "last_name", "preferred_name")]
    )


def display_name(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, _ = _setup(spark, folder, params)
    return t.learner_accounts.select("user_id", display_name_expr().alias("display_name"))


def cohort_label(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    labels = t.enrolments.select("start_date").where(F.col("start_date").isNotNull()).distinct()
    return labels.select("start_date", M.cohort_label(F.col("start_date"), p).alias("cohort"))


# ---------------------------------------------------------------- agenda


def tagged_union(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, _ = _setup(spark, folder, params)
    return A.tagged_union(t.calendar_entries)


def parse_dates(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return A.parse_dates(t.calendar_entries, p.strict_dates)


def events_on_date(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return A.events_on_date(t.calendar_entries, p)


def event_description(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return A.event_description(t.calendar_entries, p)


def agenda_items(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return A.agenda_items(t.calendar_entries, p).select("kind", "type", "starts", "ends", "name", "text")


def agenda_order(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return A.agenda_order(A.agenda_items(t.calendar_entries, p)).select("item_pos", "kind", "starts", "ends", "name")


def agenda_intro(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return A.agenda_intro(t.calendar_entries, p)


def agenda_text(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return A.agenda_text(t.calendar_entries, p)


def instructor_digest(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return A.instructor_digest(t.calendar_entries, p)


# ---------------------------------------------------------------- messages and checklist


def delivery_routing(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return MS.delivery_routing(R.learner_roster(t, p), p)


def suppressed_routes(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return MS.suppressed_routes(R.learner_roster(t, p), t.message_suppressions)


def greeting_choice(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return MS.greeting_choice(R.learner_roster(t, p), p)


def weekday_notice(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    roster, seated = rooms_and_roster(t, p)
    return MS.weekday_notice(M.extra_room(roster, seated, p), p)


def name_list(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    roster, seated = rooms_and_roster(t, p)
    return MS.names_text(M.roommates(seated, roster))


def personal_messages_frame(t: CourseTables, p: CourseParams, roster: DataFrame, seated: DataFrame) -> DataFrame:
    """Messages for a roster and its seating (shared by the daily run)."""
    agenda = A.agenda_text(t.calendar_entries, p)
    notice = MS.weekday_notice(M.extra_room(roster, seated, p), p)
    return MS.personal_messages(seated, roster, agenda, notice, p)


def personal_messages(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    roster, seated = rooms_and_roster(t, p)
    messages = personal_messages_frame(t, p, roster, seated)
    return messages.select("as_of", "user_id", "room", "greeting_idx", "route", "channel", "text")


def checklist_frame(p: CourseParams, roster: DataFrame, seated: DataFrame) -> DataFrame:
    return MS.checklist(M.room_member_order(seated, roster), p)


def attendance_checklist(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    roster, seated = rooms_and_roster(t, p)
    return checklist_frame(p, roster, seated)


def checklist_spans(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    roster, seated = rooms_and_roster(t, p)
    return MS.checklist_spans(checklist_frame(p, roster, seated))


# ---------------------------------------------------------------- support


def chat_history_scan(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return S.chat_history_scan(t.chat_messages, p)


def requester_name(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return S.requester_names(t.chat_messages, p)


def support_requests(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return S.support_requests(t.chat_messages, p)


def support_summary(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return S.support_summary(t.chat_messages, p)


def rotating_rooms(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    """Rooms for the five sessions up to ``as_of``, with new roommates in each."""
    t, p = _setup(spark, folder, params)
    return RO.rotating_rooms(t, p, RO.session_days(p.as_of))


# ---------------------------------------------------------------- history and activity


def roster_history(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return H.roster_history(t, p)


def study_sessions(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, _ = _setup(spark, folder, params)
    return AC.study_sessions(t)


def active_learners_by_range(
    spark: SparkSession, folder: str, params: CourseParams | None = None, *, out_dir: str | None = None
) -> DataFrame:
    """Store a summary of every week under ``out_dir`` and answer all ranges of weeks from them."""
    t, _ = _setup(spark, folder, params)
    path = f"{out_dir or scratch_dir(spark, 'weeks')}/weekly_learners"
    replace_table(AC.weekly_learners(t), path)
    return AC.learners_by_range(read_table(spark, path))


# ---------------------------------------------------------------- coaching


def quiet_learners(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return CO.quiet_learners(t, p)


def peer_mentors(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return CO.peer_mentors(t, p)


def task_forecast(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    t, p = _setup(spark, folder, params)
    return FC.task_forecast(t, p)


# ---------------------------------------------------------------- scheduled runs and their outputs
#
# ``out_dir`` is the course's output folder, on storage that all executors share; each day's
# run finds the previous day's checklist there.


def daily_agenda_run(
    spark: SparkSession, folder: str, params: CourseParams | None = None, *, out_dir: str
) -> DataFrame:
    outbox = RUN.daily_agenda_run(spark, folder, out_dir, params)
    return outbox.select("as_of", "user_id", "room", "route", "channel", "text")


def cohort_agenda_run(
    spark: SparkSession, folder: str, params: CourseParams | None = None, *, out_dir: str
) -> DataFrame:
    """The daily run with rooms, checklist and messages formed by cohort."""
    return RUN.daily_agenda_run(spark, folder, out_dir, replace(params or CourseParams(), by="cohort"))


def progress_report_run(
    spark: SparkSession, folder: str, params: CourseParams | None = None, *, out_dir: str
) -> DataFrame:
    return RUN.progress_report_run(spark, folder, out_dir, params)


def support_summary_run(
    spark: SparkSession, folder: str, params: CourseParams | None = None, *, out_dir: str
) -> DataFrame:
    return RUN.support_summary_run(spark, folder, out_dir, params)


def daily_archive(
    spark: SparkSession, folder: str, params: CourseParams | None = None, *, out_dir: str
) -> DataFrame:
    """Archive the checklist under the day before ``as_of`` and read that partition back."""
    t, p = _setup(spark, folder, params)
    roster, seated = rooms_and_roster(t, p)
    return archive_checklist(checklist_frame(p, roster, seated), out_dir, p.as_of - dt.timedelta(days=1))


def message_outbox(
    spark: SparkSession, folder: str, params: CourseParams | None = None, *, out_dir: str
) -> DataFrame:
    """Write the day's messages to the outbox partition and read it back."""
    t, p = _setup(spark, folder, params)
    roster, seated = rooms_and_roster(t, p)
    messages = personal_messages_frame(t, p, roster, seated)
    back = RUN.write_outbox(messages, out_dir, p)
    return back.select(*RUN.OUTBOX_COLUMNS)


# ---------------------------------------------------------------- digests


def group_digest(spark: SparkSession, folder: str, params: CourseParams | None = None, staff: bool = True) -> DataFrame:
    """The staff digest per group and page of rooms (members with their lessons)."""
    t, p = _setup(spark, folder, params)
    roster, seated = rooms_and_roster(t, p)
    return D.group_digest(seated, roster, t.calendar_entries, p, staff=staff)


def channel_digest(spark: SparkSession, folder: str, params: CourseParams | None = None, freq: str = "weekly") -> DataFrame:
    """The week's agenda (Monday to Sunday around ``as_of``) for every chat channel."""
    t, p = _setup(spark, folder, params)
    return D.channel_digest(t.chat_messages, t.calendar_entries, p, freq)


def learner_group_digest(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    """The digest that the groups themselves get: as for staff, without the members' lessons."""
    return group_digest(spark, folder, params, staff=False)


def daily_channel_digest(spark: SparkSession, folder: str, params: CourseParams | None = None) -> DataFrame:
    """The agenda of ``as_of`` alone for every chat channel."""
    return channel_digest(spark, folder, params, freq="daily")
