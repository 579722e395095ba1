"""The learner roster: who is active today, how far each learner has got, and in which state.

Every function takes the course tables and the run parameters and returns a lazy
DataFrame. Joins between learner-sized tables are on ``user_id`` (one shuffle per
input, after which the joins are co-partitioned). Joins against the curriculum catalog
broadcast the catalog side explicitly: the catalog has a fixed size whatever the number
of learners, while learner tables are never broadcast on a size estimate. Every
per-learner choice is a top-1 per key, so no step ever sorts a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.config import CourseParams
from cohortflow.functions.dates import midnight
from cohortflow.operators.ranking import broadcast_if_small, first_per_key, ordered_position, rank_table
from cohortflow.session import materialize
from cohortflow.sources.tables import CourseTables

ACCOUNT_FIELDS = ["user_id", "first_name", "last_name", "preferred_name", "email", "slack_id"]
ENROLMENT_FIELDS = ["start_date_iso", "start_date", "active_pathway"]
TASK_FIELDS = ["project_name", "milestone", "task", "milestone_idx", "task_idx"]


# ---------------------------------------------------------------- enrolment filters


def enrolled_filter(t: CourseTables) -> DataFrame:
    """Enrolment records whose status is exactly 'enrolled' (case and spaces count)."""
    return t.enrolments.where(F.col("status") == "enrolled")


def normalize_keys(t: CourseTables) -> DataFrame:
    """Enrolments with ``user_id`` and ``active_pathway`` as text, characters unchanged."""
    e = t.enrolments
    return e.withColumn("user_id", F.col("user_id").cast("string")).withColumn(
        "active_pathway", F.col("active_pathway").cast("string")
    )


def active_learners(t: CourseTables) -> DataFrame:
    """Accounts joined to their enrolled records; repeated enrolment rows repeat."""
    accounts = t.learner_accounts.select(*ACCOUNT_FIELDS)
    enrolled = enrolled_filter(t).select("user_id", *ENROLMENT_FIELDS)
    return accounts.join(enrolled, "user_id", "inner")


def started_filter(t: CourseTables, p: CourseParams) -> DataFrame:
    """Active learners whose start is known and strictly before the day's midnight."""
    return active_learners(t).where(F.col("start_date_iso") < midnight(p.as_of))


def placeholder_filter(t: CourseTables, p: CourseParams) -> DataFrame:
    """Started learners without the placeholder surname or cohort label (nulls stay)."""
    return started_filter(t, p).where(
        ~F.col("last_name").eqNullSafe("Student") & ~F.col("start_date").eqNullSafe("None")
    )


# ---------------------------------------------------------------- quizzes and lessons


def latest_quiz(t: CourseTables) -> DataFrame:
    """Each learner's last attempt; an unsubmitted attempt counts as the latest."""
    q = t.quiz_attempts.select("user_id", "quiz_id", "attempt_idx", "submitted_at", "landed_at")
    return first_per_key(
        q,
        ["user_id"],
        [
            F.col("submitted_at").desc_nulls_first(),
            F.col("attempt_idx").desc(),
            F.col("quiz_id").desc(),
            F.col("landed_at").desc(),
        ],
    )


def prune_and_rename(t: CourseTables) -> DataFrame:
    """The lesson columns the roster uses, with name and index renamed."""
    return t.course_lessons.select(
        F.col("id").alias("lesson_id"), "quiz_id", F.col("name").alias("lesson"), F.col("idx").alias("lesson_idx")
    )


def latest_lesson(t: CourseTables) -> DataFrame:
    """Lessons of each learner's latest attempt; no earlier attempt is used as a fallback."""
    latest = latest_quiz(t).select("user_id", "quiz_id")
    return latest.join(F.broadcast(prune_and_rename(t)), "quiz_id", "inner").select(
        "user_id", "quiz_id", "lesson_id", "lesson", "lesson_idx"
    )


def roster_lesson(t: CourseTables) -> DataFrame:
    """One lesson per learner: the lowest lesson index, ties to the highest lesson id."""
    return first_per_key(
        latest_lesson(t), ["user_id"], [F.col("lesson_idx").asc_nulls_first(), F.col("lesson_id").desc_nulls_last()]
    ).select("user_id", "lesson_id", "lesson", "lesson_idx")


# ---------------------------------------------------------------- tasks and projects


def completed_tasks(t: CourseTables) -> DataFrame:
    """Assigned tasks with at least one completion, one row per matching pair of rows."""
    a = t.task_assignments.select("user_id", "task_id", *TASK_FIELDS)
    c = t.task_completions.select("user_id", "task_id", "timestamp_completed", "verified")
    return a.join(c, ["user_id", "task_id"], "inner")


def project_rank(t: CourseTables, p: CourseParams) -> DataFrame:
    """Curriculum rank of every project name; unranked names follow in text order."""
    names = t.course_projects.select(F.col("name").alias("project_name")).unionByName(
        t.task_assignments.select("project_name")
    )
    return rank_table(names, "project_name", p.project_order, "project_idx", "ranked")


def furthest_task(t: CourseTables, p: CourseParams) -> DataFrame:
    """Each learner's furthest completed task in curriculum order, whenever it was done."""
    ranks = project_rank(t, p).select("project_name", "project_idx")
    done = completed_tasks(t).select("user_id", "task_id", *TASK_FIELDS).join(broadcast_if_small(ranks), "project_name", "left")
    best = first_per_key(
        done,
        ["user_id"],
        [
            F.col("project_idx").desc_nulls_last(),
            F.col("milestone_idx").desc_nulls_last(),
            F.col("task_idx").desc_nulls_last(),
            F.col("task_id").desc_nulls_last(),
        ],
    )
    return best.select(
        "user_id", "task_id", "project_name", "project_idx", "milestone", "task", "milestone_idx", "task_idx"
    )


def projects_touched(t: CourseTables) -> DataFrame:
    """Number of distinct projects in which each learner completed a task."""
    done = completed_tasks(t).select("user_id", "project_name")
    return done.groupBy("user_id").agg(F.count_distinct("project_name").cast("bigint").alias("n_projects"))


def task_progress(t: CourseTables, p: CourseParams) -> DataFrame:
    """``furthest_task`` and ``projects_touched`` together, from one join of the two big tables."""
    ranks = project_rank(t, p).select("project_name", "project_idx")
    done = completed_tasks(t).select("user_id", "task_id", *TASK_FIELDS).join(broadcast_if_small(ranks), "project_name", "left")
    order = ["project_idx", "milestone_idx", "task_idx", "task_id"]
    best = F.max(F.struct(*order, *[c for c in TASK_FIELDS if c not in order])).alias("best")
    # The curriculum has few projects, so a learner's set of them is small.
    touched = F.size(F.collect_set("project_name")).cast("bigint").alias("n_projects")
    return done.groupBy("user_id").agg(best, touched).select("user_id", "best.*", "n_projects")


def active_projects(t: CourseTables) -> DataFrame:
    """Active project enrolments with the catalog name; unknown projects drop out."""
    pe = t.project_enrolments.where(F.col("active")).select("user_id", "project_id")
    projects = t.course_projects.select(F.col("id").alias("project_id"), F.col("name").alias("project_name"))
    return pe.join(F.broadcast(projects), "project_id", "inner").select("user_id", "project_id", "project_name")


def task_catalog(t: CourseTables) -> DataFrame:
    """The flattened curriculum, one row per task, with its listing position."""
    tasks = t.course_tasks.select(
        F.col("id").alias("task_id"), F.col("name").alias("task"), F.col("idx").alias("task_idx"), "milestone_id"
    )
    milestones = t.course_milestones.select(
        F.col("id").alias("milestone_id"),
        F.col("name").alias("milestone"),
        F.col("idx").alias("milestone_idx"),
        "duration",
        "project_id",
    )
    projects = t.course_projects.select(F.col("id").alias("project_id"), F.col("name").alias("project_name"))
    flat = tasks.join(F.broadcast(milestones), "milestone_id", "inner").join(F.broadcast(projects), "project_id", "inner")
    return flat.select(
        "task_id", "task", "task_idx", "milestone_id", "milestone", "milestone_idx", "duration", "project_id", "project_name"
    )


def task_catalog_listing(t: CourseTables) -> DataFrame:
    """The flattened curriculum with ``position``: by project name, milestone, task, then id."""
    flat = task_catalog(t)
    return ordered_position(
        flat, [F.col("project_name").asc(), F.col("milestone_idx").asc(), F.col("task_idx").asc(), F.col("task_id").asc()]
    )


def milestone_last_task(t: CourseTables) -> DataFrame:
    """The last task of each milestone (highest index, ties to the highest id)."""
    best = first_per_key(task_catalog(t), ["milestone_id"], [F.col("task_idx").desc(), F.col("task_id").desc()])
    return best.select("milestone_id", "project_name", "milestone", "task_id", "task")


def milestone_first_task(t: CourseTables) -> DataFrame:
    """The first task of each milestone (lowest index, ties to the lowest id)."""
    best = first_per_key(task_catalog(t), ["milestone_id"], [F.col("task_idx").asc(), F.col("task_id").asc()])
    return best.select("milestone_id", "project_name", "milestone", "task_id", "task")


def project_final_task(t: CourseTables) -> DataFrame:
    """The final task of each project by (milestone index, task index), ties to the highest id."""
    best = first_per_key(
        task_catalog(t),
        ["project_id"],
        [F.col("milestone_idx").desc(), F.col("task_idx").desc(), F.col("task_id").desc()],
    )
    return best.select("project_id", "project_name", "milestone", "task_id", "task")


# ---------------------------------------------------------------- roster


def enrich_learners(t: CourseTables, p: CourseParams) -> DataFrame:
    """Roster candidates before deduplication: every lesson times every active project."""
    base = placeholder_filter(t, p).select("user_id")
    furthest = furthest_task(t, p).select("user_id", F.col("task_id").alias("furthest_task_id"))
    return (
        base.join(latest_lesson(t).select("user_id", "lesson_id", "lesson_idx", "lesson"), "user_id", "left")
        .join(furthest, "user_id", "left")
        .join(active_projects(t).select("user_id", "project_name"), "user_id", "inner")
        .select("user_id", "lesson_id", "lesson_idx", "lesson", "furthest_task_id", "project_name")
    )


def keep_last_order() -> list:
    """Sort order whose first row per learner is the kept candidate."""
    return [
    F.col("lesson_idx").asc_nulls_first(),
    F.col("lesson_id").desc_nulls_last(),
    F.col("project_name").desc_nulls_last(),
]


def dedupe_keep_last(t: CourseTables, p: CourseParams) -> DataFrame:
    """One candidate per learner: null lesson index first, else the lowest; then highest ids."""
    return first_per_key(enrich_learners(t, p), ["user_id"], keep_last_order())


def roster_members(t: CourseTables, p: CourseParams) -> DataFrame:
    """One row per roster learner: account, enrolment and active project."""
    people = first_per_key(
        placeholder_filter(t, p),
        ["user_id"],
        [F.col("start_date_iso").desc_nulls_last(), F.col("start_date").desc_nulls_last()],
    ).select(*ACCOUNT_FIELDS, "start_date", "start_date_iso")
    project = active_projects(t).groupBy("user_id").agg(F.max("project_name").alias("project_name"))
    return people.join(project, "user_id", "inner")


def learner_progress(t: CourseTables, p: CourseParams) -> tuple[DataFrame, DataFrame]:
    """Each learner's latest lesson, and each learner's furthest task with the projects touched.

    Neither depends on the day or on enrolments, but both read the largest tables.
    """
    furthest = task_progress(t, p).select(
        "user_id",
        F.col("task_id").alias("furthest_task_id"),
        F.col("project_name").alias("task_project"),
        "project_idx",
        "milestone",
        "task",
        "milestone_idx",
        "task_idx",
        "n_projects",
    )
    return roster_lesson(t).select("user_id", "lesson", "lesson_idx"), furthest


def stored_progress(t: CourseTables, p: CourseParams) -> tuple[DataFrame, DataFrame]:
    """``learner_progress`` written once, for the rosters of several days over the same tables."""
    lesson, furthest = learner_progress(t, p)
    return materialize(lesson), materialize(furthest)


def _roster_core(t: CourseTables, p: CourseParams, progress: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """One row per roster learner with account, enrolment, lesson, task and project.

    Equivalent to ``dedupe_keep_last`` over ``enrich_learners`` but reduced per learner
    before joining: the chosen candidate pairs the learner's best lesson with the
    highest active project name, because every lesson meets every project.
    """
    lesson, furthest = progress or learner_progress(t, p)
    return roster_members(t, p).join(lesson, "user_id", "left").join(furthest, "user_id", "left")


def _membership(core: DataFrame, t: CourseTables) -> DataFrame:
    """Add ``in_active_project`` and ``ends_milestone`` by matching task names."""
    catalog = task_catalog(t)
    last = milestone_last_task(t).select("task_id", F.lit(True).alias("_last"))
    # One row per (project, task name) of the catalog: whether that name ends a milestone.
    flags = (
        catalog.join(F.broadcast(last), "task_id", "left")
        .groupBy("project_name", "task")
        .agg(F.max(F.coalesce(F.col("_last"), F.lit(False))).alias("_ends"))
        .withColumn("_in", F.lit(True))
    )
    return (
        core.join(F.broadcast(flags), ["project_name", "task"], "left")
        .withColumn("in_active_project", F.coalesce(F.col("_in"), F.lit(False)))
        .withColumn("ends_milestone", F.coalesce(F.col("_ends"), F.lit(False)))
        .drop("_in", "_ends")
    )


def status_label(p: CourseParams) -> F.Column:
    """The seven-way progress label; the first matching rule wins."""
    return (
        F.when(F.col("start_date_iso") == midnight(p.as_of), "Starts Today")
        .when(F.col("furthest_task_id").isNull(), "No task completed")
        .when(F.col("ends_milestone"), "Milestone Finished")
        .when((F.col("milestone_idx") == 0) & (F.col("n_projects") > 1), "Second Project")
        .when(F.col("milestone_idx") == 0, "First Project, First Milestone")
        .when(~F.col("in_active_project"), "Not Ticked")
        .otherwise("This Milestone")
    )


def fold_groups(roster: DataFrame, members: DataFrame, p: CourseParams, project: str = "project_name") -> DataFrame:
    """Add ``group_name``: the fold's source joins the target while it is below the threshold.

    ``members`` are the same learners before lessons and tasks are joined; counting them there
    spares computing the roster twice.
    """
    fold = p.fold
    small = (
        members.where(F.col(project) == fold.source)
        .groupBy(project)
        .agg(F.count(F.lit(1)).alias("_source_n"))
    )
    # At most one row (the fold's source project), so it is broadcast: a shuffle join on
    # the project name would put a whole project's learners into one task.
    joined = roster.join(F.broadcast(small), project, "left")
    folded = F.when(F.col("_source_n") < F.lit(fold.threshold), F.lit(fold.target)).otherwise(F.col(project))
    return joined.withColumn("group_name", folded).drop("_source_n")


def roster_exclusions(t: CourseTables, p: CourseParams) -> DataFrame:
    """Everyone with an account or enrolment who is not in the roster, and the first reason why.

    The reasons are the roster's own tests, in its order; each looks only at the enrolment rows
    that passed the earlier ones.
    """
    enrolled = F.coalesce(F.col("status") == "enrolled", F.lit(False))
    started = enrolled & F.coalesce(F.col("start_date_iso") < midnight(p.as_of), F.lit(False))
    enrolments = t.enrolments.groupBy("user_id").agg(
        F.max(enrolled).alias("_enrolled"),
        F.max(enrolled & F.col("start_date_iso").isNotNull()).alias("_dated"),
        F.max(started).alias("_started"),
        F.max(started & ~F.col("start_date").eqNullSafe("None")).alias("_named"),
    )
    accounts = t.learner_accounts.select("user_id", "email", "last_name", F.lit(True).alias("_account"))
    active = active_projects(t).select("user_id", F.lit(True).alias("_active")).distinct()
    people = accounts.join(enrolments, "user_id", "full").join(active, "user_id", "left")
    reason = (
        F.when(F.col("_account").isNull(), "no account")
        .when(F.col("_enrolled").isNull(), "no enrolment")
        .when(~F.col("_enrolled"), "not enrolled")
        .when(~F.col("_dated"), "no start date")
        .when(~F.col("_started"), "not started")
        .when(~F.col("_named") | F.col("last_name").eqNullSafe("Student"), "placeholder")
        .when(F.col("_active").isNull(), "no active project")
    )
    return people.select("user_id", "email", reason.alias("reason")).where("reason is not null")


ROSTER_COLUMNS = [
    "user_id", "first_name", "last_name", "preferred_name", "email", "slack_id", "start_date", "start_date_iso",
    "project_name", "project_idx", "milestone", "task", "milestone_idx", "task_idx", "lesson", "lesson_idx",
    "status", "group_name",
]


def roster_with_flags(
    t: CourseTables, p: CourseParams, progress: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """The roster plus the membership flags and project count behind its label."""
    core = _membership(_roster_core(t, p, progress), t)
    labelled = core.withColumn("status", status_label(p))
    return fold_groups(labelled, roster_members(t, p), p)


def learner_roster(
    t: CourseTables, p: CourseParams, progress: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """One row per active learner with lesson, furthest task, active project, label and group.

    Rosters of several days can share one ``stored_progress`` of the same tables.
    """
    return roster_with_flags(t, p, progress).select(*ROSTER_COLUMNS)


def task_membership(roster_flags: DataFrame) -> DataFrame:
    """Whether each learner's furthest task is in the active project and ends a milestone."""
    return roster_flags.select("user_id", "in_active_project", "ends_milestone")


def previous_milestone_tasks(roster: DataFrame, t: CourseTables) -> DataFrame:
    """Distinct completed tasks one milestone index below each learner's furthest milestone."""
    target = roster.where(F.col("milestone_idx").isNotNull()).select(
        "user_id", (F.col("milestone_idx") - 1).alias("milestone_idx")
    )
    done = completed_tasks(t).select("user_id", "task_id", "project_name", "milestone", "task", "milestone_idx")
    hits = done.join(target, ["user_id", "milestone_idx"], "left_semi")
    return hits.dropDuplicates(["user_id", "task_id"]).select(
        "user_id", "task_id", "project_name", "milestone", "task", "milestone_idx"
    )


def roster_sort() -> list:
    """Roster order: most advanced first, no progress last, then user_id."""
    return [
    F.col("project_idx").desc_nulls_last(),
    F.col("milestone_idx").desc_nulls_last(),
    F.col("task_idx").desc_nulls_last(),
    F.col("lesson_idx").desc_nulls_last(),
    F.col("user_id").asc(),
]

def progress_sort() -> list:
    """Report order: project descending, then progress with no progress first."""
    return [
    F.col("project_name").desc_nulls_last(),
    F.col("project_idx").desc_nulls_first(),
    F.col("milestone_idx").desc_nulls_first(),
    F.col("task_idx").desc_nulls_first(),
    F.col("user_id").asc(),
]


def roster_order(roster: DataFrame) -> DataFrame:
    """1-based roster position: most advanced first, no progress last."""
    return ordered_position(roster.select("user_id", "project_idx", "milestone_idx", "task_idx", "lesson_idx"), roster_sort()).select(
        "user_id", "position"
    )


def progress_order(roster: DataFrame) -> DataFrame:
    """1-based report position: project descending, then progress with no progress first."""
    cols = roster.select("user_id", "project_name", "project_idx", "milestone_idx", "task_idx")
    return ordered_position(cols, progress_sort()).select("user_id", "position")
