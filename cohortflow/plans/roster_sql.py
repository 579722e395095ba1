"""Reference SQL (DuckDB dialect) for the roster and room jobs, used to test them.

Each statement reads the course tables as views of the same names and states the
result with the default parameters: as_of 2026-01-13, rooms of 4 from room 4, the
five-project curriculum order and the fold of a small first project.
"""

from __future__ import annotations

# Common definitions of the roster chain, written as plainly as possible: row_number
# windows instead of the pre-aggregated forms the Spark jobs use.
BASE_CTES = """
enrolled AS (SELECT * FROM enrolments WHERE status = 'enrolled'),
active_learners AS (
  SELECT a.user_id, a.first_name, a.last_name, a.preferred_name, a.email, a.slack_id,
         e.start_date_iso, e.start_date, e.active_pathway
  FROM learner_accounts a JOIN enrolled e ON e.user_id = a.user_id),
started AS (SELECT * FROM active_learners WHERE start_date_iso < TIMESTAMP '2026-01-13 00:00:00'),
placeholder AS (
  SELECT * FROM started
  WHERE last_name IS DISTINCT FROM 'Student' AND start_date IS DISTINCT FROM 'None'),
latest_quiz AS (
  SELECT user_id, quiz_id, attempt_idx, submitted_at, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC NULLS FIRST,
           attempt_idx DESC, quiz_id DESC, landed_at DESC) AS rn
    FROM quiz_attempts) WHERE rn = 1),
lessons AS (SELECT id AS lesson_id, quiz_id, name AS lesson, idx AS lesson_idx FROM course_lessons),
latest_lesson AS (
  SELECT q.user_id, q.quiz_id, l.lesson_id, l.lesson, l.lesson_idx
  FROM latest_quiz q JOIN lessons l ON l.quiz_id = q.quiz_id),
completed AS (
  SELECT a.user_id, a.task_id, a.project_name, a.milestone, a.task, a.milestone_idx, a.task_idx,
         c.timestamp_completed, c.verified
  FROM task_assignments a JOIN task_completions c ON a.user_id = c.user_id AND a.task_id = c.task_id),
pnames AS (
  SELECT DISTINCT project_name FROM (
    SELECT name AS project_name FROM course_projects UNION ALL SELECT project_name FROM task_assignments)
  WHERE project_name IS NOT NULL),
pfixed AS (
  SELECT * FROM (VALUES ('Word Guess Console Game', 0), ('Hand Gesture Vision Game', 1),
    ('Web Data Harvester', 2), ('League Result Forecaster', 3), ('Streaming Photo Ingest', 4))
  AS t(project_name, r)),
project_rank AS (
  SELECT n.project_name,
         CAST(CASE WHEN f.r IS NOT NULL THEN f.r
              ELSE 4 + row_number() OVER (PARTITION BY f.r IS NULL ORDER BY n.project_name) END AS BIGINT)
           AS project_idx,
         f.r IS NOT NULL AS ranked
  FROM pnames n LEFT JOIN pfixed f ON f.project_name = n.project_name),
furthest AS (
  SELECT user_id, task_id, project_name, project_idx, milestone, task, milestone_idx, task_idx FROM (
    SELECT c.*, r.project_idx, row_number() OVER (PARTITION BY c.user_id ORDER BY r.project_idx DESC NULLS LAST,
           c.milestone_idx DESC, c.task_idx DESC, c.task_id DESC) AS rn
    FROM completed c LEFT JOIN project_rank r ON r.project_name = c.project_name) WHERE rn = 1),
active_projects AS (
  SELECT e.user_id, e.project_id, p.name AS project_name
  FROM project_enrolments e JOIN course_projects p ON p.id = e.project_id WHERE e.active),
enrich AS (
  SELECT p.user_id, l.lesson_id, l.lesson_idx, l.lesson, f.task_id AS furthest_task_id, a.project_name
  FROM placeholder p
  LEFT JOIN latest_lesson l ON l.user_id = p.user_id
  LEFT JOIN furthest f ON f.user_id = p.user_id
  JOIN active_projects a ON a.user_id = p.user_id),
dedupe AS (
  SELECT user_id, lesson_id, lesson_idx, lesson, furthest_task_id, project_name FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY lesson_idx ASC NULLS FIRST,
           lesson_id DESC NULLS LAST, project_name DESC NULLS LAST) AS rn FROM enrich) WHERE rn = 1),
person AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY start_date_iso DESC NULLS LAST,
           start_date DESC NULLS LAST) AS rn FROM placeholder) WHERE rn = 1),
catalog AS (
  SELECT t.id AS task_id, t.name AS task, t.idx AS task_idx, t.milestone_id, m.name AS milestone,
         m.idx AS milestone_idx, m.duration, m.project_id, p.name AS project_name
  FROM course_tasks t JOIN course_milestones m ON m.id = t.milestone_id JOIN course_projects p ON p.id = m.project_id),
ms_last AS (
  SELECT milestone_id, project_name, milestone, task_id, task FROM (
    SELECT *, row_number() OVER (PARTITION BY milestone_id ORDER BY task_idx DESC, task_id DESC) AS rn
    FROM catalog) WHERE rn = 1),
touched AS (SELECT user_id, count(DISTINCT project_name) AS n_projects FROM completed GROUP BY user_id),
flagged AS (
  SELECT d.user_id, p.first_name, p.last_name, p.preferred_name, p.email, p.slack_id, p.start_date,
         p.start_date_iso, d.project_name, f.project_idx, f.milestone, f.task, f.milestone_idx, f.task_idx,
         d.lesson, d.lesson_idx, d.furthest_task_id, t.n_projects,
         EXISTS (SELECT 1 FROM catalog c WHERE c.project_name = d.project_name AND c.task = f.task)
           AS in_active_project,
         EXISTS (SELECT 1 FROM ms_last c WHERE c.project_name = d.project_name AND c.task = f.task)
           AS ends_milestone
  FROM dedupe d JOIN person p ON p.user_id = d.user_id
  LEFT JOIN furthest f ON f.user_id = d.user_id
  LEFT JOIN touched t ON t.user_id = d.user_id),
labelled AS (
  SELECT *, CASE
      WHEN start_date_iso = TIMESTAMP '2026-01-13 00:00:00' THEN 'Starts Today'
      WHEN furthest_task_id IS NULL THEN 'No task completed'
      WHEN ends_milestone THEN 'Milestone Finished'
      WHEN milestone_idx = 0 AND n_projects > 1 THEN 'Second Project'
      WHEN milestone_idx = 0 THEN 'First Project, First Milestone'
      WHEN NOT in_active_project THEN 'Not Ticked'
      ELSE 'This Milestone' END AS status
  FROM flagged),
roster AS (
  SELECT labelled.*, CASE
      WHEN project_name = 'Word Guess Console Game'
       AND (SELECT count(*) FROM labelled WHERE project_name = 'Word Guess Console Game') < 4
      THEN 'Hand Gesture Vision Game' ELSE project_name END AS group_name
  FROM labelled),
{rooms}"""

ROOM_CTES_TEMPLATE = """{p}ordered AS (
  SELECT r.*,
    row_number() OVER (PARTITION BY group_name ORDER BY project_idx DESC NULLS LAST, milestone_idx DESC NULLS LAST,
      task_idx DESC NULLS LAST, lesson_idx DESC NULLS LAST, user_id) - 1 AS position,
    count(*) OVER (PARTITION BY group_name) AS group_n
  FROM {src} r),
{p}chunked AS (
  SELECT *, least(position // 4, greatest(1, group_n // 4 + CASE WHEN group_n % 4 > 2 THEN 1 ELSE 0 END) - 1)
    AS local_room FROM {p}ordered),
{p}group_rooms AS (SELECT group_name, max(local_room) + 1 AS rooms FROM {p}chunked GROUP BY group_name),
{p}group_base AS (
  SELECT group_name, 4 + coalesce(sum(rooms) OVER (ORDER BY group_name NULLS LAST
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS base FROM {p}group_rooms),
{p}seated AS (
  SELECT c.user_id, c.group_name, CAST(b.base + c.local_room AS BIGINT) AS room,
         CAST(c.position - c.local_room * 4 + 1 AS BIGINT) AS seat, CAST(c.position AS BIGINT) AS position,
         CAST(c.local_room AS BIGINT) AS local_room
  FROM {p}chunked c JOIN {p}group_base b ON b.group_name IS NOT DISTINCT FROM c.group_name)
"""


def room_ctes(src: str, prefix: str = "") -> str:
    """Room seating CTEs over relation ``src`` (which has group_name), names prefixed."""
    return ROOM_CTES_TEMPLATE.replace("{src}", src).replace("{p}", prefix)


ROSTER_CTES = BASE_CTES.replace("{rooms}", room_ctes("roster"))


def _with(select: str) -> str:
    return "WITH " + ROSTER_CTES.strip() + "\n" + select.strip()


ROSTER_COLUMNS_SQL = """user_id, first_name, last_name, preferred_name, email, slack_id, start_date, start_date_iso,
  project_name, project_idx, milestone, task, milestone_idx, task_idx, lesson, lesson_idx, status, group_name"""

ENROLLED_FILTER_SQL = "SELECT * FROM enrolments WHERE status = 'enrolled'"
NORMALIZE_KEYS_SQL = "SELECT CAST(user_id AS VARCHAR) AS user_id, status, start_date_iso, start_date, CAST(active_pathway AS VARCHAR) AS active_pathway FROM enrolments"
ACTIVE_LEARNERS_SQL = _with("SELECT * FROM active_learners")
STARTED_FILTER_SQL = _with("SELECT * FROM started")
PLACEHOLDER_FILTER_SQL = _with("SELECT * FROM placeholder")
LATEST_QUIZ_SQL = _with("SELECT * FROM latest_quiz")
PRUNE_AND_RENAME_SQL = "SELECT id AS lesson_id, quiz_id, name AS lesson, idx AS lesson_idx FROM course_lessons"
LATEST_LESSON_SQL = _with("SELECT * FROM latest_lesson")
COMPLETED_TASKS_SQL = _with("SELECT * FROM completed")
PROJECT_RANK_SQL = _with("SELECT * FROM project_rank")
FURTHEST_TASK_SQL = _with("SELECT * FROM furthest")
PROJECTS_TOUCHED_SQL = _with("SELECT user_id, CAST(n_projects AS BIGINT) AS n_projects FROM touched")
ACTIVE_PROJECTS_SQL = _with("SELECT * FROM active_projects")
TASK_CATALOG_SQL = _with(
    "SELECT *, CAST(row_number() OVER (ORDER BY project_name, milestone_idx, task_idx, task_id) AS BIGINT) AS position FROM catalog"
)
MILESTONE_LAST_TASK_SQL = _with("SELECT * FROM ms_last")
MILESTONE_FIRST_TASK_SQL = _with(
    """SELECT milestone_id, project_name, milestone, task_id, task FROM (
    SELECT *, row_number() OVER (PARTITION BY milestone_id ORDER BY task_idx, task_id) AS rn FROM catalog) WHERE rn = 1"""
)
PROJECT_FINAL_TASK_SQL = _with(
    """SELECT project_id, project_name, milestone, task_id, task FROM (
    SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY milestone_idx DESC, task_idx DESC, task_id DESC) AS rn
    FROM catalog) WHERE rn = 1"""
)
ENRICH_LEARNERS_SQL = _with("SELECT * FROM enrich")
DEDUPE_KEEP_LAST_SQL = _with("SELECT * FROM dedupe")
LEARNER_ROSTER_SQL = _with(f"SELECT {ROSTER_COLUMNS_SQL} FROM roster")
TASK_MEMBERSHIP_SQL = _with("SELECT user_id, in_active_project, ends_milestone FROM roster")
PROGRESS_STATUS_SQL = _with("SELECT user_id, status FROM roster")
FOLD_SMALL_GROUP_SQL = _with("SELECT user_id, project_name, group_name FROM roster")
GROUP_FILTER_SQL = _with(
    "SELECT user_id, group_name, project_name, status FROM roster WHERE group_name = 'Web Data Harvester'"
)
GROUP_NAMES_SQL = _with("SELECT group_name, CAST(count(*) AS BIGINT) AS learners FROM roster GROUP BY group_name")
PREVIOUS_MILESTONE_TASKS_SQL = _with(
    """SELECT DISTINCT c.user_id, c.task_id, c.project_name, c.milestone, c.task, c.milestone_idx
    FROM completed c JOIN roster r ON r.user_id = c.user_id AND c.milestone_idx = r.milestone_idx - 1"""
)
ROSTER_ORDER_SQL = _with(
    """SELECT user_id, CAST(row_number() OVER (ORDER BY project_idx DESC NULLS LAST, milestone_idx DESC NULLS LAST,
    task_idx DESC NULLS LAST, lesson_idx DESC NULLS LAST, user_id) AS BIGINT) AS position FROM roster"""
)
PROGRESS_ORDER_SQL = _with(
    """SELECT user_id, CAST(row_number() OVER (ORDER BY project_name DESC, project_idx DESC NULLS FIRST,
    milestone_idx DESC NULLS FIRST, task_idx DESC NULLS FIRST, user_id) AS BIGINT) AS position FROM roster"""
)
FILL_PLACEHOLDERS_SQL = _with(
    """SELECT user_id, coalesce(lesson, '---') AS lesson, coalesce(milestone, '---') AS milestone,
    coalesce(task, '---') AS task, coalesce(CAST(lesson_idx AS VARCHAR), '---') AS lesson_idx,
    coalesce(CAST(milestone_idx AS VARCHAR), '---') AS milestone_idx, coalesce(CAST(task_idx AS VARCHAR), '---') AS task_idx
    FROM roster"""
)
PROGRESS_REPORT_SQL = _with(
    """SELECT CAST(row_number() OVER (ORDER BY project_name DESC, project_idx DESC NULLS FIRST,
    milestone_idx DESC NULLS FIRST, task_idx DESC NULLS FIRST, user_id) AS BIGINT) AS row_no, user_id,
    coalesce(first_name, '---') AS first_name, coalesce(last_name, '---') AS last_name,
    coalesce(project_name, '---') AS project, coalesce(milestone, '---') AS milestone, coalesce(task, '---') AS task
    FROM roster"""
)
CHUNK_WITH_TAIL_MERGE_SQL = _with("SELECT user_id, group_name, position, local_room, seat FROM seated")
ROOM_NUMBERS_SQL = _with(
    "SELECT group_name, local_room, room, CAST(count(*) AS BIGINT) AS size FROM seated GROUP BY group_name, local_room, room"
)
ROOMS_BY_PROJECT_SQL = _with("SELECT user_id, group_name, room, seat, position FROM seated")
EXTRA_ROOM_SQL = _with(
    """SELECT CAST(count(*) AS BIGINT) AS learners, CAST(count(*) // 4 + 1 AS BIGINT) AS extra_room,
    CAST(coalesce((SELECT max(room) FROM seated) + 1, 4) AS BIGINT) AS first_free_room FROM roster"""
)
ROOM_MIX_SQL = _with(
    """SELECT room, CAST(count(DISTINCT r.project_name) AS BIGINT) AS n_projects,
    CAST(CASE WHEN count(DISTINCT r.project_name) > 1
      THEN count(*) FILTER (WHERE r.project_name = (SELECT max(r2.project_name) FROM seated s2 JOIN roster r2
        ON r2.user_id = s2.user_id WHERE s2.room = s.room)) ELSE 0 END AS BIGINT) AS last_project_size
    FROM seated s JOIN roster r ON r.user_id = s.user_id GROUP BY room"""
)
PROGRESS_REPORT_RUN_SQL = "SELECT row_no, first_name, last_name, project, milestone, task FROM (" + PROGRESS_REPORT_SQL + ")"

SUPPRESSED_ROUTES_SQL = _with(
    """SELECT user_id, slack_id, route, CASE WHEN route = 'send' THEN slack_id END AS channel FROM (
        SELECT user_id, slack_id, CASE
            WHEN slack_id IN (SELECT slack_id FROM message_suppressions WHERE slack_id IS NOT NULL) THEN 'suppressed'
            WHEN slack_id LIKE 'U%' THEN 'send' ELSE 'manual' END AS route
        FROM roster)"""
)

ROSTER_EXCLUSIONS_SQL = _with(
    """SELECT p.user_id, a.email, CASE
        WHEN a.user_id IS NULL THEN 'no account'
        WHEN NOT EXISTS (SELECT 1 FROM enrolments e WHERE e.user_id = p.user_id) THEN 'no enrolment'
        WHEN NOT EXISTS (SELECT 1 FROM enrolments e WHERE e.user_id = p.user_id AND status = 'enrolled') THEN 'not enrolled'
        WHEN NOT EXISTS (SELECT 1 FROM enrolments e WHERE e.user_id = p.user_id AND status = 'enrolled'
            AND start_date_iso IS NOT NULL) THEN 'no start date'
        WHEN NOT EXISTS (SELECT 1 FROM enrolments e WHERE e.user_id = p.user_id AND status = 'enrolled'
            AND start_date_iso < TIMESTAMP '2026-01-13') THEN 'not started'
        WHEN NOT EXISTS (SELECT 1 FROM placeholder x WHERE x.user_id = p.user_id) THEN 'placeholder'
        ELSE 'no active project' END AS reason
    FROM (SELECT user_id FROM learner_accounts UNION SELECT user_id FROM enrolments) p
    LEFT JOIN learner_accounts a USING (user_id)
    WHERE p.user_id NOT IN (SELECT user_id FROM roster)"""
)
