"""Reference SQL (DuckDB dialect) for room views, names, routes, greetings and the checklist.

Defaults as in ``roster_sql`` and ``agenda_sql``; no learner is suppressed.
"""

from __future__ import annotations

from cohortflow.plans.agenda_sql import AGENDA_CTES
from cohortflow.plans.roster_sql import BASE_CTES, room_ctes


def _cap(c: str) -> str:
    return f"(upper(substr({c}, 1, 1)) || lower(substr({c}, 2)))"


EXTRA_CTES = f"""
cohort_roster AS (
  SELECT * REPLACE (CASE start_date WHEN 'June 25' THEN 'Zeta' WHEN 'July 25' THEN 'Eta'
    WHEN 'August 25' THEN 'Theta' ELSE start_date END AS group_name) FROM roster),
{room_ctes("cohort_roster", "c_")},
named AS (
  SELECT s.user_id, s.room, s.seat, s.group_name, s.local_room, r.project_name, r.preferred_name,
         {_cap("coalesce(r.preferred_name, r.first_name)")} AS display_name
  FROM seated s JOIN roster r ON r.user_id = s.user_id),
mates AS (
  SELECT n.user_id, n.room,
    coalesce((SELECT list(o.user_id ORDER BY o.seat) FROM named o WHERE o.room = n.room AND o.user_id <> n.user_id),
             CAST([] AS VARCHAR[])) AS roommate_ids,
    coalesce((SELECT list(o.display_name ORDER BY o.seat) FROM named o WHERE o.room = n.room AND o.user_id <> n.user_id),
             CAST([] AS VARCHAR[])) AS roommate_names
  FROM named n),
room_mixed AS (SELECT room, count(DISTINCT project_name) > 1 AS mixed FROM named GROUP BY room),
member_order AS (
  SELECT n.*, m.mixed, CAST(row_number() OVER (PARTITION BY n.room ORDER BY
      CASE WHEN m.mixed THEN n.project_name END DESC NULLS LAST,
      CASE WHEN NOT m.mixed THEN {_cap("n.preferred_name")} END ASC NULLS FIRST, n.seat) AS BIGINT) AS member_pos
  FROM named n JOIN room_mixed m ON m.room = n.room),
sheet AS (
  SELECT CAST(row_number() OVER (ORDER BY o.room, o.member_pos) + 1 AS BIGINT) AS row_no, o.user_id, o.group_name,
         r.project_name AS project, o.room,
         coalesce(r.lesson, '---') AS lesson, coalesce(r.milestone, '---') AS milestone, coalesce(r.task, '---') AS task,
         coalesce({_cap("r.preferred_name")}, '---') AS name, coalesce({_cap("r.last_name")}, '---') AS last_name,
         coalesce(r.email, '---') AS email, false AS present, false AS seen_instructor, false AS updated_tasks,
         CAST(NULL AS VARCHAR) AS comment
  FROM member_order o JOIN roster r ON r.user_id = o.user_id),
runs AS (
  SELECT group_name, project, row_no,
         row_no - row_number() OVER (PARTITION BY group_name, project ORDER BY row_no) AS island
  FROM sheet),
greetings AS (
  SELECT r.user_id,
    CAST(CAST(('0x' || substr(md5(r.user_id || '|2026-01-13'), 1, 8)) AS UBIGINT) % 8 AS BIGINT) AS greeting_idx,
    {_cap("coalesce(r.preferred_name, r.first_name)")} AS display_name
  FROM roster r),
extra AS (
  SELECT CAST(count(*) AS BIGINT) AS learners, CAST(count(*) // 4 + 1 AS BIGINT) AS extra_room FROM roster),
names AS (
  SELECT user_id, CASE
      WHEN len(roommate_names) = 0 THEN NULL
      WHEN len(roommate_names) = 1 THEN roommate_names[1]
      WHEN len(roommate_names) = 2 THEN roommate_names[1] || ' and ' || roommate_names[2]
      ELSE array_to_string(roommate_names[1:len(roommate_names) - 1], ', ') || ', and ' || roommate_names[-1]
    END AS names_text
  FROM mates),
routes AS (
  SELECT user_id, slack_id, CASE WHEN starts_with(slack_id, 'U') THEN 'send' ELSE 'manual' END AS route,
         CASE WHEN starts_with(slack_id, 'U') THEN slack_id END AS channel
  FROM roster)
"""

GREETINGS = [
    "Hi {name}!",
    "Hello {name}!",
    "Good evening {name}!",
    "Hey {name}, welcome back!",
    "Great to see you, {name}!",
    "Welcome, {name}!",
    "Hi there {name}!",
    "Hello again {name}!",
]


def _with(select: str) -> str:
    ctes = BASE_CTES.replace("{rooms}", room_ctes("roster")).strip() + "," + EXTRA_CTES
    return "WITH " + ctes.strip() + ",\n" + AGENDA_CTES.strip() + "\n" + select.strip()


_GREETING_LIST = "[" + ", ".join("'" + g.replace("'", "''") + "'" for g in GREETINGS) + "]"

CAPITALIZE_NAMES_SQL = f"""SELECT user_id, {_cap("first_name")} AS first_name, {_cap("last_name")} AS last_name,
  {_cap("preferred_name")} AS preferred_name FROM learner_accounts"""
DISPLAY_NAME_SQL = f"SELECT user_id, {_cap('coalesce(preferred_name, first_name)')} AS display_name FROM learner_accounts"
COHORT_LABEL_SQL = """SELECT DISTINCT start_date, CASE start_date WHEN 'June 25' THEN 'Zeta' WHEN 'July 25' THEN 'Eta'
  WHEN 'August 25' THEN 'Theta' ELSE start_date END AS cohort FROM enrolments WHERE start_date IS NOT NULL"""
ROOMS_BY_COHORT_SQL = _with(
    """SELECT s.user_id, s.group_name, r.project_name, s.room, s.seat, s.position
    FROM c_seated s JOIN roster r ON r.user_id = s.user_id"""
)
MEMBER_CARDS_SQL = _with(
    f"""SELECT s.user_id, s.room, s.seat, {_cap("r.first_name")} AS name, {_cap("r.last_name")} AS last_name,
    {_cap("r.preferred_name")} AS preferred_name, r.email, r.slack_id, r.lesson, r.milestone, r.task, r.project_name,
    s.group_name FROM seated s JOIN roster r ON r.user_id = s.user_id"""
)
ROOM_MEMBER_ORDER_SQL = _with("SELECT user_id, room, mixed, member_pos FROM member_order")
ROOMMATES_SQL = _with("SELECT user_id, room, roommate_ids, roommate_names FROM mates")
NAME_LIST_SQL = _with("SELECT user_id, names_text FROM names")
DELIVERY_ROUTING_SQL = _with("SELECT user_id, slack_id, route, channel FROM routes")
GREETING_CHOICE_SQL = _with(
    f"""SELECT user_id, greeting_idx, replace({_GREETING_LIST}[greeting_idx + 1], '{{name}}', display_name) AS greeting
    FROM greetings"""
)
WEEKDAY_NOTICE_SQL = _with(
    """SELECT DATE '2026-01-13' AS as_of, CAST(isodow(DATE '2026-01-13') - 1 AS BIGINT) AS weekday,
    'office_hours' AS kind, CAST(NULL AS BIGINT) AS room,
    'Reminder: office hours with the instructors run today after the group work.' AS notice FROM extra"""
)
ATTENDANCE_CHECKLIST_SQL = _with("SELECT * FROM sheet")
CHECKLIST_SPANS_SQL = _with(
    """SELECT 'room' AS kind, group_name, room, CAST(NULL AS VARCHAR) AS project, min(row_no) AS first_row,
      max(row_no) AS last_row FROM sheet GROUP BY group_name, room
    UNION ALL
    SELECT 'project', group_name, CAST(NULL AS BIGINT), project, min(row_no), max(row_no)
    FROM runs GROUP BY group_name, project, island"""
)
PERSONAL_MESSAGES_SQL = _with(
    f"""SELECT DATE '2026-01-13' AS as_of, s.user_id, s.room, g.greeting_idx, t.route, t.channel,
      concat_ws(chr(10),
        concat_ws(' ', replace({_GREETING_LIST}[g.greeting_idx + 1], '{{name}}', g.display_name),
          'Tonight you are in breakout room ' || s.room || '.',
          CASE WHEN n.names_text IS NOT NULL THEN 'You will be working with ' || n.names_text || '.' END),
        (SELECT text FROM agenda_text),
        'Reminder: office hours with the instructors run today after the group work.',
        'Have a productive session!') AS text
    FROM seated s JOIN greetings g ON g.user_id = s.user_id JOIN routes t ON t.user_id = s.user_id
    JOIN names n ON n.user_id = s.user_id"""
)

# The scheduled runs, read back from what they wrote.
MESSAGE_OUTBOX_SQL = "SELECT as_of, user_id, channel, route, text FROM (" + PERSONAL_MESSAGES_SQL + ")"
DAILY_AGENDA_RUN_SQL = "SELECT as_of, user_id, room, route, channel, text FROM (" + PERSONAL_MESSAGES_SQL + ")"
DAILY_ARCHIVE_SQL = (
    "SELECT '12-1-2026' AS archive_day, row_no, user_id, project, room, name, present, seen_instructor, "
    "updated_tasks, comment FROM (" + ATTENDANCE_CHECKLIST_SQL + ")"
)
