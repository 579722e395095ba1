"""Reference SQL (DuckDB dialect) for the agenda jobs, used to test them.

Defaults: as_of 2026-01-13, demo room 3, the two recurring daily items and the
default wording of ``cohortflow.config.Wording``.
"""

from __future__ import annotations

AGENDA_INTROS = [
    "On the board for this session:",
    "Coming up, in order:",
    "Today's agenda:",
    "What to expect today:",
    "Our plan for this evening:",
    "Take a look at today's schedule:",
]
_INTRO_LIST = "[" + ", ".join("'" + s.replace("'", "''") + "'" for s in AGENDA_INTROS) + "]"


def intro_index(day: str) -> str:
    return f"CAST(CAST(('0x' || substr(md5(strftime({day}, '%Y-%m-%d')), 1, 8)) AS UBIGINT) % 6 AS BIGINT)"


def intro(day: str) -> str:
    return f"{_INTRO_LIST}[{intro_index(day)} + 1]"


AGENDA_CTES = """
tagged AS (
  SELECT CASE sheet WHEN 'Demos' THEN 'Demo' WHEN 'Presentations' THEN 'Presentation' ELSE 'Q&A' END AS type,
         date, starts, ends, name, host, description,
         CASE WHEN sheet = 'Demos' THEN difficulty END AS difficulty,
         CASE WHEN sheet = 'Q&A' THEN project END AS project
  FROM calendar_entries WHERE sheet IN ('Demos', 'Presentations', 'Q&A')),
parsed AS (
  SELECT *, CASE
      WHEN regexp_full_match(trim(date), '\\d{1,2}/\\d{1,2}/\\d{4}') THEN CAST(try_strptime(trim(date), '%m/%d/%Y') AS DATE)
      WHEN regexp_full_match(trim(date), '\\d{4}-\\d{2}-\\d{2}') THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE)
    END AS event_date
  FROM tagged),
described AS (
  SELECT *,
    CASE WHEN type = 'Demo' THEN [host, name, host, description, '3', difficulty]
         WHEN type = 'Presentation' THEN [name, host, host, description]
         WHEN project = 'Any' THEN [host, host, description, '3']
         ELSE [name, host, project, host, description, '3'] END AS slots
  FROM parsed),
texted AS (
  SELECT *,
    CASE WHEN type = 'Demo' THEN format('{0} hosts a demo, {1}: {2} walks through {3} in room {4} (level: {5})',
           coalesce(slots[1], '---'), coalesce(slots[2], '---'), coalesce(slots[3], '---'), coalesce(slots[4], '---'),
           coalesce(slots[5], '---'), coalesce(slots[6], '---'))
         WHEN type = 'Presentation' THEN format('Presentation {0} by {1}: {2} presents {3}',
           coalesce(slots[1], '---'), coalesce(slots[2], '---'), coalesce(slots[3], '---'), coalesce(slots[4], '---'))
         WHEN project = 'Any' THEN format('Q&A with {0}: ask {1} anything about {2}, in room {3}',
           coalesce(slots[1], '---'), coalesce(slots[2], '---'), coalesce(slots[3], '---'), coalesce(slots[4], '---'))
         ELSE format('Q&A {0} with {1} for {2}: {3} answers questions on {4} in room {5}',
           coalesce(slots[1], '---'), coalesce(slots[2], '---'), coalesce(slots[3], '---'), coalesce(slots[4], '---'),
           coalesce(slots[5], '---'), coalesce(slots[6], '---')) END AS text
  FROM described),
items AS (
  SELECT 'recurring' AS kind, CAST(NULL AS VARCHAR) AS type, starts, ends, name, name AS text, listed,
         CAST(NULL AS VARCHAR) AS description, CAST(NULL AS VARCHAR) AS host
  FROM (VALUES (0, 'Focused independent work on your next project task, or reading the related content', '1830', '1930'),
               (1, 'Work with your peers on your next project task', '1930', '2130')) AS r(listed, name, starts, ends)
  UNION ALL
  SELECT 'event', type, starts, ends, name, text, NULL, description, host FROM texted
  WHERE event_date = DATE '2026-01-13'),
ordered_items AS (
  SELECT *, CAST(row_number() OVER (ORDER BY starts NULLS FIRST, ends NULLS FIRST,
      CASE WHEN kind = 'recurring' THEN 0 ELSE 1 END, listed NULLS LAST, name NULLS FIRST,
      description NULLS FIRST, host NULLS FIRST, text NULLS FIRST) AS BIGINT) AS item_pos
  FROM items),
agenda AS (
  SELECT DATE '2026-01-13' AS as_of, CAST(count(*) AS BIGINT) AS n_items,
    list('- ' || coalesce(starts, '') || '-' || coalesce(ends, '') || ': ' || coalesce(text, '') ORDER BY item_pos)
      AS lines
  FROM ordered_items),
agenda_text AS (
  SELECT as_of, n_items, lines,
    <intro> || chr(10) || array_to_string(list_transform(lines, lambda x: x || chr(10)), '')
      || chr(10) AS text
  FROM agenda)
""".replace("<intro>", intro("as_of"))


def _with(select: str) -> str:
    return "WITH " + AGENDA_CTES.strip() + "\n" + select.strip()


TAGGED_UNION_SQL = _with("SELECT * FROM tagged")
PARSE_DATES_SQL = _with(
    """SELECT DISTINCT date AS date_text, CASE
      WHEN regexp_full_match(trim(date), '\\d{1,2}/\\d{1,2}/\\d{4}') THEN CAST(try_strptime(trim(date), '%m/%d/%Y') AS DATE)
      WHEN regexp_full_match(trim(date), '\\d{4}-\\d{2}-\\d{2}') THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE)
    END AS date FROM calendar_entries WHERE date IS NOT NULL"""
)
EVENTS_ON_DATE_SQL = _with(
    """SELECT type, event_date, starts, ends, name, host, description, difficulty, project FROM parsed
    WHERE event_date = DATE '2026-01-13'"""
)
EVENT_DESCRIPTION_SQL = _with("SELECT type, date, starts, ends, name, slots, text FROM texted")
AGENDA_ITEMS_SQL = _with("SELECT kind, type, starts, ends, name, text FROM items")
AGENDA_ORDER_SQL = _with("SELECT item_pos, kind, starts, ends, name FROM ordered_items")
AGENDA_INTRO_SQL = f"""SELECT date AS day, {intro_index("date")} AS intro_idx, {intro("date")} AS intro
  FROM (SELECT DISTINCT date FROM ({PARSE_DATES_SQL})) WHERE date IS NOT NULL"""
AGENDA_TEXT_SQL = _with("SELECT * FROM agenda_text")
INSTRUCTOR_DIGEST_SQL = _with(
    """SELECT as_of, n_items, 'Agenda for the instructors:' || chr(10) || text || 'Thank you for hosting tonight.' AS text
    FROM agenda_text"""
)
