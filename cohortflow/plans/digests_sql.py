"""Reference SQL (DuckDB dialect) for the digests: as_of 2026-01-13 (week 2026-01-12 to 2026-01-18)."""

from __future__ import annotations

from cohortflow.plans import agenda_sql, messages_sql

GROUP_GREETINGS = [
    "Good evening, {group}!",
    "Hello {group} group!",
    "Welcome back, {group}!",
    "Hi everyone in {group}!",
    "Hello again, {group}!",
    "Great to see you all, {group}!",
]
_GREETING_LIST = "[" + ", ".join("'" + g.replace("'", "''") + "'" for g in GROUP_GREETINGS) + "]"



def _group_digest(member: str) -> str:
    """The digest per group and page of ten rooms, with each room's members written as ``member``."""
    return messages_sql._with(
        f"""SELECT group_name, page, first_room, last_room, n_rooms,
      replace({_GREETING_LIST}[CAST(CAST(('0x' || substr(md5(coalesce(group_name, '') || '|2026-01-13'), 1, 8)) AS UBIGINT)
        % 6 AS BIGINT) + 1], '{{group}}', coalesce(group_name, '---'))
      || chr(10) || (SELECT text FROM agenda_text) || lines AS text
    FROM (
      SELECT group_name, CAST(local_room // 10 AS BIGINT) AS page, string_agg(line, chr(10) ORDER BY room) AS lines,
             CAST(min(room) AS BIGINT) AS first_room, CAST(max(room) AS BIGINT) AS last_room,
             CAST(count(*) AS BIGINT) AS n_rooms
      FROM (
        SELECT n.group_name, n.room, n.local_room,
               'Room ' || n.room || ': ' || string_agg({member}, ', ' ORDER BY n.seat) AS line
        FROM named n JOIN roster r ON r.user_id = n.user_id
        GROUP BY n.group_name, n.room, n.local_room)
      GROUP BY group_name, CAST(local_room // 10 AS BIGINT))"""
    )


GROUP_DIGEST_SQL = _group_digest("n.display_name || ' (' || coalesce(r.lesson, '---') || ')'")
LEARNER_GROUP_DIGEST_SQL = _group_digest("n.display_name")

# The one-day agenda generalised to the days from <first> to <last>.
_DAYS_CTES = (
    agenda_sql.AGENDA_CTES.split("items AS (")[0]
    + """items AS (
  SELECT 'recurring' AS kind, CAST(NULL AS VARCHAR) AS type, starts, ends, name, name AS text, listed,
         CAST(NULL AS VARCHAR) AS description, CAST(NULL AS VARCHAR) AS host, CAST(d.day AS DATE) AS as_of
  FROM (VALUES (0, 'Focused independent work on your next project task, or reading the related content', '1830', '1930'),
               (1, 'Work with your peers on your next project task', '1930', '2130')) AS r(listed, name, starts, ends),
       (SELECT unnest(generate_series(DATE '<first>', DATE '<last>', INTERVAL 1 DAY)) AS day) d
  UNION ALL
  SELECT 'event', type, starts, ends, name, text, NULL, description, host, event_date FROM texted
  WHERE event_date BETWEEN DATE '<first>' AND DATE '<last>'),
ordered_items AS (
  SELECT *, row_number() OVER (PARTITION BY as_of ORDER BY starts NULLS FIRST, ends NULLS FIRST,
      CASE WHEN kind = 'recurring' THEN 0 ELSE 1 END, listed NULLS LAST, name NULLS FIRST,
      description NULLS FIRST, host NULLS FIRST, text NULLS FIRST) AS item_pos
  FROM items),
days AS (
  SELECT as_of, strftime(as_of, '%A %-d %B %Y') || ':' || chr(10) || <intro> || chr(10)
    || string_agg('- ' || coalesce(starts, '') || '-' || coalesce(ends, '') || ': ' || coalesce(text, '') || chr(10), ''
       ORDER BY item_pos) || chr(10) AS section
  FROM ordered_items GROUP BY as_of)
""".replace("<intro>", agenda_sql.intro("as_of"))
)

_CHANNEL_DIGEST = (
    "WITH " + _DAYS_CTES.strip()
    + """
SELECT c.channel, DATE '<first>' AS week_start, CAST((SELECT count(*) FROM days) AS BIGINT) AS n_days,
  (SELECT string_agg(section, chr(10) ORDER BY as_of) FROM days) AS text
FROM (SELECT DISTINCT channel FROM chat_messages) c"""
)
CHANNEL_DIGEST_SQL = _CHANNEL_DIGEST.replace("<first>", "2026-01-12").replace("<last>", "2026-01-18")
DAILY_CHANNEL_DIGEST_SQL = _CHANNEL_DIGEST.replace("<first>", "2026-01-13").replace("<last>", "2026-01-13")
