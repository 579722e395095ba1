"""Reference SQL (DuckDB dialect) for the support jobs: as_of 2026-01-13, bot B0HELPDSK1."""

from __future__ import annotations

SUPPORT_CTES = """
chat AS (
  SELECT channel, make_timestamp(CAST(round(TRY_CAST(trim(ts) AS DECIMAL(22, 6)) * 1000000) AS BIGINT)) AS ts,
         "user", bot_id, text, reactions, latest_reply, reply_count
  FROM chat_messages),
windowed AS (
  SELECT * FROM chat WHERE ts IS NOT NULL AND ts >= TIMESTAMP '2026-01-12 00:00:00' AND ts < TIMESTAMP '2026-01-14 00:00:00'),
requests AS (
  SELECT channel, ts, regexp_replace(split_part(text, '(', 1), '^[\\s\\x{0B}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+|[\\s\\x{0B}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+$', '', 'g') AS requester,
         reactions IS NOT NULL OR latest_reply IS NOT NULL AS answered
  FROM (SELECT DISTINCT * FROM windowed WHERE bot_id = 'B0HELPDSK1')),
per_channel AS (
  SELECT c.channel, CAST(count(r.channel) AS BIGINT) AS total,
         CAST(count(*) FILTER (WHERE r.answered) AS BIGINT) AS answered,
         coalesce(list(r.requester ORDER BY r.ts DESC, r.requester) FILTER (WHERE NOT r.answered), CAST([] AS VARCHAR[]))
           AS waiting_names
  FROM (SELECT DISTINCT channel FROM chat_messages) c LEFT JOIN requests r ON r.channel = c.channel
  GROUP BY c.channel)
"""


def _with(select: str) -> str:
    return "WITH " + SUPPORT_CTES.strip() + "\n" + select.strip()


CHAT_HISTORY_SCAN_SQL = _with('SELECT * FROM windowed')
REQUESTER_NAME_SQL = """SELECT channel, ts, regexp_replace(split_part(text, '(', 1), '^[\\s\\x{0B}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+|[\\s\\x{0B}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+$', '', 'g') AS requester
  FROM chat_messages WHERE bot_id = 'B0HELPDSK1'"""
SUPPORT_REQUESTS_SQL = _with("SELECT * FROM requests")
SUPPORT_SUMMARY_SQL = _with(
    """SELECT channel, total, answered, CAST(total - answered AS BIGINT) AS waiting, waiting_names,
    'From ' || total || ' support requests: ' || chr(10) || answered || ' were answered,' || chr(10)
      || (total - answered) || ' were not answered' || chr(10) || chr(10)
      || array_to_string(waiting_names, ', ') || ' are waiting for a reply' AS summary
    FROM per_channel"""
)
SUPPORT_SUMMARY_RUN_SQL = "SELECT DATE '2026-01-13' AS as_of, * FROM (" + SUPPORT_SUMMARY_SQL + ")"
