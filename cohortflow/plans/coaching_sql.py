"""DuckDB SQL that states which learners have gone quiet."""

from cohortflow.plans.roster_sql import BASE_CTES, room_ctes

QUIET_LEARNERS_SQL = f"""
WITH {BASE_CTES.replace("{rooms}", room_ctes("roster")).strip()}, signs AS (
    SELECT user_id, unnest([landed_at, submitted_at]) AS moment FROM quiz_attempts
    UNION ALL SELECT user_id, timestamp_completed FROM task_completions
    UNION ALL SELECT r.user_id, make_timestamp(CAST(TRY_CAST(m.ts AS DECIMAL(22, 6)) * 1000000 AS BIGINT))
    FROM roster r JOIN chat_messages m ON m.user = r.slack_id
), seen AS (
    SELECT r.*, (SELECT max(moment) FROM signs s WHERE s.user_id = r.user_id AND moment < TIMESTAMP '2026-01-13') AS last_seen FROM roster r
), quiet AS (
    SELECT *, (epoch_us(TIMESTAMP '2026-01-13') - epoch_us(greatest(last_seen, start_date_iso))) // 86400000000 AS quiet_days
    FROM seen
), named AS (SELECT *, coalesce(preferred_name, first_name) AS called FROM quiet)
SELECT user_id, upper(called[1]) || lower(called[2:]) AS name, email, slack_id, project_name, last_seen, quiet_days
FROM named WHERE quiet_days >= 14
"""
