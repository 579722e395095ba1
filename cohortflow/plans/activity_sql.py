"""DuckDB SQL that states the results of the activity jobs."""

STUDY_SESSIONS_SQL = """
WITH moments AS (
    SELECT user_id, landed_at AS moment, quiz_id, NULL AS task_id FROM quiz_attempts
    UNION ALL SELECT user_id, submitted_at, quiz_id, NULL FROM quiz_attempts
    UNION ALL SELECT user_id, timestamp_completed, NULL, task_id FROM task_completions
), marked AS (
    SELECT *, coalesce(moment > lag(moment) OVER (PARTITION BY user_id ORDER BY moment) + INTERVAL 30 MINUTE, true) AS begins
    FROM moments WHERE moment IS NOT NULL AND user_id IS NOT NULL
), numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY moment) AS session FROM marked
)
SELECT user_id, min(moment) AS started_at, max(moment) AS ended_at, count(DISTINCT quiz_id) AS quizzes,
    count(DISTINCT task_id) AS tasks
FROM numbered GROUP BY user_id, session
"""
