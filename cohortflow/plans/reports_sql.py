"""Reference SQL (DuckDB dialect) for the milestone and quiz reports."""

from __future__ import annotations

MILESTONE_PACE_REPORT_SQL = """
WITH catalog AS (
  SELECT t.id AS task_id, m.id AS milestone_id, p.name AS project_name, m.name AS milestone, m.idx AS milestone_idx,
         m.duration AS planned_days
  FROM course_tasks t JOIN course_milestones m ON m.id = t.milestone_id JOIN course_projects p ON p.id = m.project_id),
done AS (
  SELECT a.user_id, a.task_id, min(c.timestamp_completed) AS done_at
  FROM task_assignments a JOIN task_completions c ON c.user_id = a.user_id AND c.task_id = a.task_id
  GROUP BY a.user_id, a.task_id),
learners AS (
  SELECT c.milestone_id, d.user_id, count(*) = n.tasks AS finished,
         CASE WHEN count(d.done_at) = n.tasks
              THEN (epoch_us(max(d.done_at)) - epoch_us(min(d.done_at))) / 86400000000.0 END AS days
  FROM done d JOIN catalog c ON c.task_id = d.task_id
  JOIN (SELECT milestone_id, count(*) AS tasks FROM catalog GROUP BY milestone_id) n ON n.milestone_id = c.milestone_id
  GROUP BY c.milestone_id, d.user_id, n.tasks)
SELECT c.milestone_id, c.project_name, c.milestone, c.milestone_idx, c.planned_days, count(l.user_id) AS started,
       count(*) FILTER (l.finished) AS finished, count(l.days) AS timed, median(l.days) AS median_days,
       count(*) FILTER (l.days > c.planned_days) AS over_plan
FROM (SELECT DISTINCT * EXCLUDE (task_id) FROM catalog) c LEFT JOIN learners l ON l.milestone_id = c.milestone_id
GROUP BY ALL"""

QUIZ_DIFFICULTY_REPORT_SQL = """
WITH attempts AS (
  SELECT DISTINCT quiz_id, user_id, attempt_idx, submitted_at, landed_at, score AS written,
         CASE WHEN NOT isnan(score) AND score BETWEEN 0 AND 1 THEN score END AS score
  FROM quiz_attempts)
SELECT quiz_id,
       coalesce((SELECT list(name ORDER BY idx, id) FROM course_lessons l WHERE l.quiz_id = a.quiz_id), []) AS lessons,
       count(DISTINCT user_id) AS learners, count(*) AS attempts, count(*) FILTER (submitted_at IS NULL) AS unsubmitted,
       avg(score) FILTER (attempt_idx = 1) AS first_score,
       (SELECT avg(best) FROM (SELECT max(score) AS best FROM attempts b WHERE b.quiz_id = a.quiz_id GROUP BY user_id))
         AS best_score
FROM attempts a GROUP BY quiz_id"""
