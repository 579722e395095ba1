"""Plan checks: no Python in the hot path, filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import pytest

from cohortflow import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", ["learner_roster", "rooms_by_project", "personal_messages", "support_summary", "agenda_text"]
)
def test_no_python_evaluation(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_status_filter_and_pruning_reach_the_scan(spark, sf_small):
    plan = _plan(jobs.enrolled_filter(spark, sf_small))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,enrolled)]" in plan
    roster_plan = _plan(jobs.learner_roster(spark, sf_small))
    # The quiz scan reads only the columns the latest-attempt rule needs (no score).
    quiz_scans = [line for line in roster_plan.splitlines() if "quiz_attempts" in line and "FileScan" in line]
    assert quiz_scans and all("score" not in line for line in quiz_scans)
    # The account scan never reads the free-text bios.
    account_scans = [line for line in roster_plan.splitlines() if "learner_accounts" in line and "FileScan" in line]
    assert account_scans and all("bio" not in line for line in account_scans)


def test_roster_reads_the_big_tables_once(spark, sf_small):
    scans = [line for line in _plan(jobs.learner_roster(spark, sf_small)).splitlines() if "FileScan" in line]
    count = lambda table: sum(table in line for line in scans)
    assert count("quiz_attempts") == 1 and count("task_completions") == 1
    assert count("task_assignments") <= 2  # the join, and the names to rank


def test_per_learner_choices_trim_rows_before_the_shuffle(spark, sf_small):
    plan = _plan(jobs.latest_quiz(spark, sf_small))
    assert "WindowGroupLimit" in plan
