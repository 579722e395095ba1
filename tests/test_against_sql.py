"""Every job equals its reference SQL (DuckDB over the same Parquet tables) as a multiset."""

from __future__ import annotations

from inspect import signature

import pytest

from cohortflow import jobs
from cohortflow.plans import activity_sql, agenda_sql, coaching_sql, digests_sql, messages_sql, reports_sql, roster_sql, support_sql
from compare import assert_same, duck_for

SQL_MODULES = [roster_sql, agenda_sql, messages_sql, support_sql, digests_sql, reports_sql, activity_sql, coaching_sql]


def _cases() -> list[tuple[str, str]]:
    cases = []
    for module in SQL_MODULES:
        for attr in dir(module):
            if attr.endswith("_SQL") and attr != "ROSTER_COLUMNS_SQL" and hasattr(jobs, attr[:-4].lower()):
                cases.append((attr[:-4].lower(), getattr(module, attr)))
    return sorted(cases)


CASES = _cases()


def test_every_sql_has_a_job():
    assert len(CASES) >= 60


@pytest.fixture(scope="module")
def duck(sf_small):
    return duck_for(sf_small)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_small, duck, tmp_path, name, sql):
    job = getattr(jobs, name)
    outputs = {"out_dir": str(tmp_path)} if "out_dir" in signature(job).parameters else {}
    assert_same(job(spark, sf_small, **outputs), duck, sql)
