"""File and database sources on files the tests write: snapshots, sheet tabs, the fallback policy."""

from __future__ import annotations

import csv
import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cohortflow.schemas import TABLES
from cohortflow.sources import database, files

# A database that cannot be reached: no driver for it is installed, so reading fails at once.
NOWHERE = database.Database("jdbc:postgresql://db.invalid:5432/course")


def _write_snapshot(spark, rows, schema, path):
    df = spark.createDataFrame(rows, schema)
    df.select(F.monotonically_increasing_id().alias(""), *df.columns).write.option("header", True).option(
        "timestampNTZFormat", files.SNAPSHOT_TIMESTAMP_FORMAT
    ).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


ENROLMENT_ROWS = [
    ("1", "enrolled", dt.datetime(2025, 9, 1, 0, 0, 0, 123456), "September 25", "2"),
    ("1", "enrolled", dt.datetime(2025, 9, 1, 0, 0, 0, 123456), "September 25", "2"),
    ("2", "enrolled ", None, None, None),
]


def test_csv_snapshot_round_trip(spark, tmp_path):
    path = str(tmp_path / "enrolments.csv")
    _write_snapshot(spark, ENROLMENT_ROWS, TABLES["enrolments"], path)
    back = files.read_csv_snapshot(spark, path, TABLES["enrolments"])
    assert back.columns == [f.name for f in TABLES["enrolments"].fields]
    assert sorted(tuple(r) for r in back.collect()) == sorted(ENROLMENT_ROWS)


def test_worksheets_keep_cells_whole(spark, tmp_path):
    folder = tmp_path / "tabs"
    folder.mkdir()
    # Made-up calendar tabs; one cell holds a comma, quotes and a line break.
    (folder / "Demos.csv").write_text(
        'date,starts,ends,name,host,description,difficulty\n01/13/2026, 1830,1900,Demo A,Ann,"a, ""b""\nc",Easy\n'
    )
    (folder / "Q&A.csv").write_text("date,starts,ends,name,host,description,project\n1/13/2026,1900,1930,QA,Bo,,Any\n")
    got = sorted(tuple(r) for r in files.read_worksheets(spark, str(folder), TABLES["calendar_entries"]).collect())
    assert got == [
        ("Demos", "01/13/2026", " 1830", "1900", "Demo A", "Ann", 'a, "b"\nc', "Easy", None),
        ("Q&A", "1/13/2026", "1900", "1930", "QA", "Bo", None, None, "Any"),
    ]


def test_tasks_share_a_snapshot_file_unless_a_value_has_a_line_break(spark, tmp_path):
    schema = StructType([StructField("id", LongType()), StructField("name", StringType())])
    names = ['plain', 'a, "quoted" one', '"', " spaces ", None]
    rows = [(n, names[n % len(names)]) for n in range(2000)]
    broken = [*rows, (2000, 'two\nlines, "quoted"'), (2001, "after")]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        for expected, shared in ((rows, True), (broken, False)):
            path = tmp_path / f"shared_{shared}.csv"
            with path.open("w", newline="") as file:
                csv.writer(file, lineterminator="\n").writerows([("", "id", "name"), *((0, *row) for row in expected)])
            back = files.read_csv_snapshot(spark, str(path), schema)
            assert sorted(map(tuple, back.collect())) == expected
            assert (back.rdd.getNumPartitions() > 1) == shared
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def _snapshot_folder(spark, tmp_path):
    folder = tmp_path / "snapshots"
    rows = {name: [] for name in TABLES if name != "chat_messages"}
    rows["enrolments"] = ENROLMENT_ROWS
    rows["learner_accounts"] = [("1", "a", "b", None, "e", "U1", None)]
    rows["course_projects"] = [(1, "P")]
    rows["project_enrolments"] = [("1", 1, True), ("1", 2, True)]
    for name, data in rows.items():
        _write_snapshot(spark, data, TABLES[name], str(folder / f"{name}.csv"))
    return str(folder)


def test_fallback_reads_snapshots_after_a_source_error(spark, tmp_path):
    folder = _snapshot_folder(spark, tmp_path)
    source, _, relations = database.load_roster_inputs(spark, "fallback", NOWHERE, folder)
    assert source == "snapshot"
    counts = {r.relation: r.rows for r in database.relation_counts(source, relations).collect()}
    assert counts["enrolments"] == 3 and counts["learner_accounts"] == 1 and counts["active_projects"] == 1


def test_database_policy_does_not_fall_back(spark, tmp_path):
    with pytest.raises(Exception) as err:
        database.load_roster_inputs(spark, "database", NOWHERE, None)
    assert database.is_source_error(err.value)


def test_other_errors_propagate_and_policy_is_checked(spark):
    with pytest.raises(ValueError):
        database.load_roster_inputs(spark, "fallback", None, "/nowhere")
    with pytest.raises(ValueError):
        database.load_roster_inputs(spark, "sometimes", NOWHERE, "/nowhere")
