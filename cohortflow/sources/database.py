"""Database sources and the roster-input loader with a snapshot fallback.

Whole tables are read with Spark's partitioned JDBC reads (one range of a numeric
or date column per task), so a large table is fetched by many executors at once.
Joins can be pushed into the database as a query. When the database cannot be
reached, and the policy allows it, the same relations are built from CSV snapshots
of the base tables instead; the joins then run in Spark, identically on both paths.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.plans import roster as R
from cohortflow.schemas import ONE_LINE_ROWS, TABLES
from cohortflow.sources.files import read_csv_snapshot
from cohortflow.sources.tables import CourseTables

POLICIES = ("database", "snapshot", "fallback")

# Java exception classes, besides SQL errors, that mean that the database could not be reached.
SOURCE_ERRORS = (
    "java.io.IOException",
    "java.net.ConnectException",
    "java.net.SocketTimeoutException",
    "java.net.UnknownHostException",
)


@dataclass(frozen=True)
class Database:
    """A JDBC database: URL plus connection properties (user, password, driver...)."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)


def read_jdbc_table(
    spark: SparkSession,
    db: Database,
    table: str,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Read a whole table; with a partition column, one range per task."""
    reader = spark.read.format("jdbc").option("url", db.url).option("dbtable", table).options(**db.properties)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(partitions or spark.sparkContext.defaultParallelism))
        )
    return reader.load()


def read_jdbc_query(spark: SparkSession, db: Database, query: str, alias: str = "q") -> DataFrame:
    """Read the result of ``query``, which the database evaluates (joins included)."""
    return (
        spark.read.format("jdbc")
        .option("url", db.url)
        .option("dbtable", f"({query}) {alias}")
        .options(**db.properties)
        .load()
    )


# The completed-task join, run by the database when reading from it.
COMPLETED_TASKS_QUERY = """SELECT a.user_id, a.task_id, a.project_name, a.milestone, a.task, a.milestone_idx,
  a.task_idx, c.timestamp_completed, c.verified
  FROM task_assignments a JOIN task_completions c ON a.user_id = c.user_id AND a.task_id = c.task_id"""


# Kept in the database or as snapshots; chat and suppressions come from elsewhere.
ROSTER_TABLES = [name for name in TABLES if name not in ("chat_messages", "message_suppressions")]


def is_source_error(exc: BaseException) -> bool:
    """Whether ``exc`` (or a cause in its Java chain) says that the database can't be reached.

    Of SQL errors only those of class 08, connection exceptions, count: a missing column or a
    refused permission must not be hidden by old snapshots.
    """
    java = getattr(exc, "java_exception", None)
    while java is not None:
        name = java.getClass().getName()
        if name.endswith("SQLException"):
            if (java.getSQLState() or "").startswith("08"):
                return True
        elif name in SOURCE_ERRORS:
            return True
        java = java.getCause()
    return "No suitable driver" in str(exc)


def _conform(df: DataFrame, name: str) -> DataFrame:
    schema = TABLES[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def tables_from_database(spark: SparkSession, db: Database) -> CourseTables:
    """Course tables read from the database with the declared schemas (eager schema check)."""
    frames = {name: _conform(read_jdbc_table(spark, db, name), name) for name in ROSTER_TABLES}
    return CourseTables(spark, None, frames)


def tables_from_snapshots(spark: SparkSession, folder: str) -> CourseTables:
    """Course tables read from CSV snapshots ``{folder}/{table}.csv`` with the declared schemas."""
    frames = {
        name: read_csv_snapshot(
            spark, f"{folder.rstrip('/')}/{name}.csv", TABLES[name], line_breaks=False if name in ONE_LINE_ROWS else None
        )
        for name in ROSTER_TABLES
    }
    return CourseTables(spark, None, frames)


def roster_inputs(t: CourseTables, completed: DataFrame | None = None) -> dict[str, DataFrame]:
    """The seven relations the roster is built from."""
    return {
        "learner_accounts": t.learner_accounts,
        "enrolments": t.enrolments,
        "quiz_attempts": t.quiz_attempts,
        "course_lessons": t.course_lessons,
        "completed_tasks": completed if completed is not None else R.completed_tasks(t),
        "active_projects": R.active_projects(t),
        "task_catalog": R.task_catalog(t),
    }


def load_roster_inputs(
    spark: SparkSession, policy: str, db: Database | None, snapshot_folder: str | None
) -> tuple[str, CourseTables, dict[str, DataFrame]]:
    """Load the roster inputs under ``policy``: 'database', 'snapshot' or 'fallback'.

    'fallback' tries the database first and reads the snapshots only after a source
    error; any other error propagates. Returns the source used, the tables and the
    seven relations.
    """
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}, not {policy!r}")
    if policy in ("database", "fallback"):
        try:
            if db is None:
                raise ValueError("a database is required for this policy")
            t = tables_from_database(spark, db)
            completed = _conform_completed(read_jdbc_query(spark, db, COMPLETED_TASKS_QUERY))
            return "database", t, roster_inputs(t, completed)
        except Exception as exc:
            if policy == "database" or not is_source_error(exc):
                raise
    if snapshot_folder is None:
        raise ValueError("a snapshot folder is required for this policy")
    t = tables_from_snapshots(spark, snapshot_folder)
    return "snapshot", t, roster_inputs(t)


def _conform_completed(df: DataFrame) -> DataFrame:
    types = {
        "user_id": "string", "task_id": "bigint", "project_name": "string", "milestone": "string", "task": "string",
        "milestone_idx": "bigint", "task_idx": "bigint", "timestamp_completed": "timestamp_ntz", "verified": "boolean",
    }
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in types.items()])


def relation_counts(source: str, relations: dict[str, DataFrame]) -> DataFrame:
    """One row per relation: its row count (repeats included) and the source used."""
    frames = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("relation"), "rows") for name, df in relations.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("relation", F.col("rows").cast("bigint"), F.lit(source).alias("source"))
