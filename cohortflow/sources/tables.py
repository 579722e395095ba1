"""Reading the course tables from a folder of Parquet files.

Every table is read with its declared schema (columns selected and cast by name),
so Catalyst prunes unused columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.schemas import TABLES


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read ``{folder}/{name}.{fmt}`` and conform it to the declared schema; a missing column is an error."""
    schema = TABLES[name]
    raw = spark.read.format(fmt).load(f"{folder.rstrip('/')}/{name}.{fmt}")
    if missing := [f.name for f in schema.fields if f.name not in raw.columns]:
        raise ValueError(f"table {name} lacks the columns {', '.join(missing)}")
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class CourseTables:
    """Lazy accessors for the course tables in one folder (or supplied DataFrames)."""

    def __init__(self, spark: SparkSession, folder: str | None = None, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._frames = dict(frames or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(f"no source for table {name}")
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    def with_frames(self, **frames: DataFrame) -> "CourseTables":
        """A copy where some tables come from the given DataFrames."""
        merged = dict(self._frames)
        merged.update(frames)
        return CourseTables(self.spark, self.folder, merged)

    learner_accounts = cached_property(lambda self: self.table("learner_accounts"))
    enrolments = cached_property(lambda self: self.table("enrolments"))
    project_enrolments = cached_property(lambda self: self.table("project_enrolments"))
    task_assignments = cached_property(lambda self: self.table("task_assignments"))
    task_completions = cached_property(lambda self: self.table("task_completions"))
    quiz_attempts = cached_property(lambda self: self.table("quiz_attempts"))
    chat_messages = cached_property(lambda self: self.table("chat_messages"))
    course_projects = cached_property(lambda self: self.table("course_projects"))
    course_milestones = cached_property(lambda self: self.table("course_milestones"))
    course_tasks = cached_property(lambda self: self.table("course_tasks"))
    course_lessons = cached_property(lambda self: self.table("course_lessons"))
    message_suppressions = cached_property(lambda self: self.table("message_suppressions"))
    calendar_entries = cached_property(lambda self: self.table("calendar_entries"))
