"""File sources: CSV snapshots of database tables and exported spreadsheet tabs.

Both are read with declared schemas, never inferred, so the types do not depend on
what a particular file happens to contain.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

SNAPSHOT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
INDEX_COLUMN = "_index"

# CSV settings shared by snapshot reads: values are kept exactly, quoted line breaks allowed.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether values in the CSV files at ``path`` hold line breaks.

    Such a value is quoted, so the line on which it begins has an odd number of quotes. Files with
    carriage returns count as well, since those end a line for some readers only.
    """
    lines = spark.read.text(path, lineSep="\n")
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    broken = (F.contains("value", F.lit('"')) & (quotes % 2 == 1)) | F.contains("value", F.lit("\r"))
    return bool(lines.agg(F.bool_or(broken)).first()[0])


def read_csv_snapshot(
    spark: SparkSession,
    path: str,
    schema: StructType,
    timestamp_format: str = SNAPSHOT_TIMESTAMP_FORMAT,
    line_breaks: bool | None = None,
) -> DataFrame:
    """Read a CSV snapshot whose first column is an unnamed row index, and drop that index.

    Columns are taken by position from the declared ``schema``; timestamps are parsed
    with ``timestamp_format`` and empty fields read as null. Without ``line_breaks`` in
    values, many tasks can share one large file; unless told, this looks for them first.
    """
    if line_breaks is None:
        line_breaks = has_line_breaks(spark, path)
    full = StructType([StructField(INDEX_COLUMN, LongType(), True), *schema.fields])
    df = (
        spark.read.schema(full)
        .options(**CSV_OPTIONS)
        .option("multiLine", line_breaks)
        .option("timestampNTZFormat", timestamp_format)
        .option("timestampFormat", timestamp_format)
        .csv(path)
    )
    return df.drop(INDEX_COLUMN)


def _list_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(
        st.getPath().toString() for st in fs.listStatus(root) if st.isFile() and st.getPath().getName().endswith(suffix)
    )


def read_worksheets(spark: SparkSession, folder: str, schema: StructType, tab_column: str = "sheet") -> DataFrame:
    """Read every exported tab (``<tab>.csv``, a header row plus cells) in ``folder`` as one table.

    Each tab has its own columns, so each file is read by its header and the tabs are
    stacked by column name; columns a tab lacks are null. The tab name comes from the
    file name. Empty cells read as null; other text is unchanged, line breaks included.
    """
    frames = []
    data_fields = [f for f in schema.fields if f.name != tab_column]
    for path in _list_files(spark, folder, ".csv"):
        tab = path.rsplit("/", 1)[-1][: -len(".csv")]
        raw = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)
        present = set(raw.columns)
        frames.append(
            raw.select(
                F.lit(_unquote(tab)).alias(tab_column),
                *[
                    (F.col(f"`{f.name}`") if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                    for f in data_fields
                ],
            )
        )
    if not frames:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, frames).select(*[f.name for f in schema.fields])


def _unquote(name: str) -> str:
    """File names arrive URL-encoded from the file system listing."""
    from urllib.parse import unquote

    return unquote(name)
