"""A web corpus made into training sequences: filtered, deduplicated, redacted, mixed and packed.

Each stage takes what its predecessor kept and returns documents with the columns they came with;
the last returns the places of all documents in the packed sequences. Between stages the documents
are written to the session's shared folder, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.classifier import score_quality
from cohortflow.llm.mixing import mix_sources, take_copies
from cohortflow.llm.packing import pack_documents
from cohortflow.llm.personal_data import fit_spans, redact
from cohortflow.llm.queries import quality_model, tokenizer_file
from cohortflow.llm.simhash import near_duplicates
from cohortflow.session import materialize, scratch_dir


def unused(name: str, docs: DataFrame) -> str:
    """``name``, with underscores added until ``docs`` has no such column."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def with_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a unique column and its name, to tell rows apart whose ids are missing or equal.

    The rows are stored, because the column would change if it were made again.
    """
    key = unused("row", docs)
    return materialize(docs.withColumn(key, F.monotonically_increasing_id())), key


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    score, accepted = unused("score", docs), unused("accepted", docs)
    scored = score_quality(docs, quality_model(spark, sf_dir, docs), names=(score, accepted))
    return scored.where(F.col(accepted) == 1).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies.

    Exactly one row of a group stays, also where ids are missing or occur more than once.
    """
    rows, key = with_key(docs)
    found = near_duplicates(rows.select(F.col(key).alias("doc_id"), "text")).withColumnRenamed("doc_id", key)
    named = found.join(rows.select(key, "doc_id"), key)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key))[key]
    return rows.join(named.groupBy("component_id").agg(first.alias(key)), key, "left_semi").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with addresses, card and phone numbers replaced by their kind."""
    redacted = redact(docs, fit_spans(docs))
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    rows, key = with_key(docs)
    return take_copies(rows, mix_sources(rows, key=key), key=key).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in the training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", good_quality),
    ("near_duplicates", one_of_each),
    ("personal_data", without_personal_data),
    ("source_mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = scratch_dir(spark, "corpus")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
