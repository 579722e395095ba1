"""The corpus operators applied to whole tables, one function of (spark, folder) each."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.classifier import QualityModel, fit_quality, score_quality
from cohortflow.llm.exact_copies import exact_copies, one_spaced
from cohortflow.llm.filter_audit import audit_filters
from cohortflow.llm.licenses import scan_licences
from cohortflow.llm.mixing import mix_sources
from cohortflow.llm.packing import pack_documents
from cohortflow.llm.personal_data import fit_spans, personal_data
from cohortflow.llm.quality_rules import quality_rules
from cohortflow.llm.search import floored, nearest
from cohortflow.llm.simhash import near_duplicates
from cohortflow.llm.substrings import remove_repeats
from cohortflow.llm.vector_codes import encode_vectors, fit_codebooks, with_label_errors
from cohortflow.session import materialize

TOKENIZER_NAME = "word_bpe_49k.json"


def tokenizer_file() -> str:
    """The tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file())


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix of the sources weighted 5, 2, 1."""
    mixed = mix_sources(table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies that it belongs to."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def held_out() -> Column:
    """Whether a ``doc_id`` belongs to the fifth of the documents whose labels are not learnt from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, folder: str, docs: DataFrame) -> QualityModel:
    """The quality model of the labelled documents that are not held out."""
    return fit_quality(docs, table(spark, folder, "labels").where(~held_out()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document would be labelled as good."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, quality_model(spark, folder, docs))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats 35 words found elsewhere, and a digest of the rest."""
    kept = remove_repeats(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, by integer inner product."""
    vectors = floored(table(spark, folder, "embeddings"), "embedding")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), 5)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses, card and phone numbers of every document."""
    docs = table(spark, folder, "documents")
    return personal_data(docs, fit_spans(docs))


def document_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules and are no outliers in their language and source."""
    judged = quality_rules(table(spark, folder, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "distance")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan_licences(table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, in each order of the filters."""
    return audit_filters(spark, f"{folder.rstrip('/')}/documents.parquet", table(spark, folder, "labels"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A 16-byte code of every vector, its error, and a digest of the codebooks."""
    vectors = table(spark, folder, "embeddings")
    codebooks = fit_codebooks(vectors)
    coded = with_label_errors(encode_vectors(vectors, codebooks, keep=["label"]))
    code = F.concat_ws("", F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")))
    digest = sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    return coded.select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies but for white space, and which of each group stays."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    named = docs.withColumn("text_sha256", F.sha2(one_spaced("text").cast("binary"), 256))
    return exact_copies(named, keep=["text_sha256"])
