"""Text quality by the votes of the most similar labelled documents.

A document's terms are the three-character shapes in it (letter, capital, digit, bar, ...), its pairs
of neighbouring letters, and its new and repeated words. Latent semantic analysis of some labelled
documents turns term counts into short vectors. Every document is compared with all labelled
vectors by cosine similarity, block by block, and the labels of the nearest ones vote, weighted by
similarity.

Labels seldom cover text that only looks like language. So each good document is also learnt from as
a bad one, with its letters replaced at random: shapes and repetition stay, the words go.

The labelled vectors are the only thing sent to every task; ``sample`` bounds how many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.llm.statistics import SYMBOLS, repeated_words
from cohortflow.llm.words import Texts, mixed, slices
from cohortflow.session import ship_package

SAMPLE = 4096
DIMENSIONS = 32
NEIGHBOURS = 7
MIN_SCORE = 0.3
# Terms found in fewer labelled documents say nothing about the others.
MIN_DOCUMENTS = 5

# Character classes: other marks, small letters, capitals, digits, blanks, line ends, beyond
# ASCII, full stops, commas, exclamation or question marks, bars, other symbols.
CLASSES = 12
_CLASS = np.zeros(256, np.int64)
for _value in range(256):
    _char = chr(_value)
    for _number, _member in enumerate(
        (_char.islower(), _char.isupper(), _char.isdigit(), _char in "\t\v\f\r ", _char == "\n", _value > 127,
         _char == ".", _char == ",", _char in "!?", _char == "|", SYMBOLS[_value] and _char != "|"), 1,
    ):
        if _member and (_value < 128 or _number == 6):
            _CLASS[_value] = _number
SHAPES = CLASSES**3

# The letters A to Z, whatever their case, are 1 to 26; everything else is 0.
LETTERS = 27
_LETTER = np.zeros(256, np.int64)
for _first in b"Aa":
    _LETTER[_first : _first + 26] = np.arange(1, 27)
TERMS = SHAPES + LETTERS**2 + 2


def term_counts(texts: Texts) -> np.ndarray:
    """How often each term occurs in each text, per thousand characters or words of the text."""
    size = np.diff(texts.bounds)
    counts = np.zeros((len(texts), TERMS), np.float32)
    text = np.repeat(np.arange(len(texts)), size)
    scale = (1000 / np.maximum(size, 1))[:, None]

    def count(terms: np.ndarray, reach: int, first: int, many: int) -> None:
        """Count ``terms`` that span ``reach + 1`` characters of one text, as columns from ``first``."""
        inside = text[: len(terms)] == text[reach:]
        found = np.bincount(text[: len(terms)][inside] * many + terms[inside], minlength=len(texts) * many)
        counts[:, first : first + many] = found.reshape(len(texts), many) * scale

    if len(text) > 2:
        kinds, letters = _CLASS[texts.data], _LETTER[texts.data]
        count((kinds[:-2] * CLASSES + kinds[1:-1]) * CLASSES + kinds[2:], 2, 0, SHAPES)
        count(letters[:-1] * LETTERS + letters[1:], 1, SHAPES, LETTERS**2)
        counts[:, SHAPES] = 0  # two characters that are no letters
    words = np.diff(texts.first_word)
    repeated = texts.count_words(repeated_words(texts)) / np.maximum(words, 1)
    counts[:, -2], counts[:, -1] = 1000 * repeated, 1000 * (1 - repeated) * (words > 0)
    return counts


def without_words(texts: Texts) -> tuple[Texts, np.ndarray]:
    """``texts`` with other letters in place of A to Z, and which of them consist of such letters mostly.

    A letter is replaced by its place in the text, so repeated words differ and reruns agree.
    """
    at = np.flatnonzero(_LETTER[texts.data])
    place = at - np.repeat(texts.bounds[:-1], np.diff(texts.bounds))[at]
    data = texts.data.copy()
    case = data[at] & 0x20
    drawn = mixed(place.astype(np.uint64) * np.uint64(256) + data[at]) % np.uint64(26)
    data[at] = ord("A") + drawn.astype(np.uint8) + case
    mostly = 2 * texts.count(_LETTER[texts.data] > 0) > np.diff(texts.bounds)
    return replace(texts, data=data), mostly


@dataclass
class QualityModel:
    """Projection of term counts to latent vectors, the labelled vectors, and the share of label 1."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    share: float = 0.5

    def latent(self, counts: np.ndarray) -> np.ndarray:
        vectors = np.log1p(counts) @ self.projection
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """The share of label 1 in the weighted votes; an empty text gets the share of all labels."""
        if not len(self.labels):
            return np.full(len(counts), self.share)
        likeness = np.maximum(self.latent(counts) @ self.vectors.T, 0)
        k = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
        weight = np.take_along_axis(likeness, near, 1).astype(np.float64)
        total = weight.sum(axis=1)
        votes = (weight * self.labels[near]).sum(axis=1)
        return np.where(total > 0, votes / np.maximum(total, 1e-9), self.share)


def fit_latent(counts: np.ndarray, labels: np.ndarray, dimensions: int = DIMENSIONS) -> QualityModel:
    """Latent semantic analysis of labelled term counts, weighted by inverse document frequency."""
    documents = (counts > 0).sum(axis=0)
    used = np.flatnonzero(documents >= MIN_DOCUMENTS)
    weight = np.log((1 + len(counts)) / documents[used]) + 0.1
    weighted = np.log1p(counts[:, used]) * weight
    values, axes = np.linalg.eigh((weighted.T @ weighted).astype(np.float64))
    top = np.argsort(-values)[:dimensions]
    projection = np.zeros((TERMS, len(top)), np.float32)
    projection[used] = weight[:, None] * axes[:, top]
    model = QualityModel(projection, np.zeros((0, len(top)), np.float32), labels)
    model.vectors = model.latent(counts)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit on at most ``sample`` of the ``labels`` (``doc_id``, ``quality`` of 0 or 1), chosen by hash.

    Rows without a label or a document are left out; without any, every score is 0.5. Of several
    texts with one id, one is learnt from.
    """
    ship_package(docs.sparkSession)
    known = labels.where("doc_id is not null and quality is not null").select(
        F.col("doc_id").alias("_labelled"), F.col("quality").cast("double").alias("_label")
    )
    chosen = known.orderBy(F.xxhash64("_labelled"), "_labelled", "_label").limit(sample)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_labelled"))
    # One text for each label, however many rows share its id.
    texts = found.groupBy("doc_id", "_label").agg(F.min_by("text", F.xxhash64("text")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, to, texts in slices(batch["text"]):
                ids, label = (batch[c][row:to] for c in ("doc_id", "_label"))
                spoilt, mostly = without_words(texts)
                good = pa.array(mostly & (label.to_numpy(zero_copy_only=False) == 1))
                for made_up, some, use in ((False, texts, pa.array(np.ones(len(texts), bool))), (True, spoilt, good)):
                    data = pa.array([r.tobytes() for r in term_counts(some)], pa.binary())
                    columns = [ids, pa.array(np.zeros(len(texts))) if made_up else label, pa.array([made_up] * len(texts)), data]
                    yield pa.RecordBatch.from_arrays([c.filter(use) for c in columns], ["doc_id", "label", "made_up", "counts"])

    counted = texts.mapInArrow(count, "doc_id bigint, label double, made_up boolean, counts binary").toArrow()
    rows = counted.sort_by([("made_up", "ascending"), ("doc_id", "ascending"), ("label", "ascending")]).to_pydict()
    if not rows["label"]:
        return QualityModel(np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0))
    counts = np.frombuffer(b"".join(rows["counts"]), np.float32).reshape(-1, TERMS)
    model = fit_latent(counts, np.array(rows["label"]))
    model.share = float(np.mean([label for label, made_up in zip(rows["label"], rows["made_up"]) if not made_up]))
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE, names: tuple[str, str] = ("score", "predicted")
) -> DataFrame:
    """``docs`` with a score (0 to 1, higher for label 1) and a prediction (1 from ``min_score`` on).

    Only ``text`` is judged, as a whole; a null text is empty. The new columns are called ``names``;
    other columns stay, except that old ones of these names are replaced. Repeated rows get equal
    scores.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.drop(*names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.scores(term_counts(texts)) for _, _, texts in slices(batch["text"])]
            score = np.concatenate(found) if found else np.zeros(0)
            columns = [*batch.columns, pa.array(score), pa.array((score >= min_score).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *names])

    added = [T.StructField(names[0], T.DoubleType()), T.StructField(names[1], T.IntegerType())]
    return source.mapInArrow(run, T.StructType([*source.schema.fields, *added]))
