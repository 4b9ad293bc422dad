"""Quality grades by ordinal cumulative-link regression over hashed text features."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit.llm.ftrl import FtrlWeights
from gambit.llm.text_batches import hash_words, mix, split_words, text_slices

_SHAPES = ((re.compile(r"[a-z]+"), "a"), (re.compile(r"[A-Z]+"), "A"), (re.compile(r"[0-9]+"), "0"), (re.compile(r"[^\x00-\x7f]+"), "u"))


class GradeModel(NamedTuple):
    """Feature weights with the bias last, and the rising thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray


def features(texts: pa.Array, buckets: int) -> list[np.ndarray]:
    """Hash buckets of each text's words, of their shapes, its length and its variety of words."""
    codes, offsets, words = split_words(texts)
    plain = words.to_pylist()
    shapes = []
    for word in plain:
        for pattern, sign in _SHAPES:
            word = pattern.sub(sign, word)
        shapes.append("\0" + word[:12])
    word = hash_words(pa.array([w.lower().strip(".,;:!?") for w in plain], pa.string()))
    shape = hash_words(pa.array(shapes, pa.string()))
    place = np.uint64(buckets - 1)
    word, shape = (mix(word) & place).astype(np.int32), (mix(shape) & place).astype(np.int32)
    found = []
    for start, stop in zip(offsets[:-1], offsets[1:], strict=True):
        used = np.unique(codes[start:stop])
        variety = int(8 * len(used) / max(1, stop - start))
        general = mix(np.array([1_000 + int(2 * np.log2(stop - start + 1)), 2_000 + variety], np.uint64)) & place
        found.append(np.unique(np.concatenate([word[used], shape[used], general.astype(np.int32)])))
    return found


def _sigmoid(x: float) -> float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_ordinal(examples: list[np.ndarray], grades: np.ndarray, n_grades: int, buckets: int, passes: int = 3) -> GradeModel:
    """One score for all grades: a text has grade k or better with probability sigmoid(score - threshold k)."""
    model = FtrlWeights(buckets, 0.1 * np.sqrt(len(grades)))
    shares = np.array([(np.count_nonzero(grades >= k) + 0.5) / (len(grades) + 1) for k in range(1, n_grades)])
    thresholds = -np.log(shares / (1 - shares))
    seen = np.ones(len(thresholds))
    for _ in range(passes):
        for example, grade in zip(examples, grades.tolist(), strict=True):
            weights = model.at(example)
            score = weights.sum()
            above = _sigmoid(score - thresholds[grade - 1]) if grade else 1.0
            beyond = _sigmoid(score - thresholds[grade]) if grade < n_grades - 1 else 0.0
            model.step(example, weights, above + beyond - 1)
            chance = max(above - beyond, 1e-6)
            for k, slope in ((grade - 1, above * (1 - above)), (grade, -beyond * (1 - beyond))):
                if 0 <= k < n_grades - 1:
                    seen[k] += (slope / chance) ** 2
                    thresholds[k] -= 0.1 * slope / chance / np.sqrt(seen[k])
            thresholds = np.maximum.accumulate(thresholds)
    return GradeModel(model.all(), thresholds)


def fit_grades(
    docs: DataFrame, ratings: DataFrame, n_grades: int, max_examples: int = 16_000, buckets: int = 1 << 20
) -> GradeModel:
    """Fit the model on ``docs`` (``doc_id``, ``text``) and ``ratings`` (``doc_id``, ``grade``: 0 to n_grades - 1).

    At most ``max_examples`` ratings are used, those whose doc_id has the least hashes; only they
    reach the texts. Other grades and missing ones are left out.
    """
    rated = ratings.where(F.col("grade").between(0, n_grades - 1) & F.col("doc_id").isNotNull())
    rated = rated.groupBy("doc_id").agg(F.max("grade").cast("int").alias("grade"))
    sample = rated.withColumn("order", F.xxhash64("doc_id")).orderBy("order", "doc_id").limit(max_examples)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("order", "grade", "text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = [f.tobytes() for f in features(batch.column("text"), buckets)]
            yield batch.set_column(2, "features", pa.array(sets, pa.binary()))

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("order", "ascending"), ("grade", "ascending"), ("features", "ascending")])
        examples = [np.frombuffer(f, np.int32) for f in table.column("features").to_pylist()]
        model = fit_ordinal(examples, table.column("grade").to_numpy(), n_grades, buckets)
        used = np.flatnonzero(model.weights)
        at = np.concatenate([used, -1 - np.arange(n_grades - 1)])
        return pa.table({"at": at, "value": np.concatenate([model.weights[used], model.thresholds])})

    found = rows.mapInArrow(extract, "order long, grade int, features binary").groupBy().applyInArrow(
        fit, "at long, value double"
    ).toArrow()
    at, value = found.column("at").to_numpy(), found.column("value").to_numpy()
    weights, thresholds = np.zeros(buckets + 1, np.float32), np.zeros(n_grades - 1)
    weights[at[at >= 0]] = value[at >= 0]
    thresholds[-1 - at[at < 0]] = value[at < 0]
    return GradeModel(weights, thresholds)


def grade_documents(docs: DataFrame, model: GradeModel, select_grade: int = 1) -> DataFrame:
    """``docs`` with ``expected_grade`` and ``tail_probability``, that of ``select_grade`` or better.

    Whole texts are graded; null and empty ones by the features of a text without words. Input
    columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, thresholds = shared.value
        for column in columns:
            scores = []
            for part in text_slices(iter([pa.RecordBatch.from_arrays([column], ["text"])])):
                scores += [weights[f].sum() for f in features(part.column("text"), len(weights) - 1)]
            tails = _sigmoid(np.array(scores, float)[:, None] - thresholds)
            yield pa.array(list(tails), pa.list_(pa.float64()))

    tails = F.arrow_udf(grade, "array<double>")("text")
    return docs.withColumn("_tails", tails).withColumns({
        "expected_grade": F.aggregate("_tails", F.lit(0.0), lambda total, p: total + p),
        "tail_probability": F.element_at("_tails", select_grade),
    }).drop("_tails")
