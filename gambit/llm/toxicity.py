"""Toxicity scores by FTRL-proximal logistic regression over hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit.llm.ftrl import FtrlWeights
from gambit.llm.text_batches import hash_words, mix, split_words, text_slices

#: Signs that don't belong to a word.
PUNCTUATION = ".,;:!?\"'()[]{}<>*#$%&|-_~"


class Settings(NamedTuple):
    """How the model is fitted."""

    #: Labelled documents that it learns from at most, a random sample of them by doc_id.
    max_examples: int = 16_000
    #: Hash buckets for features, a power of two; bounds the weights that every executor gets.
    buckets: int = 1 << 20
    passes: int = 3
    alpha: float = 1.0
    beta: float = 1.0
    #: A feature's gradients must add up to this times the root of the number of examples, for
    #: the sums of features without meaning grow with that root.
    l1: float = 0.15
    l2: float = 1.0


def features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's words, word pairs, and pairs with one word between; and their rows."""
    codes, offsets, words = split_words(texts)
    bare = pa.array([w.lower().strip(PUNCTUATION) for w in words.to_pylist()], pa.string())
    word = hash_words(bare)[codes] if len(codes) else np.zeros(0, np.uint64)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    found, rows = [mix(word)], [row]
    for gap in (1, 2):
        same = row[gap:] == row[:-gap]
        found.append(mix(word[:-gap] * np.uint64(2 * gap + 1) + word[gap:] + np.uint64(gap))[same])
        rows.append(row[gap:][same])
    return (np.concatenate(found) & np.uint64(buckets - 1)).astype(np.int64), np.concatenate(rows)


def fit_logistic(examples: list[np.ndarray], labels: np.ndarray, settings: Settings) -> np.ndarray:
    """Weights of a logistic regression; the last one is the bias."""
    model = FtrlWeights(settings.buckets, settings.l1 * np.sqrt(len(labels)), settings.alpha, settings.beta, settings.l2)
    for _ in range(settings.passes):
        for example, label in zip(examples, labels, strict=True):
            at = np.append(example, model.bias)
            weights = model.at(at)
            model.step(at, weights, 1 / (1 + np.exp(-np.clip(weights.sum(), -35, 35))) - label)
    return model.all()


def fit_toxicity(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> np.ndarray:
    """Fit the model on ``docs`` (``doc_id``, ``text``) and their ``labels`` (``doc_id``, ``toxic``: 0 or 1).

    At most ``settings.max_examples`` labels are used, those whose doc_id has the least hashes;
    only they reach the texts, so no text is shuffled for the others. Rows without a label are
    left out. Without any row, all weights are zero.
    """
    marked = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    order = F.xxhash64("doc_id").alias("order")
    sample = marked.select("doc_id", "toxic", order).orderBy("order", "doc_id").limit(settings.max_examples)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("order", "toxic", "text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found, row = features(batch.column("text"), settings.buckets)
            pairs = np.unique(row * settings.buckets + found)
            cuts = np.searchsorted(pairs, np.arange(1, batch.num_rows) * settings.buckets)
            sets = [s.tobytes() for s in np.split((pairs % settings.buckets).astype(np.int32), cuts)]
            yield batch.set_column(2, "features", pa.array(sets, pa.binary()))

    def fit(table: pa.Table) -> pa.Table:
        order = pc.sort_indices(table, [("order", "ascending"), ("toxic", "ascending"), ("features", "ascending")]).to_numpy()
        sets = table.column("features")
        examples = [np.frombuffer(sets[int(k)].as_buffer(), np.int32) for k in order]  # views, no copies
        weights = fit_logistic(examples, table.column("toxic").to_numpy()[order], settings)
        used = np.flatnonzero(weights)
        return pa.table({"feature": used, "weight": weights[used]})

    model = rows.mapInArrow(extract, "order long, toxic int, features binary").groupBy().applyInArrow(fit, "feature long, weight float").toArrow()
    weights = np.zeros(settings.buckets + 1, np.float32)
    weights[model.column("feature").to_numpy()] = model.column("weight").to_numpy()
    return weights


def score_toxicity(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``toxicity``, the probability from 0 to 1 that a text is toxic.

    Whole texts are scored. Null and empty texts get the score of a text without any feature.
    An input column named ``toxicity`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = shared.value
        buckets = len(weights) - 1
        for column in texts:
            batch = pa.RecordBatch.from_arrays([column], ["text"])
            sums = []
            for part in text_slices(iter([batch])):
                found, row = features(part.column("text"), buckets)
                used = weights[found] != 0
                pairs = np.unique(row[used] * buckets + found[used])
                sums.append(np.bincount(pairs // buckets, weights[pairs % buckets], part.num_rows) + weights[-1])
            yield pa.array(1 / (1 + np.exp(-np.concatenate(sums or [np.zeros(0)]))))

    return docs.withColumn("toxicity", F.arrow_udf(score, "double")("text"))
