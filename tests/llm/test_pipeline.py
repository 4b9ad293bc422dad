"""The corpus pipeline over small made-up tables."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _run(spark, folder, texts, labels=()):
    rows = [(i, t, None, "s", None if t is None else len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, folder)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(12)
    return [" ".join("".join(draw.choices("aeinorst", k=5)) for _ in range(60)) for _ in range(6)]


def test_without_labels_every_different_text_is_packed(spark, scratch, texts):
    given = [*texts, texts[0], texts[1].replace(" ", "\n"), None, ""]
    packed = _run(spark, scratch, given)
    found = [r.doc_id for r in packed.select("doc_id").collect()]
    assert len(found) == len(set(found)) == 7
    # Of copies one stays, and null and empty texts are copies of each other.
    assert {i for i in found if i in (2, 3, 4, 5)} == {2, 3, 4, 5}
    assert len({0, 6} & set(found)) == len({1, 7} & set(found)) == len({8, 9} & set(found)) == 1


def test_no_documents_no_sequences(spark, scratch):
    assert _run(spark, scratch, []).count() == 0
