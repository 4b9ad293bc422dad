"""Token counts against the tokenizer library, and what the cache saves."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from gambit.llm import token_counts as TC
from gambit.session import new_run_folder

PIECE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _count(docs, cache):
    return sorted((tuple(r) for r in TC.count_tokens(docs, PIECE_FILE, cache).collect()), key=repr)


def _stored(spark, cache):
    return spark.read.parquet(cache).count()


@pytest.mark.parametrize("broadcast", [1 << 18, 0])
def test_counts_equal_the_library_and_each_text_is_encoded_once(spark, monkeypatch, broadcast):
    monkeypatch.setattr(TC, "BROADCAST_MISSES", broadcast)
    monkeypatch.setattr(TC, "FREQUENT_TEXTS", 10)
    draw = random.Random(7)
    signs = ["a", "b", " ", "  ", "\n", "▁", "é", "日", "\x1c", "<s>", "</s>", "1", ".", "the", "😀"]
    texts = [None, "", " ", "▁a b", " a▁b", *("".join(draw.choices(signs, k=draw.randint(1, 60))) for _ in range(300))]
    texts += ["the hot text"] * 200
    # Made-up columns with the names that the operator uses for itself.
    rows = [(None if i == 7 else i, t, "own", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, N_rows int").repartition(4)
    library = SentencePieceProcessor(model_file=PIECE_FILE)
    expected = sorted((tuple([*r, len(library.encode(r[1] or ""))]) for r in rows), key=repr)

    cache = new_run_folder(spark, "test_counts")
    assert _count(docs, cache) == expected
    stored = _stored(spark, cache)
    assert stored == len({(t or "").replace("▁", " ") for t in texts})
    assert _count(docs.union(docs.limit(0)), cache) == expected
    assert _stored(spark, cache) == stored
    more = spark.createDataFrame([(1, "a new text", "own", 1), (2, "the hot text", "own", 1)], docs.schema)
    assert [r[-1] for r in _count(more, cache)] == [len(library.encode(t)) for t in ("a new text", "the hot text")]
    assert _stored(spark, cache) == stored + 1


def test_copies_of_a_stored_count_give_one_row(spark):
    cache = new_run_folder(spark, "test_counts")
    docs = spark.createDataFrame([(1, "one text")], "doc_id long, text string")
    first = _count(docs, cache)
    spark.read.parquet(cache).write.mode("append").partitionBy("tokenizer").parquet(cache)
    assert _count(docs, cache) == first and len(first) == 1


def test_no_documents_no_counts(spark):
    assert _count(spark.createDataFrame([], "doc_id long, text string"), new_run_folder(spark, "test_counts")) == []
