"""Token alignment against a plain walk over the libraries' own tokens."""

from __future__ import annotations

import functools
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gambit.llm.fragments import Tokens, close, compose, fragment
from gambit.llm.key_totals import join_totals
from gambit.llm.spaced_text import byte_vocabulary, piece_vocabulary, read_file
from gambit.llm.token_alignment import align_documents, rate_links
from gambit.session import stage

BYTE_FILE, PIECE_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
SIGNS = ["a", "b", " ", " ", "  ", "    ", "\n", "\t", "é", "日", "本", "　", "\x1c", "\xa0", "<s>", "<|endoftext|>", "1", ".", "'s", "😀", "the", "ing"]


@pytest.fixture(scope="module")
def vocabularies():
    return byte_vocabulary(read_file(BYTE_FILE).decode()), piece_vocabulary(read_file(PIECE_FILE))


def _mixed_texts(n, longest, seed):
    """Made-up texts of letters, signs and white space that tokenizers treat apart."""
    draw = random.Random(seed)
    return ["".join(draw.choices(SIGNS, k=draw.randint(1, longest))) for _ in range(n)]


def _walk(vocabularies, text):
    """Groups of a text, byte by byte, as lists of a and b ids."""
    spelled = b" " + (text or "").encode()
    sides = []
    for v in vocabularies:
        ids = v.encode([text])[0] if text else []
        if b"".join(v.token_bytes[i] for i in ids) != spelled:
            return []
        sides.append(dict(zip(np.cumsum([len(v.token_bytes[i]) for i in ids]).tolist(), ids, strict=True)))
    groups, open_group = [], ([], [])
    for end in sorted(sides[0].keys() | sides[1].keys()):
        for side, found in zip(sides, open_group, strict=True):
            if end in side:
                found.append(side[end])
        if end in sides[0] and end in sides[1]:
            groups.append(open_group)
            open_group = ([], [])
    return groups


def _expected(vocabularies, texts):
    walked = [_walk(vocabularies, t) for t in texts]
    links = [Counter((a, b) for g in groups for a in g[0] for b in g[1]) for groups in walked]
    counts = Counter(pair for found in links for pair in found)
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    for groups, found in zip(walked, links, strict=True):
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        yield (
            sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(found.values()),
            sum(n for (a, b), n in found.items() if counts[a, b] == best[a]), sum(n * counts[p] for p, n in found.items()), text,
        )


def test_stretches_have_the_tokens_of_whole_texts(vocabularies):
    texts = _mixed_texts(3000, 30, seed=1)
    for v in vocabularies:
        assert [t.tolist() for t in v.encode_texts(texts)] == v.encode(texts)


@pytest.mark.parametrize("range_chars", [1 << 16, 40])
def test_alignment_equals_a_walk_over_the_bytes(spark, vocabularies, range_chars):
    texts = [None, "", " ", "  ", "x", "a ▁ b", "x" * 300, "Ihr Haus steht.\nDort  drüben", *_mixed_texts(300, 200, seed=2)]
    texts += texts[-20:]
    docs = spark.createDataFrame([(None if i == 9 else i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, row int").repartition(3)
    stored = stage(align_documents(docs, BYTE_FILE, PIECE_FILE, range_chars), "aligned")
    assert stored.select("row").distinct().count() == len(texts)
    rows = {r.doc_id: tuple(r)[1:] for r in rate_links(stored).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups").collect()}
    for i, expected in enumerate(_expected(vocabularies, texts)):
        assert rows[None if i == 9 else i] == expected, texts[i]


def test_no_documents_no_alignments(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert rate_links(stage(align_documents(docs, BYTE_FILE, PIECE_FILE), "aligned")).count() == 0


def test_fragments_compose_in_any_grouping(vocabularies):
    draw = random.Random(3)
    for text in _mixed_texts(200, 60, seed=4):
        sides = [v.encode_texts([text])[0] for v in vocabularies]
        ends = [np.cumsum(v.sizes[ids]) for v, ids in zip(vocabularies, sides, strict=True)]
        tokens = Tokens(sides[0], ends[0], sides[1], ends[1])
        # Each side is cut at places of its own, near the same bytes.
        cuts = [np.sort(np.array(draw.choices(range(len(e) + 1), k=4))) for e in ends]
        edges = [[0, *c, len(e)] for c, e in zip(cuts, ends, strict=True)]
        parts = []
        for k in range(5):
            (a0, a1), (b0, b1) = (e[k : k + 2] for e in edges)
            parts.append(fragment(Tokens(sides[0][a0:a1], ends[0][a0:a1], sides[1][b0:b1], ends[1][b0:b1])))
        left = functools.reduce(compose, parts)
        right = functools.reduce(lambda done, part: compose(part, done), reversed(parts))
        whole = close(tokens)
        for found in (left, right):
            closed = close(found.prefix) + found.closed
            assert ";".join(closed.groups) == ";".join(whole.groups) and closed.n_groups == whole.n_groups
            assert dict(zip(closed.pairs, closed.links)) == dict(zip(whole.pairs, whole.links))


def test_pairs_of_a_large_group_are_counted_by_id():
    a, b = np.array([7, 8] * 150), np.array([5] * 200)
    found = close(Tokens(a, np.append(np.arange(1, 300), 900), b, np.append(np.arange(400, 599), 900)))
    assert dict(zip(found.pairs.tolist(), found.links.tolist())) == {7 << 20 | 5: 30000, 8 << 20 | 5: 30000}


def test_totals_join_common_and_rare_keys(spark):
    rows = spark.createDataFrame([(k,) for k in [1] * 50 + [2] * 30 + list(range(3, 23))], "key long")
    totals = rows.groupBy("key").agg(F.count("*").alias("n"))
    found = join_totals(rows, totals, "key", "n", frequent=10)
    assert found.groupBy("key", "n").count().where("n <> count").count() == 0 and found.count() == 100
