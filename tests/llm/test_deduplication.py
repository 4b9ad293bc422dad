"""Exact, near and passage deduplication against brute force. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from gambit.llm import near_duplicates as near
from gambit.llm import repeated_passages as passages
from gambit.llm.components import connected_components
from gambit.llm.exact_duplicates import drop_exact_duplicates, mark_exact_duplicates
from gambit.llm.suffix_sort import repeated_suffixes

SCHEMA = "doc_id long, text string, group string, kept string"


def _docs(spark, rows):
    """Documents with columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "g", "k") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def words():
    draw = random.Random(7)
    return ["".join(draw.choices("abcdefgh", k=draw.randint(2, 9))) for _ in range(4000)]


def test_equal_texts_keep_the_longest(spark):
    rows = [(4, "a b"), (2, "ab"), (3, "a  b"), (1, "a\tb "), (5, None), (6, " \n"), (7, "x"), (None, "x"), (8, "A b")]
    found = {r.doc_id: r for r in mark_exact_duplicates(_docs(spark, rows)).collect()}
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in found.items()} == {
        1: (1, 4, True), 2: (1, 4, False), 3: (1, 4, False), 4: (1, 4, False), 5: (6, 2, False), 6: (6, 2, True),
        7: (7, 2, True), None: (7, 2, False), 8: (8, 1, True),
    }
    assert found[2].text_sha256 == hashlib.sha256(b"ab").hexdigest()
    kept = drop_exact_duplicates(_docs(spark, [*rows, (1, "a\tb ")]))
    assert kept.columns == ["doc_id", "text", "group", "kept"]
    assert sorted(r.doc_id for r in kept.collect()) == [1, 6, 7, 8]
    assert mark_exact_duplicates(_docs(spark, [])).count() == 0


def test_dropping_copies_leaves_other_columns_as_they_are(spark):
    names = ["_length", "_word", "_digest", "_best", "document", "a.b"]
    rows = [(i, t, *(f"{n}{i}" for n in names)) for i, t in enumerate(["x", "x ", "y", None])]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == rows[1:]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(50)] + [(1000, k) for k in range(1001, 1100)] + [(7, 7), (2000, 2001), (2001, 2000)]
    found = dict(connected_components(spark.createDataFrame(edges, "u long, v long")).collect())
    assert found == {i: 0 for i in range(51)} | {i: 1000 for i in range(1000, 1100)} | {2000: 2000, 2001: 2000}


def test_components_run_no_joins_in_coalesced_tasks(spark, monkeypatch):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)], "u long, v long")
    frame, plans = type(edges), []
    coalesce = frame.coalesce

    def noted(self, tasks):
        plans.append(self._jdf.queryExecution().analyzed().toString())
        return coalesce(self, tasks)

    monkeypatch.setattr(frame, "coalesce", noted)
    assert {r.component for r in connected_components(edges).collect()} == {0}
    assert not [p for p in plans if "Join" in p or "Aggregate" in p]


def _brute_components(rows, width):
    """Links between all pairs of shingle sets at a similarity of 0.8, followed to their ends."""
    sets, root = {}, {i: i for i, _ in rows}
    for i, text in rows:
        found = re.findall(r"[^ \t-\r]+", (text or "").lower())
        sets[i] = {tuple(found[k : k + width]) for k in range(max(1, len(found) - width + 1))} if found else set()
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if root[a] < root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[b], changed = root[a], True
    return sets, root


@pytest.mark.parametrize(("block", "loose"), [(400, 12), (10, 12), (10, 0)])
def test_near_duplicates_match_all_pairs(spark, words, monkeypatch, block, loose):
    monkeypatch.setattr(near, "BLOCK", block)
    monkeypatch.setattr(near, "LOOSE", loose)
    monkeypatch.setattr(near, "HUBS", 2)
    draw = random.Random(3)
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one two"), (4, "One TWO"), (5, "one"), (6, " ".join(words))]
    base = words[:120]
    for i in range(10, 70):  # edited copies: many pairs are just below or above the threshold
        text = list(base)
        for _ in range(draw.randint(0, 4)):
            text[draw.randrange(len(text))] = draw.choice(words)
        rows.append((i, " ".join(text)))
    sets, root = _brute_components(rows, 4)
    found = near.near_duplicates(_docs(spark, rows), words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), root[i], root[i] == i) for i, _ in rows
    }


def test_copies_of_a_long_chain_grow_with_its_length(spark, words, monkeypatch):
    """Each text shares most words with the next, but too few to be linked."""
    monkeypatch.setattr(near, "BLOCK", 10)
    monkeypatch.setattr(near, "HUBS", 1)
    monkeypatch.setattr(near, "LOOSE", 2)
    compare, copies = near._compare, []

    def counted(rows, keys, percent):
        copies.append(rows.count())
        return compare(rows, keys, percent)

    monkeypatch.setattr(near, "_compare", counted)
    totals = []
    for length in (150, 300):
        copies.clear()
        rows = [(i, " ".join(words[10 * i : 10 * i + 75])) for i in range(length)]
        found = near.near_duplicates(_docs(spark, rows), words=4).collect()
        assert all(r.component_id == r.doc_id for r in found)
        assert len(copies) == 2
        totals.append(sum(copies))
    assert totals[1] < 2.5 * totals[0]


def test_suffixes_match_a_set_of_seen_strings():
    draw = random.Random(5)
    for letters in ("a", "ab", "abc"):
        text = "".join(draw.choices(letters, k=400)) * 2 + "".join(draw.choices(letters, k=200))
        starts = sorted(draw.sample(range(len(text) - 99), 600))
        seen, expected = set(), []
        for s in starts:
            expected.append(text[s : s + 100] in seen)
            seen.add(text[s : s + 100])
        import numpy as np

        assert repeated_suffixes(text.encode(), np.array(starts), 100).tolist() == expected


@pytest.mark.parametrize("stretches", [1 << 15, 3])
def test_repeated_passages_match_a_sequential_scan(spark, words, monkeypatch, stretches):
    monkeypatch.setattr(passages, "GROUP_BYTES", 4000)
    monkeypatch.setattr(passages, "STRETCHES_PER_BLOCK", stretches)
    shared = " ".join(words[:60]) + " é日本"
    rows = [(9, None), (8, ""), (7, "short"), (6, "z" * 350), (5, shared)]
    rows += [(20 + i, " ".join(words[70 + 40 * i : 100 + 40 * i]) + shared[i:] + words[i]) for i in range(20)]
    rows += [(20, rows[5][1])]
    found = passages.without_repeats(_docs(spark, rows)).collect()
    seen, expected = set(), []
    for i, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        expected.append((i, len(data), sum(gone), len([s for s in bytes(gone).split(b"\0") if s]), kept))
    assert sorted((r.document.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == sorted(expected)
    assert found[0].document.kept == "k"
    assert passages.without_repeats(_docs(spark, [])).select(F.sum("n_bytes")).first()[0] is None


def test_a_passage_in_very_many_documents_fills_no_block(spark, words, monkeypatch):
    monkeypatch.setattr(passages, "GROUP_BYTES", 20_000)
    monkeypatch.setattr(passages, "STRETCHES_PER_BLOCK", 50)
    most = 60_000

    def sort_small_block(text, suffixes, depth):
        if len(text) > most:
            raise ValueError(f"a block holds {len(text)} bytes")
        return repeated_suffixes(text, suffixes, depth)

    monkeypatch.setattr(passages, "repeated_suffixes", sort_small_block)
    shared = " ".join(words[:40])
    rows = [(i, f"{words[i]} {words[i + 1]} {shared} {words[i + 2]} {words[i + 3]} {words[i + 4]}") for i in range(1000)]
    found = passages.without_repeats(_docs(spark, rows)).collect()
    assert sum(r.n_removed >= len(shared) for r in found) == 999


def test_finding_anchors_needs_no_arrays_as_long_as_the_text():
    text = np.random.default_rng(5).integers(97, 123, 24 << 20, np.uint8)
    ends = np.arange(1, 25) << 20
    tracemalloc.start()
    windows = sum(int(runs.lengths.sum()) for runs in passages._anchor_runs(text, ends, 100))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert windows == 24 * ((1 << 20) - 99)
    assert peak < 4 * len(text)
