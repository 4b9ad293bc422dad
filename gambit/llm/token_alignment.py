"""Which tokens of two tokenizers stand for the same text, over a whole corpus."""

from __future__ import annotations

import functools
import pickle
import re
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gambit.llm.fragments import ID_LIMIT, NO_GROUPS, NO_TOKENS, Fragment, Tokens, close, close_rows, compose, fragment
from gambit.llm.key_totals import join_totals
from gambit.llm.spaced_text import Vocabulary, byte_vocabulary, piece_vocabulary, read_file, split_texts
from gambit.llm.text_batches import gather_ragged, text_slices
from gambit.session import stage

#: Text bytes handled at once.
ALIGN_BYTES = 3 << 19
#: Longer texts are cut into ranges of so many characters, which separate tasks align.
RANGE_CHARS = 1 << 16
#: Fragments that one step composes. No text has more than 2^15 such ranges, so two steps compose any.
FAN_IN = 1 << 8

#: Where a text may be cut before each tokenizer sees it: byte-level words take one space along,
#: and pieces may begin with several.
_CUTS = re.compile(r" (?=\S)"), re.compile(r"(?<=[^ ]) (?=.)", re.DOTALL)

ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, links array<long>"


def _align_texts(a: Vocabulary, b: Vocabulary, texts: pa.Array) -> pa.Table:
    """Counts, groups and links of whole texts; none for those that their tokens don't spell."""
    codes, offsets, found = split_texts(texts)
    (a_ids, a_ends, a_exact), (b_ids, b_ends, b_exact) = a.tokens(found), b.tokens(found)
    wrong = np.add.reduceat((~(a_exact & b_exact))[codes].astype(np.int64), offsets[:-1]) > 0
    used = ~wrong & (pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0)
    codes = codes[np.repeat(used, np.diff(offsets))]
    offsets = np.append(0, np.cumsum(np.where(used, np.diff(offsets), 0)))
    a_ids, a_ends = gather_ragged(a_ids, a_ends, codes)
    b_ids, b_ends = gather_ragged(b_ids, b_ends, codes)
    tokens = Tokens(a_ids, np.cumsum(a.sizes[a_ids]), b_ids, np.cumsum(b.sizes[b_ids]))
    a_offsets, b_offsets = a_ends[offsets], b_ends[offsets]
    table = close_rows(tokens, np.append(0, tokens.a_ends)[a_offsets[1:]])
    return table.append_column("n_a", pa.array(np.diff(a_offsets))).append_column("n_b", pa.array(np.diff(b_offsets)))


def _cut_points(text: str, cut: re.Pattern, step: int) -> list[int]:
    """Where the ranges of a text begin: at the first possible cut from each multiple of ``step`` on."""
    starts = [0]
    for edge in range(step, len(text), step):
        if starts[-1] < edge:
            match = cut.search(text, edge)
            starts.append(match.start() if match else len(text))
        else:
            starts.append(starts[-1])
    return [*starts, len(text)]


def _range_tokens(vocabulary: Vocabulary, text: str | None, first: int, begins: bool) -> tuple[np.ndarray, np.ndarray, bool]:
    """Ids and ends of a range that starts at byte ``first`` of the text with a space before it."""
    if not text:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), True
    solid = text if begins else text[1:]
    ids = vocabulary.encode_texts([solid])[0]
    exact = b"".join(map(vocabulary.token_bytes.__getitem__, ids.tolist())) == b" " + solid.encode()
    return ids.astype(np.int64), first + np.cumsum(vocabulary.sizes[ids]), exact


def _finished(whole: Fragment) -> dict:
    """The result of a fragment that is a whole text."""
    if not whole.exact:
        return {"n_a": 0, "n_b": 0, "n_groups": 0, "groups": "", "pairs": [], "links": []}
    closed = (close(whole.prefix) if whole.met else NO_GROUPS) + whole.closed
    return {
        "n_a": whole.n_a, "n_b": whole.n_b, "n_groups": closed.n_groups, "groups": ";".join(closed.groups),
        "pairs": closed.pairs, "links": closed.links,
    }


def align_documents(docs: DataFrame, byte_file: str, piece_file: str, range_chars: int = RANGE_CHARS) -> DataFrame:
    """Align the tokens that a byte-level tokenizer (a) and a piece tokenizer (b) make of each text.

    ``docs`` needs ``doc_id`` (an integer) and ``text``. Both tokenizers see the text with a
    space before it, and special tokens in it are ordinary text. Byte offsets at which tokens
    of both end cut them into groups; all tokens of a group are linked with each other.

    Returns for each row ``row`` (a number of its own), ``doc_id``, ``n_a``, ``n_b``,
    ``n_groups``, ``groups`` (``a1,a2|b1;a3|b2,b3``), and each linked pair of ids once, as
    ``a * 2^20 + b`` in ``pairs`` and the number of its links in ``links``. Null and empty
    texts, and texts that the tokens of either tokenizer don't give back byte by byte, have no
    tokens. Repeated rows stay apart. ``row`` is stable only once the result is stored.

    Texts longer than ``range_chars`` characters are cut into ranges, for each tokenizer where it can be
    cut. Separate tasks turn the ranges into fragments, which a tree of tasks composes.
    """
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast((read_file(byte_file).decode(), read_file(piece_file)))

    def vocabularies() -> tuple[Vocabulary, Vocabulary]:
        return byte_vocabulary(files.value[0]), piece_vocabulary(files.value[1])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in text_slices(batches, limit=ALIGN_BYTES):
            table = _align_texts(*vocabularies(), batch.column("text"))
            table = table.append_column("doc_id", batch.column("doc_id")).append_column("row", pa.array(row + np.arange(batch.num_rows)))
            row += batch.num_rows
            yield from table.select([f.split()[0] for f in ALIGNED.split(", ")]).to_batches(max_chunksize=1000)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = (TaskContext.get().partitionId() << 33) + (1 << 32)
        for batch in text_slices(batches, limit=1):
            text = batch.column("text")[0].as_py()
            points = [_cut_points(text, c, range_chars) for c in _CUTS]
            parts = [[text[s:e] for s, e in zip(p[:-1], p[1:], strict=True)] for p in points]
            # The space before the text shifts every later byte by one.
            firsts = [np.cumsum([0, *(len(t.encode()) + (k == 0) for k, t in enumerate(p))])[:-1] for p in parts]
            n = len(parts[0])
            columns = [np.full(n, row), batch.column("doc_id").take(pa.array([0] * n)), np.arange(n), parts[0], firsts[0], parts[1], firsts[1]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "doc_id", "part", "a", "a_first", "b", "b_first"])
            row += 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for r in batch.to_pylist():
                a, a_ends, a_exact = _range_tokens(vocabularies()[0], r["a"], r["a_first"], r["part"] == 0)
                b, b_ends, b_exact = _range_tokens(vocabularies()[1], r["b"], r["b_first"], r["part"] == 0)
                exact = a_exact and b_exact
                found.append(pickle.dumps(replace(fragment(Tokens(a, a_ends, b, b_ends) if exact else NO_TOKENS), exact=exact)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row", "doc_id", "part")), pa.array(found, pa.binary())], ["row", "doc_id", "part", "fragment"])

    def join(key: tuple, parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("part")
        whole = functools.reduce(compose, map(pickle.loads, parts.column("fragment").to_pylist()))
        return pa.table({"row": [key[0].as_py()], "doc_id": parts.column("doc_id")[:1], "part": [key[1].as_py()], "fragment": [pickle.dumps(whole)]})

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), *((c, pa.int64()) for c in ("n_a", "n_b", "n_groups")),
                            ("groups", pa.string()), ("pairs", pa.list_(pa.int64())), ("links", pa.list_(pa.int64()))])
        for batch in batches:
            for r in batch.to_pylist():
                yield pa.RecordBatch.from_pylist([{"row": r["row"], "doc_id": r["doc_id"]} | _finished(pickle.loads(r["fragment"]))], schema)

    texts = docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text")
    is_long = F.coalesce(F.length("text") > range_chars, F.lit(False))
    ranges = "row long, doc_id long, part long, a string, a_first long, b string, b_first long"
    fragments = texts.where(is_long).mapInArrow(cut, ranges).repartition("row", "part").mapInArrow(read, "row long, doc_id long, part long, fragment binary")
    for _ in range(2):
        fragments = fragments.groupBy("row", F.floor(F.col("part") / FAN_IN)).applyInArrow(join, fragments.schema)
    return texts.where(~is_long).mapInArrow(align, ALIGNED).union(fragments.mapInArrow(finish, ALIGNED))


def rate_links(aligned: DataFrame) -> DataFrame:
    """Add to stored alignments how common their links are: ``n_links``, ``n_best``, ``count_sum``.

    The count of a pair of ids is the number of rows that have it linked. ``count_sum`` is the
    sum of these counts over all links of a row, and ``n_best`` the number of links whose
    pair has the highest count of all pairs with the same first id. ``aligned`` needs the
    columns ``row``, ``pairs`` and ``links`` of ``align_documents``, and must be read from a table.
    """
    linked = aligned.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("at")).select("row", "at.pairs", "at.links")
    counts = aligned.select(F.explode("pairs").alias("pairs")).groupBy("pairs").agg(F.count("*").alias("n_rows"))
    same_first = Window.partitionBy(F.floor(F.col("pairs") / ID_LIMIT))
    counts = stage(counts.withColumn("best", F.col("n_rows") == F.max("n_rows").over(same_first)), "pair_counts")
    rated = join_totals(linked, counts, "pairs", "n_rows").groupBy("row").agg(
        F.sum("links").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("links") * F.col("n_rows")).alias("count_sum"),
    )
    return aligned.join(rated, "row", "left").na.fill(0, ["n_links", "n_best", "count_sum"])
