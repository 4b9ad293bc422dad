"""Packing tokenized documents into training sequences of one length."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from gambit.llm.text_batches import text_slices
from gambit.llm.word_tokens import WordTokenizer

#: Text bytes tokenized at once; more of them share more words.
TOKENIZE_BYTES = 4 << 20
#: Tokens that one histogram covers at least, unless the task has fewer: about 500 sequences.
HISTOGRAM_TOKENS = 2 << 20


def pack_histogram(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths that fill sequences of ``capacity``, and how many sequences follow each.

    ``counts`` says how many pieces have each length. Lengths are placed longest first, each
    into the shortest patterns so far, whose counts are updated; if even the shortest has no
    room, a new pattern begins. The work depends on the number of lengths, not of pieces.
    """
    packs: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)  # by total length
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            total = min(packs, default=capacity)
            if total + length > capacity:
                packs[length].append(((length,), left))
                break
            pattern, count = packs[total].pop()
            placed = min(left, count)
            if count > placed:
                packs[total].append((pattern, count - placed))
            if not packs[total]:
                del packs[total]
            packs[total + length].append(((*pattern, length), placed))
            left -= placed
    return [entry for entries in packs.values() for entry in entries]


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The sequence and the offset of each piece, and the number of sequences."""
    wanted, sequences, offsets, used = [], [], [], 0
    for pattern, count in pack_histogram(Counter(lengths.tolist()), capacity):
        at = 0
        for length in pattern:
            wanted.append(np.full(count, length))
            sequences.append(np.arange(used, used + count))
            offsets.append(np.full(count, at))
            at += length
        used += count
    # The pattern slots of a length are as many as its pieces; they meet by their rank.
    slots = np.argsort(np.concatenate(wanted), kind="stable")
    pieces = np.argsort(lengths, kind="stable")
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    sequence[pieces] = np.concatenate(sequences)[slots]
    offset[pieces] = np.concatenate(offsets)[slots]
    return sequence, offset, used


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` (an integer) and ``text``. ``tokenizer_file`` defines a
    tokenizer that ignores white space; ``end_id`` follows the tokens of each document. A
    document beyond ``capacity`` is cut into full pieces and a rest. Returns a row per piece:
    ``doc_id``, ``start`` (tokens of the document before it), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (its place there, without gaps) and ``tokens`` (ids as
    little-endian unsigned 32-bit integers).

    Each task packs the documents it reads by their length histogram, about 500 sequences
    at a time, where padding is far below one percent already. So tokens are never shuffled
    or staged, and a hot length is no hot key. Sequence ids are unique but not consecutive.

    Null and empty texts are pieces of ``end_id`` alone. Rows without a doc_id and rows that
    repeat one are packed like all others; an empty table gives no pieces.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def cut(tokenizer: WordTokenizer, batch: pa.RecordBatch) -> pa.Table:
        ids, offsets = tokenizer.tokenize(batch.column("text"))
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        sizes = np.diff(offsets) + 1
        pieces = -(-sizes // capacity)
        owner = np.repeat(np.arange(len(sizes)), pieces)
        start = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
        length = np.minimum(capacity, sizes[owner] - start)
        ends = np.append(0, np.cumsum(length)) * 4
        tokens = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(owner), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
        names = ["doc_id", "start", "length", "doc_tokens", "tokens"]
        return pa.table([batch.column("doc_id").take(pa.array(owner)), start, length, sizes[owner], tokens], names=names)

    def packed(waiting: list[pa.Table], first: int) -> tuple[pa.Table, int]:
        table = pa.concat_tables(waiting)
        sequence, offset, used = place(table.column("length").to_numpy(), capacity)
        table = table.append_column("sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(offset))
        return table.take(pa.array(np.lexsort((offset, sequence)))), first + used

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(definition.value)
        first = TaskContext.get().partitionId() << 32
        waiting, tokens = [], 0
        for batch in text_slices(batches, limit=TOKENIZE_BYTES):
            waiting.append(cut(tokenizer, batch))
            tokens += int(waiting[-1].column("length").to_numpy().sum())
            if tokens >= HISTOGRAM_TOKENS:
                table, first = packed(waiting, first)
                yield from rows(table)
                waiting, tokens = [], 0
        if waiting:
            yield from rows(packed(waiting, first)[0])

    def rows(table: pa.Table) -> Iterator[pa.RecordBatch]:
        order = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"]
        for part in table.select(order).to_batches(max_chunksize=2000):
            yield part.set_column(6, "tokens", part.column("tokens").cast(pa.binary()))

    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"
    return docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text").mapInArrow(pack, schema)
