"""Removing passages that occurred earlier in the corpus, by blockwise suffix sorting."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gambit.llm.suffix_sort import repeated_suffixes
from gambit.llm.text_batches import mix, release_memory

#: Bytes of the anchor strings. Every window has one, the string with the least hash in it,
#: so equal windows have equal anchors.
ANCHOR = 24
#: Window starts that are hashed at once.
CHUNK = 1 << 19
#: Text bytes that one task holds, about.
GROUP_BYTES = 8 << 20
#: Suffix blocks for each group of documents.
BLOCKS_PER_GROUP = 8
#: Stretches around one anchor that go to one block; beyond, each window is dealt by its own bytes.
STRETCHES_PER_BLOCK = 1 << 15

_BASE = 0xD6E8FEB86659FD93


class Runs(NamedTuple):
    """Stretches of window starts that share an anchor."""

    starts: np.ndarray
    lengths: np.ndarray
    anchor_hashes: np.ndarray
    anchor_at: np.ndarray


def _anchor_runs(text: np.ndarray, ends: np.ndarray, window: int) -> Iterator[Runs]:
    """The runs of all windows inside documents that end at ``ends`` in the joined text."""
    last = len(text) - window + 1
    for begin in range(0, last, CHUNK):
        stop = min(begin + CHUNK, last)
        inside = np.ones(stop - begin, bool)
        for end in ends[np.searchsorted(ends, begin, side="right") : np.searchsorted(ends, stop + window - 1)]:
            inside[max(0, end - window + 1 - begin) : end - begin] = False  # these would run into the next document
        hashes = text[begin : stop + window - 1].astype(np.uint64) + np.uint64(1)
        width, done, whole = 1, 0, None
        while width <= ANCHOR:  # a hash of ANCHOR bytes from hashes of 1, 2, 4 ... bytes
            if ANCHOR & width:
                power = np.uint64(pow(_BASE, width, 1 << 64))
                whole = hashes if whole is None else whole[: len(hashes) - done] * power + hashes[done:][: len(whole)]
                done += width
            hashes = hashes[:-width] * np.uint64(pow(_BASE, width, 1 << 64)) + hashes[width:]
            width *= 2
        whole = mix(whole)
        span = window - ANCHOR + 1
        place = np.uint64((1 << 21) - 1)
        least = (whole & ~place) | np.arange(len(whole), dtype=np.uint64)
        width = 1
        while width * 2 <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[: stop - begin], least[span - width :][: stop - begin])
        ok = np.flatnonzero(inside)
        if not len(ok):
            continue
        at = (least[ok] & place).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (ok[1:] != ok[:-1] + 1)]))
        yield Runs(ok[first] + begin, np.diff(np.append(first, len(ok))), whole[at[first]], at[first] + begin)


class _Group:
    """The documents of one group in a fixed order, joined."""

    def __init__(self, table: pa.Table):
        release_memory()  # of the group before
        order = pc.sort_indices(table, [("position", "ascending"), ("text_hash", "ascending")], null_placement="at_start")
        self.table = table.drop_columns("text").take(order)
        texts = pc.fill_null(table.column("text"), "").cast(pa.binary()).to_pylist()
        self.texts = [texts[k] for k in order.to_pylist()]
        self.ends = np.cumsum([len(t) for t in self.texts], dtype=np.int64)
        self.begins = self.ends - np.array([len(t) for t in self.texts], np.int64)
        self.joined = b"".join(self.texts)
        self.bytes = np.frombuffer(self.joined, np.uint8)


def without_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove each byte of a text that lies in a string of ``min_bytes`` which also starts earlier.

    ``docs`` needs ``doc_id`` (an integer, the order of the corpus) and ``text``. Strings are
    UTF-8 bytes, don't cross documents, and are judged on the input, not on what is left.
    Returns a row per document: ``document`` (a struct of the input's columns but ``text``),
    ``n_bytes``, ``n_removed``, ``n_spans`` (separate removed stretches) and ``kept``
    (the remaining bytes; a cut may fall inside a character).

    1. Documents are dealt into groups. Each window of ``min_bytes`` has an anchor, and
       anchors that occur once in the corpus are left out: their windows can't repeat.
    2. The remaining windows, cut where their anchor changes, are dealt into suffix blocks by
       a string that all of them contain, so equal windows meet. A group sends a stretch of
       text once, and marks its own later copies itself, so a passage that very many documents
       share reaches a block at most once from each group. At the edge of such a passage the
       windows share an anchor but differ in each document; those of an anchor with more than
       ``STRETCHES_PER_BLOCK`` stretches are dealt one by one, by all of their bytes.
    3. Each block sorts its suffixes, with a difference cover for long ties, and reports the
       windows that occurred earlier; these return to their documents' groups.

    The three steps read one shuffle of the documents. Null texts count as empty. Rows
    without a doc_id count as earliest; rows that repeat a doc_id are separate documents in an
    order by the hash of their text. Texts shorter than ``min_bytes`` stay as they are.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, -(-total // GROUP_BYTES))
    blocks = groups * BLOCKS_PER_GROUP
    rest = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = docs.select(
        F.struct(*rest).alias("document"), F.col("doc_id").cast("long").alias("position"),
        F.xxhash64("text").alias("text_hash"), "text",
    ).withColumn("group", F.pmod(F.xxhash64("position", "text_hash"), F.lit(groups)))

    def anchors(table: pa.Table) -> pa.Table:
        group = _Group(table)
        found = [r.anchor_hashes[np.append(True, r.anchor_at[1:] != r.anchor_at[:-1])] for r in _anchor_runs(group.bytes, group.ends, min_bytes)]
        values, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
        number = table.column("group")[0].as_py()
        return pa.table({"group": np.full(len(values), number), "anchor": values.view(np.int64), "found": counts})

    def stretches(table: pa.Table, repeated: pa.Table) -> pa.Table:
        fields = [*((c, pa.int64()) for c in ("block", "group", "position", "document", "start", "windows")), ("stretch", pa.binary())]
        schema = pa.schema(fields)
        parts = [schema.empty_table()]
        if table.num_rows and repeated.num_rows:
            group, number = _Group(table), table.column("group")[0].as_py()
            positions = group.table.column("position").to_pylist()
            wanted = np.sort(repeated.column("anchor").to_numpy()).view(np.int64)
            crowded = set(repeated.filter(repeated.column("crowded")).column("anchor").to_pylist())
            sent: set[bytes] = set()

            def send(owner: int, start: int, length: int, anchor: int, alone: bool) -> None:
                """Deal a stretch of windows to a block, or only its place if this group has sent the same before."""
                stretch = group.joined[start : start + length + min_bytes - 1]
                key = xxhash.xxh3_128_digest(stretch)
                known = key in sent
                sent.add(key)
                if alone and length > 1 and not known:
                    for at in range(start, start + length):
                        send(owner, at, 1, anchor, alone)
                    return
                shared = stretch if alone else group.joined[anchor : anchor + ANCHOR]
                out["block"].append((number * BLOCKS_PER_GROUP + length if known else xxhash.xxh3_64_intdigest(shared)) % blocks)
                out["group"].append(number)
                out["position"].append(positions[owner])
                out["document"].append(owner)
                out["start"].append(start - int(group.begins[owner]))
                out["windows"].append(length)
                out["stretch"].append(None if known else stretch)

            for runs in _anchor_runs(group.bytes, group.ends, min_bytes):
                out = {name: [] for name in schema.names}
                hashes = runs.anchor_hashes.view(np.int64)
                found = np.searchsorted(wanted, hashes)
                picked = np.flatnonzero(wanted[np.minimum(found, len(wanted) - 1)] == hashes)
                owners = np.searchsorted(group.ends, runs.starts[picked], side="right")
                for start, length, anchor, value, owner in zip(
                    runs.starts[picked].tolist(), runs.lengths[picked].tolist(), runs.anchor_at[picked].tolist(),
                    hashes[picked].tolist(), owners.tolist(), strict=True,
                ):
                    send(owner, start, length, anchor, value in crowded)
                parts.append(pa.table(out, schema=schema))  # far smaller than the lists
        return pa.concat_tables(parts)

    def earlier(table: pa.Table) -> pa.Table:
        release_memory()  # of the block before
        known = table.filter(pc.is_null(table.column("stretch")))
        table = table.filter(pc.is_valid(table.column("stretch")))
        keys = [(c, "ascending") for c in ("position", "group", "document", "start")]
        table = table.take(pc.sort_indices(table, keys, null_placement="at_start"))
        texts = table.column("stretch").to_pylist()
        windows = table.column("windows").to_numpy()
        begins = np.concatenate([[0], np.cumsum([len(t) for t in texts])])[:-1].astype(np.int64)
        firsts = np.concatenate([[0], np.cumsum(windows)]).astype(np.int64)
        owner = np.repeat(np.arange(len(texts)), windows)
        offset = np.arange(firsts[-1]) - firsts[owner]
        hit = np.flatnonzero(repeated_suffixes(b"".join(texts), begins[owner] + offset, min_bytes))
        new = np.flatnonzero(np.append(True, (np.diff(hit) != 1) | (np.diff(owner[hit]) != 0))[: len(hit)])
        rows = owner[hit[new]]
        found = pa.table({
            "group": table.column("group").to_numpy()[rows], "document": table.column("document").to_numpy()[rows],
            "start": table.column("start").to_numpy()[rows] + offset[hit[new]], "windows": np.diff(np.append(new, len(hit))),
        })
        return pa.concat_tables([found, known.select(["group", "document", "start", "windows"])])

    def cut(table: pa.Table, repeats: pa.Table) -> pa.Table:
        group = _Group(table)
        change = np.zeros(len(group.joined) + 1, np.int32)
        begins = group.begins[repeats.column("document").to_numpy()] + repeats.column("start").to_numpy()
        np.add.at(change, begins, 1)
        np.add.at(change, begins + repeats.column("windows").to_numpy() + min_bytes - 1, -1)
        removed = np.cumsum(change, out=change)[:-1] > 0
        kept, n_removed, n_spans = [], [], []
        for text, begin, end in zip(group.texts, group.begins, group.ends, strict=True):
            here = removed[begin:end]
            n_removed.append(int(np.count_nonzero(here)))
            n_spans.append(int(np.count_nonzero(here[1:] & ~here[:-1]) + here[0]) if n_removed[-1] else 0)
            kept.append(group.bytes[begin:end][~here].tobytes() if n_removed[-1] else text)
        columns = [group.table.column("document"), pa.array(group.ends - group.begins), pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64()), pa.array(kept, pa.binary())]
        return pa.table(columns, names=["document", "n_bytes", "n_removed", "n_spans", "kept"])

    grouped = rows.groupBy("group")
    seen = grouped.applyInArrow(anchors, "group long, anchor long, found long")
    repeated = (
        seen.withColumn("total", F.sum("found").over(Window.partitionBy("anchor")))
        .where("total > 1")
        .select("group", "anchor", (F.col("total") > STRETCHES_PER_BLOCK).alias("crowded"))
    )
    sent = grouped.cogroup(repeated.groupBy("group")).applyInArrow(
        stretches, "block long, group long, position long, document long, start long, windows long, stretch binary"
    )
    repeats = sent.groupBy("block").applyInArrow(earlier, "group long, document long, start long, windows long")
    schema = T.StructType([rows.schema["document"]]).add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    return grouped.cogroup(repeats.groupBy("group")).applyInArrow(cut, schema.add("kept", "binary"))
