"""Near-duplicate documents by b-bit MinHash over word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit.llm.components import connected_components
from gambit.llm.text_batches import hash_words, mix, split_words, text_slices
from gambit.session import checkpoint_root

#: Minima per signature, and rows per band. A pair at similarity 0.8 misses all 24 bands of 4
#: with probability (1 - 0.8**4)**24, about 3 in a million.
PERMUTATIONS = 96
BAND_ROWS = 4
#: Low bits kept of each minimum. Two unrelated minima agree in them once in 2**LOW_BITS.
LOW_BITS = 2
#: An estimate this far below the threshold, five standard deviations, rules a pair out.
ESTIMATE_SLACK = 0.25
#: Documents compared with each other in one task.
BLOCK = 400
#: Members of a large cluster that all of its blocks see.
HUBS = 12
#: A cluster with more blocks' worth of documents than this outside its main component is compared band by band.
LOOSE = 12

_SEEDS = np.random.default_rng(1021).integers(1, 2**63, (2, PERMUTATIONS), dtype=np.uint64)
_FLIP, _ODD = _SEEDS[0][:, None], _SEEDS[1][:, None] | np.uint64(1)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles of ``width`` words.

    A-Z are lower-cased. A text of fewer words gives one shingle of all of them; a text
    without words gives none.
    """
    codes, offsets, words = split_words(pc.ascii_lower(texts))
    hashes = hash_words(words)[codes] if len(codes) else np.zeros(0, np.uint64)
    step = np.uint64(0x9E3779B97F4A7C15)
    rolled = hashes.copy()
    for k in range(1, width):
        rolled[: len(hashes) - k] = rolled[: len(hashes) - k] * step + hashes[k:]
    rolled = mix(rolled)
    for start, stop in zip(offsets[:-1], offsets[1:], strict=True):
        if stop - start >= width:
            yield np.unique(rolled[start : stop - width + 1])
        elif stop > start:
            yield np.array([xxhash.xxh3_64_intdigest(hashes[start:stop].tobytes())], np.uint64)
        else:
            yield np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Band keys, and the packed low bits of the minima, of one non-empty set."""
    minima = np.full(PERMUTATIONS, 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), 4096):
        minima = np.minimum(minima, ((shingles[None, start : start + 4096] ^ _FLIP) * _ODD).min(axis=1))
    minima ^= minima >> np.uint64(32)
    bands = [xxhash.xxh3_64_intdigest(b.tobytes(), seed=k) for k, b in enumerate(minima.reshape(-1, BAND_ROWS))]
    low = (minima & np.uint64(2**LOW_BITS - 1)).astype(np.uint8)
    planes = np.packbits([(low >> k) & 1 for k in range(LOW_BITS)], axis=1)
    return np.array(bands, np.uint64).view(np.int64), planes.tobytes()


def estimated_similarity(planes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one packed signature to others, corrected for chance agreement of low bits."""
    differ = np.bitwise_or.reduce((planes ^ others).reshape(len(others), LOW_BITS, -1), axis=1)
    agree = 1 - np.bitwise_count(differ).sum(axis=1) / PERMUTATIONS
    chance = 2.0**-LOW_BITS
    return (agree - chance) / (1 - chance)


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union, on the full sets."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    merged = np.concatenate([a, b])
    merged.sort(kind="stable")
    common = int(np.count_nonzero(merged[1:] == merged[:-1]))
    return 100 * common >= percent * (len(merged) - common)


def _links(nodes: list, sets: list[np.ndarray], planes: np.ndarray, percent: int, roots: list, asks: np.ndarray) -> list:
    """Links that join these documents; pairs that are joined already aren't compared again.

    ``roots`` names the component that each belongs to so far. Only documents marked in
    ``asks`` start a comparison.
    """
    above: dict = {}

    def find(x):
        while (up := above.get(x, x)) != x:
            above[x] = x = above.get(up, up)
        return x

    found = []
    floor = percent / 100 - ESTIMATE_SLACK
    for i in np.flatnonzero(asks):
        for j in np.flatnonzero(estimated_similarity(planes[i], planes) >= floor):
            a, b = find(roots[i]), find(roots[j])
            if a != b and _similar(sets[i], sets[j], percent):
                above[a] = b
                found.append((nodes[i], nodes[j]))
    return found


def near_duplicates(docs: DataFrame, words: int = 5, similarity_percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity at the threshold or above.

    ``docs`` needs ``doc_id`` and ``text``. One row per document: ``doc_id``, ``text_hash``
    (Spark's xxhash64 of the text), ``n_shingles``, ``component_id`` (the smallest doc_id
    that links lead to, its own included) and ``kept`` (one document of each component).

    * Documents with equal sets form a class, and one of them stands for it from there on.
    * Classes that share a band of minima fall into one cluster. Inside a cluster, the packed
      low bits of the minima rule out clearly different pairs, and full sets confirm the rest.
    * A cluster beyond ``BLOCK`` classes is compared block by block, with a few members that
      all blocks see. What that leaves outside the cluster's main component is then compared
      with all its other blocks, so no link between two components is lost and no task holds
      more than two blocks. Where most of a cluster is outside, as in a long chain of texts that
      share little, only documents with a common band are compared: the copies of a document
      then grow with its bands, not with the cluster.

    Null and empty texts, and texts of white space, have no shingles: each is kept and is its
    own component. Rows that repeat a doc_id are separate documents with equal component ids
    if their texts are linked; of fully equal rows one is kept. Rows without a doc_id take
    part, and their component is null only if it holds no doc_id at all.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sizes, keys, bands, planes = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), words):
                sizes.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                band, plane = signature(shingles) if len(shingles) else (None, None)
                bands.append(band)
                planes.append(plane)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(planes, pa.binary()),
                ],
                ["doc_id", "text_hash", "n_shingles", "node", "bands", "planes"],
            )

    signed = rows.mapInArrow(
        sign, "doc_id long, text_hash long, n_shingles long, node binary, bands array<long>, planes binary"
    ).checkpoint()
    classes = (
        signed.where("node IS NOT NULL")
        .groupBy("node")
        .agg(F.min("doc_id").alias("least_id"), F.min(F.struct("text_hash", "doc_id")).alias("source"))
    )

    # Classes that share a band, directly or over others, are one cluster.
    banded = signed.where("node IS NOT NULL").select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first <> last")
    clusters = connected_components(
        banded.join(shared, "band").select(F.col("node").alias("u"), F.col("first").alias("v"))
    ).withColumnRenamed("component", "cluster")
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("size"))
    members = clusters.join(sizes, "cluster").join(classes, "node").select(
        "cluster", "node", "blocks", "size", "source.text_hash", F.col("source.doc_id").alias("doc_id")
    )
    members = _with_sets(members, rows, words).checkpoint()

    own_block = F.pmod(F.xxhash64("node"), "blocks")
    is_hub = F.pmod(F.xxhash64("node", F.lit(1)), "size") < HUBS
    blocked = members.withColumn("root", F.col("node")).withColumn("asks", F.lit(True)).withColumn(
        "block", F.explode(F.when(is_hub, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own_block)))
    )
    links = _compare(blocked, ["cluster", "block"], similarity_percent).checkpoint()
    found = connected_components(links)

    # Of clusters with several blocks, what is outside the main component meets the other blocks.
    placed = (
        members.where("blocks > 1")
        .join(found, "node", "left")
        .select("cluster", "node", "shingles", "planes", F.coalesce("component", "node").alias("root"))
    )
    split = _outsiders(placed.select(F.col("cluster").alias("place"), "node", "root")).checkpoint()
    if not split.isEmpty():
        places = split.where(F.col("groups") <= LOOSE)
        loose = split.where(F.col("groups") > LOOSE).select("node", "root")
        if not loose.isEmpty():
            bands = loose.join(banded.join(shared, "band"), "node")
            places = places.union(_outsiders(bands.select(F.col("band").cast("string").cast("binary").alias("place"), "node", "root")))
        meetings = _meetings(places.join(placed.select("node", "shingles", "planes"), "node"))
        more = _compare(meetings, ["place", "group", "block"], similarity_percent)
        found = connected_components(links.union(more))

    placed = classes.join(found, "node", "left").select("node", "least_id", F.coalesce("component", "node").alias("root"))
    least = placed.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = placed.join(least, "root").select("node", "component_id")
    result = signed.select("doc_id", "text_hash", "n_shingles", "node").join(named, "node", "left")
    return result.select(
        "doc_id", "text_hash", "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))


def _outsiders(rows: DataFrame) -> DataFrame:
    """``(place, node, root)`` of the places that hold several components, with what their comparison takes.

    ``outside`` marks nodes that aren't in the place's largest component. ``blocks`` and ``groups`` are
    the numbers of parts into which all nodes of the place, and those outside, are dealt.
    """
    roots = rows.groupBy("place", "root").count()
    sizes = roots.groupBy("place").agg(
        F.max_by("root", F.struct("count", "root")).alias("main"), F.sum("count").alias("all"), F.max("count").alias("most")
    )
    parts = sizes.where("all > most").select(
        "place", "main", F.ceil(F.col("all") / BLOCK).alias("blocks"), F.ceil((F.col("all") - F.col("most")) / BLOCK).alias("groups")
    )
    return rows.join(parts, "place").select("place", "node", "root", (F.col("root") != F.col("main")).alias("outside"), "blocks", "groups")


def _meetings(rows: DataFrame) -> DataFrame:
    """Copies of the rows of ``_outsiders``, so that each node outside meets all others of its place in some task."""
    columns = ["place", "node", "root", "shingles", "planes"]
    group, block = F.pmod(F.xxhash64("node"), "groups"), F.pmod(F.xxhash64("node"), "blocks")
    asking = rows.where("outside").select(
        *columns, F.lit(True).alias("asks"), group.alias("group"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    )
    asked = rows.select(
        *columns, F.lit(False).alias("asks"), F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"), block.alias("block")
    )
    return asking.union(asked)


def _with_sets(members: DataFrame, rows: DataFrame, words: int) -> DataFrame:
    """Read the members' texts again and add their shingle sets and packed signatures."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = list(shingle_sets(batch.column("text"), words))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("cluster", "node", "blocks", "size")),
                 pa.array([s.tobytes() for s in sets], pa.binary()), pa.array([signature(s)[1] for s in sets], pa.binary())],
                ["cluster", "node", "blocks", "size", "shingles", "planes"],
            )

    keys = members.withColumn("doc_id", F.coalesce("doc_id", F.lit(-1)))
    texts = rows.withColumn("doc_id", F.coalesce("doc_id", F.lit(-1)))
    return (
        texts.join(keys, ["doc_id", "text_hash"])
        .select("cluster", "node", "blocks", "size", "text")
        .mapInArrow(build, "cluster binary, node binary, blocks long, size long, shingles binary, planes binary")
    )


def _compare(rows: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Links ``(u, v)`` found among the rows of each group."""

    def compare(group: pa.Table) -> pa.Table:
        nodes = group.column("node").to_pylist()
        sets = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
        planes = np.frombuffer(b"".join(group.column("planes").to_pylist()), np.uint8).reshape(len(nodes), -1)
        asks = group.column("asks").to_numpy()
        found = _links(nodes, sets, planes, percent, group.column("root").to_pylist(), asks)
        return pa.table({"u": pa.array([a for a, _ in found], pa.binary()), "v": pa.array([b for _, b in found], pa.binary())})

    return rows.select(*keys, "node", "root", "shingles", "planes", "asks").groupBy(*keys).applyInArrow(
        compare, "u binary, v binary"
    )
