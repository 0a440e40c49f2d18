"""Groups of near-duplicate documents: circulant MinHash, banding, and exact set comparison.

The similarity of two texts is the Jaccard similarity of their sets of five-word shingles
(words are runs without ASCII white space, A-Z read as a-z; a text of fewer words has one
shingle, all its words). All MinHash coordinates come from two permutations of the ring of
32-bit numbers: one scatters the shingles, and coordinate k is the smallest value of the
other after moving the scattered shingles k steps around the ring. Bands of coordinates
only propose groups. Whether two texts are linked is decided on their full sets.

Groups of copies may hold a large part of the corpus. Equal sets are collapsed first. The
texts of a proposed group are then compared in blocks of bounded size, each new member of
a component only with texts that have no component yet, so copies are not expanded into
all their pairs. Blocks of one group are joined through a shared anchor block; after that
only texts outside the group's largest component still have to visit every block. Within a
block, texts are compared only if they share one of their rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm import text as T
from kestrel.llm.components import connected_components
from kestrel.llm.staging import spare_names, staged

BANDS, BAND_ROWS = 32, 8       # a pair at 0.85 is proposed with probability 0.99996, one at 0.5 with 0.12
BLOCK_SHINGLES = 2_000_000     # shingles compared in one piece of work: 16 MB
BLOCK_TEXTS = 1_000

_RING_STEP = np.uint32(0x61C88647)


def _coordinates(values: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """``n`` MinHash coordinates for each text with shingles, one row per coordinate."""
    full = rows[:-1][np.diff(rows) > 0]
    scattered = (T.mix(values) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((n, len(full)), dtype=np.uint32)
    shifted, other = np.empty_like(scattered), np.empty_like(scattered)
    for k in range(n):
        np.add(scattered, np.uint32((k * int(_RING_STEP)) & 0xFFFFFFFF), out=shifted)
        np.right_shift(shifted, np.uint32(15), out=other)
        np.bitwise_xor(shifted, other, out=shifted)
        np.multiply(shifted, np.uint32(0x2C1B3C6D), out=shifted)
        np.right_shift(shifted, np.uint32(12), out=other)
        np.bitwise_xor(shifted, other, out=shifted)
        np.multiply(shifted, np.uint32(0x297A2D39), out=shifted)
        np.minimum.reduceat(shifted, full, out=out[k])
    return out


def _band_keys(coordinates: np.ndarray, bands: int) -> np.ndarray:
    per_band = coordinates.reshape(bands, -1, coordinates.shape[1]).astype(np.uint64)
    keys = np.repeat(np.arange(bands, dtype=np.uint64)[:, None], coordinates.shape[1], axis=1)
    for i in range(per_band.shape[1]):
        keys = T.mix(keys * np.uint64(T._STEP) + per_band[:, i])
    return keys.T


def _sketcher(bands: int, band_rows: int, shingle: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, words in T.slices(batch.column("text"), T.SPACED):
                values, rows = T.distinct_sets(*T.shingles(words, shingle))
                sizes = np.diff(rows)
                keys = np.zeros((0, bands), dtype=np.uint64)
                if len(values):
                    keys = _band_keys(_coordinates(values, rows, bands * band_rows), bands)
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([
                    part.column("row_id"), part.column("doc_id"), part.column("text_hash"),
                    pa.array(sizes, pa.int64()),
                    pa.array(T.per_text(np.add, values, rows).view(np.int64)),
                    pa.array(T.per_text(np.bitwise_xor, T.mix(values + np.uint64(7)), rows).view(np.int64)),
                    pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], np.cumsum((sizes > 0) * bands)]), pa.int32()),
                        pa.array(keys.reshape(-1).view(np.int64))),
                ], names=["row_id", "doc_id", "text_hash", "n_shingles", "set_a", "set_b", "bands"])
    return sketch


def _set_maker(shingle: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, words in T.slices(batch.column("text"), T.SPACED):
                values, rows = T.distinct_sets(*T.shingles(words, shingle))
                raw = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), b - a, [None, pa.py_buffer((rows * 8).astype(np.int64)), pa.py_buffer(values)])
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in ("root", "block", "blocks", "node")] + [raw.cast(pa.binary())],
                    names=["root", "block", "blocks", "node", "shingles"])
    return sets


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the index of the first set of its component.

    Sets are linked when 100 * intersection >= percent * union. Every set is compared with
    all sets that had no component when its turn came, so no link between components is missed.
    """
    leader = np.full(len(sets), -1)
    sizes = np.array([len(s) for s in sets])
    left = np.arange(len(sets))
    values, rows = np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)])
    while len(left):
        first = left[0]
        queue = [first]
        leader[first] = first
        while queue:
            current = queue.pop()
            own = sets[current]
            at = np.minimum(np.searchsorted(own, values), len(own) - 1)
            common = np.add.reduceat((own[at] == values).astype(np.int64), rows[:-1])
            linked = 100 * common >= percent * (sizes[left] + len(own) - common)
            found = left[linked & (leader[left] < 0)]
            leader[found] = first
            queue.extend(found.tolist())
            gone = leader[left] >= 0
            if gone.any():
                values = values[np.repeat(~gone, sizes[left])]
                left = left[~gone]
                rows = np.concatenate([[0], np.cumsum(sizes[left])])
            if not len(left):
                break
    return leader


def possible_partners(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A number for each set; sets that may be linked have the same.

    Linked sets share one of their rarest shingles: as many of them, and one more, as a set
    may lack of the other. Texts made from one template share only its shingles, which are
    common here, so most of them are told apart without comparing any two.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, which, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.lexsort((which, times[which], owner))
    rank = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rare = order[(rank <= sizes[owner] - -(-percent * sizes[owner] // 100)) & (times[which[order]] > 1)]
    group, owner, which = np.arange(len(sets)), owner[rare], which[rare]
    while True:
        least = np.full(len(values), len(sets))
        np.minimum.at(least, which, group[owner])
        now = group.copy()
        np.minimum.at(now, owner, least[which])
        if (now == group).all():
            return group
        group = now


def _linker(percent: int):
    def leaders(sets: list[np.ndarray]) -> np.ndarray:
        if len(sets) < 9:
            return link_sets(sets, percent) if len(sets) > 1 else np.zeros(len(sets), dtype=int)
        leader, group = np.arange(len(sets)), possible_partners(sets, percent)
        order = np.argsort(group, kind="stable")
        for members in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            if len(members) > 1:
                leader[members] = members[link_sets([sets[i] for i in members], percent)]
        return leader

    def links(groups: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        nodes = np.array([n for n, _ in groups], dtype=np.int64)
        leader = leaders([s for _, s in groups])
        return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[leader])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, group = None, []
        for batch in batches:
            owners = list(zip(*(batch.column(c).to_pylist() for c in ("root", "block", "part"))))
            for owner, node, raw in zip(owners, batch.column("node").to_pylist(), batch.column("shingles")):
                if owner != key:
                    if group:
                        yield links(group)
                    key, group = owner, []
                group.append((node, np.frombuffer(raw.as_py(), dtype=np.uint64)))
        if group:
            yield links(group)
    return run


def _compare(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) found among the texts that share ``root``, ``block`` and ``part``."""
    keys = ["root", "block", "part"]
    return (sets.select(*keys, "node", "shingles").repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(_linker(percent), "a long, b long").where("a <> b"))


def _links_across_blocks(sets: DataFrame, inside: DataFrame, percent: int) -> DataFrame:
    """Links between texts in different blocks of the groups that take several blocks."""
    anchor = (F.when(F.col("block") == 0, F.sequence(F.lit(1), F.col("blocks") - 1))
              .otherwise(F.array("block")))
    to_anchor = staged(_compare(sets.withColumn("block", F.explode(anchor)), percent), "anchor_links")
    found = inside.unionByName(to_anchor)
    labels = connected_components(found).select("node", F.col("root").alias("label"))
    labelled = (sets.select("root", "node").join(labels, "node", "left")
                .withColumn("label", F.coalesce("label", "node")))
    largest = labelled.groupBy("root", "label").count().groupBy("root").agg(F.max_by("label", "count").alias("largest"))
    outside = staged(labelled.join(largest, "root").where("label <> largest").select("root", "node"), "outside")
    parts = outside.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("parts"))
    sets = sets.join(parts, "root")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    members = sets.withColumn("part", every("parts"))
    visitors = (sets.join(outside, ["root", "node"], "left_semi")
                .withColumn("part", F.expr("pmod(xxhash64(node, 1), parts)").cast("int"))
                .withColumn("block", every("blocks")))
    return to_anchor.unionByName(_compare(members.unionByName(visitors), percent))


def near_duplicates(documents: DataFrame, percent: int = 85, shingle: int = 5,
                    bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """One row per document with the near-duplicate component that it belongs to.

    Two documents are linked when ``100 * intersection >= percent * union`` of their
    shingle sets; a component holds all documents that links connect. Returns ``doc_id``,
    ``n_shingles`` (size of the set), ``component_id`` (smallest ``doc_id`` of the
    component), ``kept`` (``doc_id`` is the component's), ``text_hash``, ``row_id`` (a
    number for the row) and ``group_id`` (a number for the component).

    Null and blank texts have no shingles and are linked with nothing. Repeated rows and
    rows that share a ``doc_id`` are documents of their own. A null ``doc_id`` names a
    component only if all of its documents have none. Further columns are ignored.
    """
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    sketches = staged(
        rows.withColumn("row_id", F.monotonically_increasing_id()).mapInArrow(
            _sketcher(bands, band_rows, shingle),
            "row_id long, doc_id long, text_hash long, n_shingles long, set_a long, set_b long, bands array<long>"),
        "sketches")
    same = ["set_a", "set_b", "n_shingles"]
    sets = staged(sketches.where("n_shingles > 0").groupBy(*same)
                  .agg(F.min("row_id").alias("node"), F.min("doc_id").alias("first_id")), "sets")

    banded = (sets.select("node").join(sketches.select(F.col("row_id").alias("node"), "bands"), "node")
              .select("node", F.explode("bands").alias("band")))
    hubs = banded.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1")
    proposed = connected_components(
        banded.join(hubs, "band").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    members = staged(proposed.join(sets.select("node", "n_shingles"), "node")
                     .join(sketches.select(F.col("row_id").alias("node"), "doc_id", "text_hash"), "node"), "members")
    blocks = members.groupBy("root").agg(F.ceil(F.greatest(
        F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_TEXTS)).cast("int").alias("blocks"))
    members = (members.join(blocks, "root")
               .withColumn("block", F.expr("pmod(xxhash64(node), blocks)").cast("int"))
               .select("root", "block", "blocks", "node", F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")))
    texts = staged(
        # The members grow with the corpus, so they are never sent whole to every task.
        rows.join(members.hint("merge"), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
        .select("root", "block", "blocks", "node", "text")
        .mapInArrow(_set_maker(shingle), "root long, block int, blocks int, node long, shingles binary"), "shingles")
    texts = texts.withColumn("part", F.lit(0))
    links = staged(_compare(texts, percent), "links")
    split = texts.where("blocks > 1")
    if not split.isEmpty():
        links = links.unionByName(_links_across_blocks(split, links, percent))

    linked = connected_components(links).join(sets.select("node", "first_id"), "node")
    named = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = linked.join(named, "root").select("node", F.col("root").alias("group_id"), "component_id")
    named = (sets.join(named, "node", "left")
             .select(*same, F.coalesce("group_id", "node").alias("group_id"),
                     F.coalesce("component_id", "first_id").alias("component_id")))
    return (sketches.drop("bands").join(named, same, "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
                    "text_hash", "row_id", F.coalesce("group_id", "row_id").alias("group_id")))


def without_near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``documents`` with one document of each near-duplicate component, the first by ``doc_id``.

    Documents without words stay. Of repeated rows one stays.
    """
    rows = staged(near_duplicates(documents, percent).select("doc_id", "text_hash", "row_id", "group_id"), "groups")
    first = rows.groupBy("group_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_id"))["row_id"].alias("first_row"))
    keys = staged(rows.join(first, "group_id").groupBy("doc_id", "text_hash").agg(
        F.max(F.col("row_id") == F.col("first_row")).alias("stays"), F.count("*").alias("n")).where("n > 1 or not stays"),
        "dropped")
    id_, hash_ = spare_names(documents, "_id", "_hash")
    keys = keys.select(F.col("doc_id").alias(id_), F.col("text_hash").alias(hash_), F.col("stays").alias("_stays"))
    match = F.col("doc_id").eqNullSafe(F.col(id_)) & (F.xxhash64("text") == F.col(hash_))
    kept = documents.join(keys, match, "left_anti")
    repeated = keys.where("_stays")
    if not repeated.isEmpty():
        kept = kept.unionByName(documents.join(repeated, match, "left_semi").dropDuplicates(["doc_id", "text"]))
    return kept
