"""Near-duplicate documents by fast similarity sketching.

A document is the set of its distinct word shingles.  Two documents are linked
when their sets share at least ``similarity`` of their union, and a group is a
connected component of links.

1. Documents with equal shingle sets are one class; only its smallest id goes on.
2. A sketch of 256 bins: every shingle hash falls in one bin per round, and a
   bin keeps the smallest hash of the first round that reaches it.  One round is
   often enough for long texts, and the number of rounds needed to fill all
   bins is sharply concentrated for short ones.
3. 42 bands of 6 bins give candidates: a pair that is 80 % alike shares a band
   except with a chance of 3e-6.
4. Each document is compared with the smallest id of every band it is in, and the
   verified links join documents into components.
5. In bands that still hold several components, all pairs across components are
   compared, so no link that could join two of them is left out.  Small bands
   list their pairs for a join.  Crowded ones are cut into blocks; a task compares
   two blocks and returns only links, so copies are never multiplied into pairs.

Every comparison uses the full shingle sets, computed anew from the texts of the
candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.components import connected_components
from tickwise.llm.storage import materialize, table
from tickwise.llm.words import mix, shingle_sets, words

BINS = 256
BAND_ROWS = 6
BANDS = BINS // BAND_ROWS
_ROUND_BITS = 12
# Bands of up to so many members list their pairs; larger ones are compared in blocks
# of about so many shingles.
SMALL_BAND = 16
BLOCK_SHINGLES = 100_000


def fill_bins(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty set of 64-bit hashes: for each bin the smallest
    (round, value) that any element has there."""
    found = np.zeros(BINS, dtype=np.uint64)
    empty = np.ones(BINS, dtype=bool)
    first_round = 0
    # Enough rounds at once that BINS * ln(BINS) throws are likely to fill every bin.
    rounds = max(1, int(1.3 * BINS * np.log(BINS) / len(hashes)))
    while empty.any() and first_round < BINS:
        rounds = min(rounds, BINS - first_round)
        turn = np.arange(first_round, first_round + rounds, dtype=np.uint64)
        thrown = mix(hashes[None, :] ^ mix(turn + np.uint64(1))[:, None])
        # From the top: bin (8 bits), round, value.
        value = (thrown << np.uint64(8)) >> np.uint64(8 + _ROUND_BITS)
        keyed = np.sort(((thrown >> np.uint64(56)) << np.uint64(56)
                         | turn[:, None] << np.uint64(56 - _ROUND_BITS) | value).ravel())
        slot = (keyed >> np.uint64(56)).astype(np.int64)
        lead = np.flatnonzero(np.append(True, slot[1:] != slot[:-1]))
        new = lead[empty[slot[lead]]]
        found[slot[new]] = keyed[new]
        empty[slot[new]] = False
        first_round += rounds
    for bin_ in np.flatnonzero(empty):  # a last round for each bin, into which all elements fall
        found[bin_] = mix(hashes ^ mix(np.array([BINS + bin_], dtype=np.uint64))).min()
    return found


def band_keys(sketch: np.ndarray) -> np.ndarray:
    rows = sketch[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return key.view(np.int64)


def _list_column(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64), pa.int64()))


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """``(id, n_shingles, set_key, bands)`` of each ``(id, text)``; ``set_key`` is equal
    for equal shingle sets and null for an empty one, which has no bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words(batch.column("text"), lower=True):
                sizes, keys, bands = [], [], []
                for s in shingle_sets(block, width):
                    sizes.append(len(s))
                    if len(s):
                        keys.append(f"{int(mix(s).sum()):016x}{int(np.bitwise_xor.reduce(s)):016x}")
                        bands.append(band_keys(fill_bins(s)))
                    else:
                        keys.append(None)
                        bands.append(np.zeros(0, np.int64))
                ids = batch.column("id").slice(block.first, block.texts)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(sizes, pa.int64()), pa.array(keys, pa.string()), _list_column(bands)],
                    names=["id", "n_shingles", "set_key", "bands"])

    return docs.select("id", "text").mapInArrow(
        run, "id bigint, n_shingles bigint, set_key string, bands array<bigint>")


def full_sets(docs: DataFrame, width: int) -> DataFrame:
    """``(id, shingles)`` of each ``(id, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words(batch.column("text"), lower=True):
                ids = batch.column("id").slice(block.first, block.texts)
                yield pa.RecordBatch.from_arrays([ids, _list_column(list(shingle_sets(block, width)))],
                                                 names=["id", "shingles"])

    return docs.select("id", "text").mapInArrow(run, "id bigint, shingles array<bigint>")


def sets_of(ids: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """``(id, shingles)`` of the documents named in ``ids``, one row for each."""
    return full_sets(docs.join(ids.distinct(), "id", "left_semi"), width).dropDuplicates(["id"])


def verified(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``pairs (a, b)`` whose full sets share at least ``percent`` % of their union."""
    sets = materialize(sets_of(pairs.select(F.explode(F.array("a", "b")).alias("id")), docs, width))
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b"))
    shared = F.size(F.array_intersect("sa", "sb"))
    return (both.select("a", "b", shared.alias("shared"), (F.size("sa") + F.size("sb")).alias("total"))
            .where(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared"))).select("a", "b"))


def links_across(ids: np.ndarray, components: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """All linked pairs of different components, by comparing each document outside the
    largest component with all others."""
    names, sizes = np.unique(components, return_counts=True)
    main = names[sizes.argmax()]
    n = np.array([len(s) for s in sets])
    begin = np.append(0, np.cumsum(n)[:-1])
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    found, mark = [], np.zeros(code.max() + 1, dtype=np.int64)
    for i in np.flatnonzero(components != main):
        own = code[begin[i]:begin[i] + n[i]]
        mark[own] = 1
        shared = np.add.reduceat(mark[code], begin)
        mark[own] = 0
        linked = (100 * shared >= percent * (n[i] + n - shared)) & (components != components[i])
        found += [(int(ids[i]), int(ids[j])) for j in np.flatnonzero(linked)]
    return found


def crowded_links(rows: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between components in crowded bands; ``rows`` hold ``band, id,
    component`` and ``volume``, the shingles of all members of the band."""
    blocks = F.ceil(F.col("volume") / BLOCK_SHINGLES).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (rows.withColumn("blocks", blocks).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "component"))
    sets = sets_of(rows.select("id"), docs, width)

    def compare(group: pa.Table) -> pa.Table:
        shingles = group.column("shingles").combine_chunks()
        ends = shingles.offsets.to_numpy()
        flat = shingles.values.to_numpy()
        found = links_across(group.column("id").to_numpy(), group.column("component").to_numpy(),
                             [flat[x:y] for x, y in zip(ends[:-1], ends[1:], strict=True)], percent)
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})

    return dealt.join(sets, "id").groupBy("band", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          width: int = 5, percent: int = 80) -> DataFrame:
    """One row per input row: ``id_column, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id of the group; ``kept`` marks that row.
    Texts that are null, empty or without words are linked with nothing.  Of
    rows that repeat an id with the same text, all are returned alike; rows
    with a null id are returned with a null component and are kept.
    """
    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    drawn = materialize(sketches(docs, width))
    classes = drawn.where("set_key is not null and id is not null").groupBy("set_key").agg(F.min("id").alias("rep"))
    heads = materialize(drawn.join(classes, (drawn.set_key == classes.set_key) & (drawn.id == classes.rep), "left_semi")
                        .dropDuplicates(["id"]).select("id", "n_shingles", "bands"))
    heads = heads.select("id", "n_shingles", F.explode("bands").alias("band"))
    shared = heads.groupBy("band").agg(F.min("id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    together = materialize(heads.join(shared, "band"))
    stars = materialize(together.where("a <> id").select("a", F.col("id").alias("b")).distinct())
    links = materialize(verified(stars, docs, width, percent))
    groups = materialize(connected_components(links))

    placed = (together.select("band", "id", "n_shingles").join(groups, together.id == groups.node, "left")
              .select("band", "id", "n_shingles", F.coalesce("component", "id").alias("component")))
    split = (placed.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi"),
                                        F.count(F.lit(1)).alias("members"), F.sum("n_shingles").alias("volume"))
             .where("lo < hi").drop("lo", "hi"))
    open_rows = materialize(placed.join(split, "band"))
    small = open_rows.where(F.col("members") <= SMALL_BAND)
    listed = (small.alias("l").join(small.alias("r"), F.expr("l.band = r.band and l.component < r.component"))
              .select(F.least("l.id", "r.id").alias("a"), F.greatest("l.id", "r.id").alias("b")).distinct()
              .join(stars, ["a", "b"], "left_anti"))
    more = verified(materialize(listed), docs, width, percent).unionByName(
        crowded_links(open_rows.where(F.col("members") > SMALL_BAND), docs, width, percent))
    groups = connected_components(links.unionByName(more))

    of_class = (classes.join(groups, classes.rep == groups.node, "left")
                .select("set_key", F.coalesce("component", "rep").alias("component_id")))
    found = drawn.select("id", "n_shingles", "set_key").join(of_class, "set_key", "left")
    component = F.coalesce("component_id", "id")
    return found.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other (80 % of their 4-word shingles),
    and which one of each group to keep."""
    return near_duplicate_groups(table(spark, folder, "documents"), width=4, percent=80)
