"""Packing whole documents into as few training sequences as possible.

Bins are filled greedily, the longest document that fits first.  Where room is left, the
shortest document of the bin gives way to two others that together fill its place and the
room more tightly.  Which bins arise depends only on how many documents have each length,
so they are planned from that histogram, which has one entry for each length whatever the
corpus, and equal bins are planned once.  Documents then take their places by their rank
among those of equal length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.packing import TOKENIZER_FILE, token_pieces
from tickwise.llm.ranking import with_rank
from tickwise.llm.storage import materialize, table

SEQUENCE = 1024
END_ID = 2


def _largest_up_to(left: np.ndarray) -> np.ndarray:
    """For each room, the largest size that fits and is left; 0 where none is."""
    return np.maximum.accumulate(np.where(left > 0, np.arange(len(left)), 0))


def _tighter_pair(left: np.ndarray, room: int, least: int) -> tuple[int, int] | None:
    """Of the items left, the two with the largest sum above ``least`` and up to ``room``."""
    fits = _largest_up_to(left)
    first = np.flatnonzero(left[:room])
    # The second is no larger than the first, and another item.
    most = np.minimum(np.where(left[first] > 1, first, first - 1), room - first)
    total = np.where(fits[most] > 0, first + fits[most], 0)
    best = int(total.argmax()) if len(total) else 0
    if not len(total) or total[best] <= least:
        return None
    return int(first[best]), int(total[best] - first[best])


def fill_bins(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Bins as lists of item sizes, each with the number of times it is used.

    ``counts[s]`` items have size ``s`` (1 to ``capacity``; entry 0 is unused).  Every item
    is placed exactly once."""
    left = counts.astype(np.int64).copy()
    bins = []
    while left.any():
        fits, room, content = _largest_up_to(left), capacity, []
        while size := int(fits[room]):
            times = min(int(left[size]), room // size)
            content += [size] * times
            room -= size * times
            fits = np.where(fits == size, fits[size - 1], fits)
        if room:
            others = left - np.bincount(content, minlength=capacity + 1)
            pair = _tighter_pair(others, room + content[-1], content[-1])
            if pair:
                content = sorted([*content[:-1], *pair], reverse=True)
        used = np.bincount(content, minlength=capacity + 1)
        times = int((left[used > 0] // used[used > 0]).min())
        left -= used * times
        bins.append((content, times))
    return bins


class Places:
    """Where the n-th item of each size goes: its sequence and its offset there."""

    SHIFT = 48  # a size and a rank make one sorted number

    def __init__(self, bins: list[tuple[list[int], int]]):
        given: dict[int, int] = {}
        rows, sequence = [], 0
        for content, times in bins:
            offset = 0
            for size in content:
                rank = given.get(size, 0)
                rows.append(((size << self.SHIFT) + rank, sequence, offset))
                given[size] = rank + times
                offset += size
            sequence += times
        self.start, self.sequence, self.offset = np.array(sorted(rows), dtype=np.int64).reshape(-1, 3).T

    def find(self, size: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = (size << self.SHIFT) + rank
        at = np.searchsorted(self.start, key, side="right") - 1
        return self.sequence[at] + key - self.start[at], self.offset[at]


def place_pieces(pieces: DataFrame, order: list[str], sequence: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``sequence``.

    The rows of a sequence lie without gaps from 0 and are together no longer than
    ``sequence``.  ``order`` names columns that tell rows apart; rows equal in all of them
    may change places.  An empty table gives no rows."""
    names = pieces.columns
    counts = np.zeros(sequence + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():  # one row for each length
        counts[row["length"]] = row["count"]
    places = Places(fill_bins(counts, sequence))
    ranked = with_rank(pieces.withColumn("_draw", F.xxhash64(*order)), ["length"], F.col("_draw") / F.lit(2.0 ** 64) + 0.5,
                       ["_draw", *order], int(counts.sum())).select(*names, "rank")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = places.find(batch.column("length").to_numpy(), batch.column("rank").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, found)],
                                             names=[*names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(run, f"{schema}, sequence_id bigint, offset bigint")


def pack_whole(docs: DataFrame, tokenizers: str | None = None, sequence: int = SEQUENCE, end_id: int = END_ID,
               keep_ids: bool = True) -> DataFrame:
    """Each ``(doc_id, text)`` as token pieces with their places in training sequences.

    Documents of up to ``sequence`` tokens stay whole; longer ones are cut into pieces of
    ``sequence`` tokens, of which the first may be shorter.  A null or empty text has only
    ``end_id``.  Repeated rows are packed as often as they occur, other columns are left
    out, and an empty table gives no rows.  ``tokenizers`` is the folder of the tokenizer
    file (TOKENIZER_DIR)."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = token_pieces(docs, path, sequence, end_id, keep_ids, short_first=True)
    numbered = pieces.withColumn("piece", F.ceil(F.col("start") / sequence).cast("int"))
    return place_pieces(materialize(numbered), ["doc_id", "piece", "ids_crc32"], sequence)


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """In which sequence of at most 1024 tokens every document lies, whole where possible."""
    packed = pack_whole(table(spark, folder, "documents"), keep_ids=False)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
