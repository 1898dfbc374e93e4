"""Document fingerprints that tell how much of two versions is the same.

A text is cut into passages: at line ends and, inside a line, after words whose hash
says so, about every fourth.  An edit so changes only the passages it touches.  The
fingerprint is an invertible Bloom lookup table of the passages' digests.  Two of them
subtract, and peeling recovers the digests in which the versions differ; if they are
too many for the table, both are drawn anew in a larger one.

That needs both texts.  Two stored fingerprints alone tell all differing passages in about
nine of ten cases if there are 12, in six of ten if there are 20, and hardly ever beyond 25.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import difference_sketch as ibf
from tickwise.llm.storage import table
from tickwise.llm.words import mix, words

PASSAGE_WORDS = 4
_STEP = np.uint64(0x9E3779B97F4A7C15)


def passages(texts: list[str]) -> list[np.ndarray]:
    """For each text the distinct digests of its passages, sorted; none without words."""
    out = []
    for block in words(pa.array(texts, pa.large_string())):
        if not len(block.hash):
            out += [np.zeros(0, np.uint64)] * block.texts
            continue
        ends = mix(block.hash) % np.uint64(PASSAGE_WORDS) == 0
        lines = np.append(0, np.cumsum(block.data == 10))
        ends[:-1] |= lines[block.start[1:]] > lines[block.end[:-1]]
        ends[block.offset[1:][block.offset[1:] > 0] - 1] = True
        start = np.append(0, np.flatnonzero(ends)[:-1] + 1)
        place = np.arange(len(ends)) - np.repeat(start, np.diff(np.append(start, len(ends))))
        digest = mix(np.add.reduceat(mix(block.hash + _STEP * place.astype(np.uint64)), start))
        bounds = np.searchsorted(start, block.offset)
        out += [np.unique(digest[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return out


class Fingerprints:
    """The passages of several texts and their tables."""

    def __init__(self, texts: list[str]):
        self.sets = passages(texts)
        tables = ibf.sketch(self.sets, np.full(len(texts), ibf.WIDTH))
        self.tables = tables.reshape(3, ibf.PLACES, len(texts), ibf.WIDTH)

    def text(self, k: int) -> str:
        return ibf.as_text(self.tables[:, :, k])

    def likeness(self, own: list[int], other: Fingerprints, theirs: list[int]) -> np.ndarray:
        """The share of passages that both texts of a pair have: 1 for equal sets.  The pairs
        are text ``own[i]`` of these and text ``theirs[i]`` of the other ones."""
        a, b = [self.sets[k] for k in own], [other.sets[k] for k in theirs]
        difference = ibf.subtract(self.tables[:, :, own], other.tables[:, :, theirs])
        pair, _ = ibf.differing(a, b, difference.reshape(3, ibf.PLACES, -1))
        differ = np.bincount(pair, minlength=len(own))
        total = np.array([len(x) + len(y) for x, y in zip(a, b, strict=True)])
        return np.where(total > 0, (total - differ) / np.maximum(total + differ, 1), 1.0)


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of the next one."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + following[:quarter]


def with_following(docs: DataFrame) -> DataFrame:
    """Documents dealt in order to partitions, so that each can see the next one.

    Adds ``part``, whose rows are together and sorted, and ``guest``: a copy of the first
    document of the next part (for the last part, of the first) stands at the end of
    each part.  Only ids are gathered to cut the parts, one for each."""
    ids = F.coalesce("doc_id", F.lit(-(1 << 63)))
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), ids.alias("_id"))
    cuts = docs.agg(F.percentile_approx("_id", [i / parts for i in range(1, parts)], 10 * parts)).first()[0] or [0]
    # The bucketizer finds a row's part by binary search, however many parts there are.
    bounds = [-math.inf, *sorted({float(cut) for cut in cuts}), math.inf]
    dealt = Bucketizer(splits=bounds, inputCol="_at", outputCol="part").transform(docs.withColumn("_at", F.col("_id").cast("double")))
    own = dealt.drop("_at").withColumns({"part": F.col("part").cast("int"), "guest": F.lit(False)})
    firsts = sorted(tuple(r) for r in own.groupBy("part").agg(F.min("_id")).collect())
    if not firsts:
        return own
    before = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]  # at most one row for each part
    targets = docs.sparkSession.createDataFrame(before, "_id bigint, part int")
    guests = docs.join(F.broadcast(targets), "_id").withColumn("guest", F.lit(True))
    return (own.unionByName(guests).repartition("part")
            .sortWithinPartitions("part", "guest", "_id", F.xxhash64("text")).drop("_id"))


def compare_with_edit(docs: DataFrame) -> DataFrame:
    """The fingerprint of every document and of an edited version, and how alike they are.

    The next document follows in the order of ids (nulls first, repeated ids by their
    text); after the last comes the first.  A null text counts as an empty one."""
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []  # the last row so far, which waits for the next one
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                rows = held + batch.slice(i, 256).to_pylist()
                held = rows[-1:]
                pairs = [k for k, (a, b) in enumerate(zip(rows, rows[1:], strict=False)) if not a["guest"] and a["part"] == b["part"]]
                if not pairs:
                    continue
                following = [k + 1 for k in pairs]
                changed = [edited(rows[k]["text"], rows[k + 1]["text"]) for k in pairs]
                before, after = Fingerprints([r["text"] for r in rows]), Fingerprints(changed)
                yield pa.RecordBatch.from_arrays([
                    pa.array([rows[k]["doc_id"] for k in pairs], pa.int64()),
                    pa.array([len(rows[k]["text"]) for k in pairs], pa.int64()),
                    pa.array([hashlib.sha256(text.encode()).hexdigest() for text in changed]),
                    pa.array([before.text(k) for k in pairs]),
                    pa.array([after.text(k) for k in range(len(pairs))]),
                    pa.array(before.likeness(pairs, after, list(range(len(pairs))))),
                    pa.array(before.likeness(pairs, before, following))], names=names)

    return with_following(docs).mapInArrow(
        run, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, tested against an edit of each and against its neighbour."""
    return compare_with_edit(table(spark, folder, "documents"))
