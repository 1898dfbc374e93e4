"""Packing tokenized documents into training sequences of equal length.

Documents are cut into pieces of one full sequence and a rest.  How the rests share
sequences is a cutting-stock problem over the histogram of their lengths, which has
the same size for any corpus; its patterns are then dealt to the pieces by their
rank within a length class.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.cutting_stock import fill_patterns
from tickwise.llm.ranking import with_rank
from tickwise.llm.storage import materialize, table

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE = 2048
END_ID = 1
CLASS_WIDTH = 8  # lengths are rounded up to a multiple of this to count them
#: How byte-level tokenizers cut a text before merging.
CUTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: The cuts of ``tiktoken`` give up on runs of white space of some ten times this length.
LONG_GAP = 100_000
LONG_GAP_FORM = re.compile(rf"(?<!\s)\s{{{LONG_GAP}}}")


class ByteTokenizer:
    """The ids that the ``tokenizers`` library gives with a byte-level BPE file.

    Merges run in ``tiktoken``, which is several times faster.  It takes them in the
    order of their ids, as such files number them, and knows no special tokens, so
    a text that spells one goes to ``tokenizers`` itself, as does one with a very long
    run of white space."""

    def __init__(self, definition: str):
        import tiktoken
        from tokenizers import Tokenizer

        content = json.loads(definition)
        vocabulary, special = content["model"]["vocab"], {t["content"] for t in content["added_tokens"]}
        # The files spell bytes as characters: printable ones as themselves, others from U+0100 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [b for b in range(256) if b not in set(printable)]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(other)}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        made = [vocabulary[a + b] for a, b in pairs]
        if content["pre_tokenizer"]["type"] != "ByteLevel" or content["normalizer"] or made != sorted(made):
            raise ValueError("not a byte-level BPE file with ids in merge order")
        self.fast = tiktoken.Encoding("byte-bpe", pat_str=CUTS, mergeable_ranks=ranks, special_tokens={})
        self.exact = Tokenizer.from_str(definition)
        self.special = special

    def encode(self, text: str) -> list[int]:
        if any(s in text for s in self.special) or len(text) >= LONG_GAP and LONG_GAP_FORM.search(text):
            return self.exact.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


def token_pieces(docs: DataFrame, tokenizer_path: str, sequence: int = SEQUENCE, end_id: int = END_ID,
                 keep_ids: bool = True, short_first: bool = False) -> DataFrame:
    """Each ``(doc_id, text)`` as pieces of at most ``sequence`` tokens: ``doc_id, start,
    length, ids_crc32, doc_tokens`` and, with ``keep_ids``, ``ids``.

    Every document ends with ``end_id``; a null or empty text has only that one.  The piece
    shorter than ``sequence`` is the last one or, with ``short_first``, the first."""
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(definition)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part, rows, kept = batch.slice(first, 256), [], []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = np.array([*tokenizer.encode(text or ""), end_id], dtype="<u4")
                    early = -len(ids) % sequence if short_first else 0  # how far the first piece is cut short
                    for cut in range(-early, len(ids), sequence):
                        start = max(cut, 0)
                        piece = ids[start:cut + sequence]
                        rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
                        if keep_ids:
                            kept.append(piece.astype(np.int32))
                columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                if keep_ids:
                    columns.append(pa.array(kept, pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=[*names, *["ids"] * keep_ids])

    schema = ", ".join(f"{n} bigint" for n in names) + ", ids array<int>" * keep_ids
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def pack(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``sequence``.

    Pieces of a sequence lie without gaps from 0, and together they are no longer
    than ``sequence``.  Sequence ids are unique but may leave out numbers."""
    names = pieces.columns
    classes = -(-sequence // CLASS_WIDTH)
    room = sequence // CLASS_WIDTH
    pieces = pieces.withColumn("_class", F.least(F.ceil(F.col("length") / CLASS_WIDTH), F.lit(room)).cast("int"))
    histogram = np.zeros(classes + 1, dtype=np.int64)
    for row in pieces.groupBy("_class").count().collect():  # one row for each class
        histogram[row["_class"]] = row["count"]
    spans, first_sequence, next_slot = [], 0, np.zeros(classes + 1, dtype=np.int64)
    for counts, times in fill_patterns(histogram, room):
        place = 0
        for size in np.flatnonzero(counts):
            for _ in range(int(counts[size])):
                spans.append((int(size), int(next_slot[size]), int(next_slot[size]) + times, first_sequence, place))
                next_slot[size] += times
                place += 1
        first_sequence += times
    spark = pieces.sparkSession
    slots = spark.createDataFrame(spans, "_class int, _from bigint, _to bigint, _sequence bigint, _order int")
    draw = F.xxhash64("doc_id", "start")
    ranked = with_rank(pieces.withColumn("_draw", draw), ["_class"], F.col("_draw") / F.lit(2.0 ** 64) + 0.5,
                       ["_draw", "doc_id", "start", "ids_crc32"], int(histogram.sum()))
    placed = (ranked.join(F.broadcast(slots), "_class").where("rank >= _from and rank < _to")
              .withColumn("sequence_id", F.col("_sequence") + F.col("rank") - F.col("_from")))
    before = Window.partitionBy("sequence_id").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(*names, "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))


def pack_documents(docs: DataFrame, tokenizers: str | None = None, keep_ids: bool = True) -> DataFrame:
    """Documents as token pieces placed in training sequences of 2048."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(materialize(token_pieces(docs, path, keep_ids=keep_ids)))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document go in training sequences, with their digests."""
    return pack_documents(table(spark, folder, "documents"), keep_ids=False)
