"""SentencePiece encoding and decoding with a table of distinct marked words.

In these vocabularies a white-space mark stands only at the front of a piece, so no
piece crosses into the next marked word and each word can be segmented alone.  A
task segments every distinct marked word of a block of texts once and joins the ids back
by position, which gives exactly the ids of encoding the whole texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.storage import table

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"
BLOCK_BYTES = 16 << 20
LINE_WORDS = 200  # words that are segmented in one go


class WordTable:
    """Encodes blocks of texts by their distinct marked words, with one model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        if self.processor.normalize("a  b ") != "▁a▁▁b▁" or any(MARK in piece.lstrip(MARK) for piece in pieces):
            raise ValueError("this model does not keep white space at the front of its pieces")
        self.begins_word = np.array([piece.startswith(MARK) for piece in pieces])

    def segment(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has."""
        # The library puts the first mark back in front of what it encodes.
        plain = [i for i, w in enumerate(words) if len(w) > 1 and w[1] != MARK]
        lines = ["".join(words[i] for i in plain[k:k + LINE_WORDS])[1:].replace(MARK, " ") for k in range(0, len(plain), LINE_WORDS)]
        together = np.fromiter((i for line in self.processor.encode(lines, num_threads=1) for i in line), dtype=np.int32)
        begin = np.flatnonzero(self.begins_word[together])
        # Words of marks only, or with several in front, have no telling first piece.
        others = sorted(set(range(len(words))) - set(plain))
        apart = [self.processor.encode(words[i][1:].replace(MARK, " ")) or [self.processor.piece_to_id(MARK)] for i in others]
        size = np.zeros(len(words), dtype=np.int64)
        size[plain] = np.diff(np.append(begin, len(together)))
        size[others] = [len(ids) for ids in apart]
        ids = np.empty(size.sum(), dtype=np.int32)
        from_plain = np.ones(len(words), dtype=bool)
        from_plain[others] = False
        from_plain = np.repeat(from_plain, size)
        ids[from_plain] = together
        ids[~from_plain] = [i for found in apart for i in found]
        return ids, size

    def encode(self, texts: list[str]) -> tuple[pa.Array, pa.Array]:
        """The ids that the library gives for each text, and what its ``decode`` makes of them."""
        marked = pa.array(self.processor.normalize(texts), pa.large_string())
        bounds = np.frombuffer(marked.buffers()[1], dtype=np.int64)[:len(marked) + 1]
        data = np.frombuffer(marked.buffers()[2] or b"", dtype=np.uint8)[:bounds[-1]]
        one, two, three = MARK.encode()
        mark = np.zeros(len(data) + 3, dtype=bool)
        mark[3:-2] = (data[:-2] == one) & (data[1:-1] == two) & (data[2:] == three)
        begins = mark[3:] & ~mark[:-3]  # the first of several marks
        begins[bounds[:-1][np.diff(bounds) > 0]] = True
        start = np.flatnonzero(begins)
        words = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(np.append(start, len(data))), pa.py_buffer(data)).dictionary_encode()

        ids, size = self.segment(words.dictionary.to_pylist())
        code = words.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(size[code])])
        first = (np.cumsum(size) - size)[code]
        found = ids[np.repeat(first - ends[:-1], size[code]) + np.arange(ends[-1])]
        lists = pa.ListArray.from_arrays(pa.array(ends[np.searchsorted(start, bounds)], pa.int32()), pa.array(found))
        if (ids == self.processor.unk_id()).any():  # an unknown piece decodes to another text
            return lists, pa.array(self.processor.decode(lists.to_pylist(), num_threads=1), pa.string())
        return lists, pc.utf8_slice_codeunits(pc.replace_substring(marked, MARK, " "), 1).cast(pa.string())


def encode_pieces(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids array<int>`` and ``decoded`` in place of ``text``.

    A null text counts as an empty one, which has no ids.  Other columns of these names are
    replaced, repeated rows stay, and an empty table gives no rows.  A very long text is read
    whole, alone in its block."""
    model = Path(model_path).read_bytes()
    kept = [f for f in docs.schema.fields if f.name not in (text, "ids", "decoded")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTable(model)
        for batch in batches:
            texts = batch.column(text).fill_null("")
            size = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64))
            first = 0
            while first < len(texts):
                before = size[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(size, before + BLOCK_BYTES, side="right")))
                found = words.encode(texts[first:last].to_pylist())
                yield pa.RecordBatch.from_arrays([*[batch.column(f.name)[first:last] for f in kept], *found],
                                                 names=[*[f.name for f in kept], "ids", "decoded"])
                first = last

    schema = [*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept], "ids array<int>", "decoded string"]
    return docs.select(*[f"`{f.name}`" for f in kept], text).mapInArrow(run, ", ".join(schema))


def document_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digests of the SentencePiece ids of every document and of the text
    decoded from them; ``tokenizers`` is the folder of the model file (TOKENIZER_DIR)."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    encoded = encode_pieces(table(spark, folder, "documents").select("doc_id", "text"), path)
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
