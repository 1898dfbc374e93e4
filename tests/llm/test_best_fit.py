"""Whole documents in training sequences, on small made-up tables with odd rows."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickwise.llm import best_fit
from tickwise.llm.packing import TOKENIZER_FILE

SCHEMA = "doc_id bigint, text string, rank string, offset int"


@pytest.mark.parametrize("seed", range(5))
def test_bins_hold_every_item_once(seed):
    rng = np.random.default_rng(seed)
    counts = np.bincount(rng.integers(1, 65, rng.integers(1, 4000)), minlength=65)
    if seed == 4:
        counts[:] = 0
        counts[3] = 1000
    bins = best_fit.fill_bins(counts, 64)
    assert (sum((np.bincount(content, minlength=65) * times for content, times in bins)) == counts).all()
    assert all(sum(content) <= 64 for content, _ in bins)
    least = counts @ np.arange(65) / 64
    assert sum(times for _, times in bins) <= 1.02 * least + 2


def test_two_documents_take_the_place_of_the_shortest():
    # Greedily 6 + 3 leaves a gap of 1 that no document fits; 6 + 2 + 2 has none.
    counts = np.bincount([6, 3, 2, 2], minlength=11)
    assert best_fit.fill_bins(counts, 10)[0] == ([6, 2, 2], 1)


def test_documents_keep_their_tokens(spark):
    words = [f"word{i % 97}" for i in range(3000)]
    texts = [None, "", " ", "end <|endoftext|> mark", "same", "same", "é–漢 🙂", " ".join(words), "x" * 5000,
             *[" ".join(words[:k]) for k in range(5, 400, 9)], "gap" + " " * 1_500_000 + "gap"]
    rows = [(i, t, "clash", 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[4]], SCHEMA).repartition(3)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    packed = best_fit.pack_whole(docs).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, best_fit.END_ID]
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [t for r in own for t in r.ids] == (ids + ids if i == 4 else ids)
        assert len(own) == (2 if i == 4 else -(-len(ids) // 1024)) and all(r.length == 1024 for r in own[1:] if i != 4)
    for rows in sequences.values():
        ends = np.cumsum([0] + [r.length for r in sorted(rows, key=lambda r: r.offset)])
        assert sorted(r.offset for r in rows) == ends[:-1].tolist() and ends[-1] <= 1024
    assert best_fit.pack_whole(docs.limit(0)).count() == 0
