"""Spelling variants in a corpus: each word with the more frequent word it is one letter from.

Words of a corpus are compared by a bit-sliced index.  For every position and letter it
holds a bit set of the words with that letter there, so a query word meets all words at
once: while its letters are read, one set keeps the words that agree so far and two keep
those with one error, a replaced letter or an additional one, which shifts the positions
after it.

Two words that differ by one letter share their first half or their last.  So the
vocabulary is dealt by halves to cells of a few thousand words, and only a cell is indexed
at a time.  A half that very many words share is compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.letters import letter_runs, summed
from tickwise.llm.storage import materialize

LEAST_LETTERS = 5
LEAST_COUNT = 3
CELL_WORDS = 4096
BLOCK_WORDS = 16_384
QUERY_WORDS = 4096  # query words that are compared at once


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and its occurrences ``n`` in column ``text``, without short and rare words.

    Words are runs of A-Z, a-z and the letters U+00C0 to U+00FF; A-Z are lower-cased."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counts() -> Iterator[pa.Table]:
            for batch in batches:
                for runs in letter_runs(batch.column(0), latin=True):
                    words = runs.words.dictionary.cast(pa.string())
                    n = np.bincount(runs.words.indices.to_numpy(), minlength=len(words))
                    yield pa.table({"word": words, "n": n}).filter(pc.greater_equal(pc.utf8_length(words), least_letters))

        yield from summed(counts(), ["word"])

    found = docs.select("text").mapInArrow(run, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _bits(mask: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    padded = np.zeros((*mask.shape[:-1], -(-mask.shape[-1] // 64) * 64), dtype=bool)
    padded[..., :mask.shape[-1]] = mask
    return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)


def _members(sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and bit of every member of rows of bit sets."""
    row, word = np.nonzero(sets)
    hit, bit = np.nonzero(np.unpackbits(sets[row, word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return row[hit], word[hit] * 64 + bit


def near_pairs(words: np.ndarray, short: int, half: str, block: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all two different words that are one letter apart, in both directions.

    ``words`` have ``short`` letters or one more, and the shorter of two counts: pairs of
    two longer words are left out.  With ``half`` "first" only words that share their first
    ``short // 2`` letters are compared, with "last" only those that don't.  With ``block``
    only words of different blocks are."""
    letters = words.astype(f"U{short + 1}").view(np.uint32).reshape(len(words), short + 1)
    known, codes = np.unique(letters, return_inverse=True)
    codes = codes.reshape(letters.shape)
    longer = letters[:, short] != 0
    has = []  # for each position, a bit set of the words for each letter
    for at in range(short + 1):
        mask = np.zeros((len(known), len(words)), dtype=bool)
        mask[codes[:, at], np.arange(len(words))] = True
        has.append(_bits(mask))
    equal_length, one_more = _bits(~longer), _bits(longer)
    everyone = _bits(np.ones(len(words), dtype=bool))
    shared = short // 2
    found = []
    queries = np.flatnonzero(~longer)
    for begin in range(0, len(queries), QUERY_WORDS):
        query = queries[begin:begin + QUERY_WORDS]
        agree = np.tile(everyone, (len(query), 1))
        replaced, added = np.zeros_like(agree), np.zeros_like(agree)
        same_start = agree
        for at in range(short):
            if at == shared:
                same_start = agree
            here = has[at][codes[query, at]]
            if half == "last" or at >= shared:
                # A word with one more letter has the letters after it one place further on.
                added = (added | agree) & has[at + 1][codes[query, at]]
                replaced = (replaced & here) | (agree & ~here)
            agree = agree & here
        near = (replaced & equal_length) | ((added | agree) & one_more)
        if half == "last":
            near &= ~same_start
        if block is not None:
            near &= _bits(block[query][:, None] != block[None, :])
        row, other = _members(near)
        found.append((query[row], other))
    one, other = (np.concatenate(part) if part else np.zeros(0, np.int64) for part in zip(*found, strict=True)) if found else (
        np.zeros(0, np.int64), np.zeros(0, np.int64))
    back = longer[other]  # only the shorter word has asked
    return np.concatenate([one, other[back]]), np.concatenate([other, one[back]])


def _compare(cell: pd.DataFrame) -> pd.DataFrame:
    """For each word of a cell its near words there: how many, and the most frequent one."""
    cell = cell.sort_values("word", ignore_index=True)  # in code-point order
    words, n = cell["word"].to_numpy(dtype=str), cell["n"].to_numpy()
    block = cell["block"].to_numpy() if cell["i"].iat[0] != cell["j"].iat[0] else None
    one, other = near_pairs(words, int(cell["short"].iat[0]), cell["half"].iat[0], block)
    order = np.lexsort((other, -n[other], one))
    word, first, count = np.unique(one[order], return_index=True, return_counts=True)
    best = other[order][first]
    return pd.DataFrame({"word": words[word], "n": n[word], "n_near": count, "best_n": n[best], "best": words[best]})


def _halves(word: Column, length: Column) -> Column:
    """The first and the last half of a word, once as the shorter of two words and once as
    the longer."""
    def of(short: Column, half: str) -> Column:
        key = F.substring(word, F.lit(1), F.floor(short / 2).cast("int")) if half == "first" else F.right(
            word, (short - F.floor(short / 2)).cast("int"))
        return F.struct(short.alias("short"), F.lit(half).alias("half"), F.xxhash64(key).alias("key"))

    return F.array(*[of(short, half) for short in (length, length - 1) for half in ("first", "last")])


def near_words(words: DataFrame) -> DataFrame:
    """For each ``word`` with ``n`` occurrences that has near words, rows ``word, n, n_near,
    best_n, best``; those of one word are to be added up.  Words are distinct."""
    halves = words.select("word", "n", F.explode(_halves(F.col("word"), F.length("word"))).alias("half")).select(
        "word", "n", "half.*").where("short > 0")
    cells = halves.groupBy("short", "half").agg(F.ceil(F.count(F.lit(1)) / CELL_WORDS).alias("cells"))
    dealt = halves.join(F.broadcast(cells), ["short", "half"]).withColumn("cell", F.pmod("key", "cells")).drop("key", "cells")
    where = ["short", "half", "cell"]
    sizes = dealt.groupBy(*where).agg(F.count(F.lit(1)).alias("_size")).where("_size > 1")
    blocks = F.ceil(F.col("_size") / BLOCK_WORDS).cast("int")
    placed = (dealt.join(sizes, where).withColumn("block", F.pmod(F.xxhash64("word"), blocks).cast("int"))
              .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .select(*where, F.least("block", "_other").alias("i"), F.greatest("block", "_other").alias("j"), "block", "word", "n"))
    return placed.groupBy(*where, "i", "j").applyInPandas(_compare, "word string, n bigint, n_near bigint, best_n bigint, best string")


def with_roots(words: DataFrame) -> DataFrame:
    """Add ``root``: where the ``form`` of a word leads, over the forms of forms; the word
    itself if it has none.  Forms must not run in circles."""
    links = materialize(words.where("form is not null").select("word", F.col("form").alias("root")))
    while True:  # each pass doubles the number of steps taken
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        stepped = materialize(links.join(onward, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")))
        links = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return words.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """The words of column ``text`` with their likely usual spelling: ``word, form, root, n,
    n_near, form_n``.

    ``n_near`` words are one letter from ``word``.  The most frequent of them (of equally
    frequent ones the first in code-point order) is its ``form`` if it is at least twice as
    frequent.  Null and empty texts have no words, repeated rows count each time, and a table
    without words gives no rows.  A very long text is read whole."""
    words = materialize(count_words(docs, least_letters, least_count))
    alone = words.select("word", "n", F.lit(0).cast("bigint").alias("n_near"), F.lit(None).cast("bigint").alias("best_n"),
                         F.lit(None).cast("string").alias("best"))
    best = F.when(F.col("best").isNotNull(), F.struct((-F.col("best_n")).alias("order"), F.col("best").alias("word")))
    joined = alone.unionByName(near_words(words)).groupBy("word").agg(
        F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min(best).alias("best"))
    usual = -F.col("best.order") >= 2 * F.col("n")
    formed = materialize(joined.select("word", F.when(usual, F.col("best.word")).alias("form"), "n", "n_near",
                                       F.when(usual, -F.col("best.order")).alias("form_n")))
    return with_roots(formed).select("word", "form", "root", "n", "n_near", "form_n")
