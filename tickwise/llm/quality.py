"""Quality rules: which documents are fit for training.

Two plain rules reject texts that are too short or repeat themselves.  The others
are judged by gradient-boosted trees over statistics of the text, fitted on labelled
documents; more symbols, capitals or repetition can only lower a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.boosting import Forest, fit
from tickwise.llm.storage import table
from tickwise.llm.words import Words, window_hashes, words

REPEAT_WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Each statistic that the trees use, and whether the score may only fall with it (-1).
STATISTICS = {"log_words": 0, "word_length": 0, "symbols": -1, "capitals": -1, "digits": 0, "exclamations": -1,
              "stops": 0, "distinct_words": 0, "top_word": -1, "repeated_lines": -1, "repeated_words": -1}
SAMPLE_ROWS = 20_000


def _set(chars: str) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(chars.encode())] = True
    return out


_CLASSES = {"symbols": _set("#*$%&|<>"), "capitals": _set("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), "digits": _set("0123456789"),
            "exclamations": _set("!"), "stops": _set(".,;:?")}
_IS_CHAR = (np.arange(256) & 0xC0) != 0x80  # bytes that begin a code point
_SPACE = _set(" \t\n\r\x0b\x0c")


def _per_text(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(mask, dtype=np.int64))[bounds])


def repeated_words(hashed: np.ndarray) -> int:
    """Words inside 8-word windows that occur twice or more in the text."""
    windows = window_hashes(hashed, REPEAT_WINDOW)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    edge = np.zeros(len(hashed) + 1, dtype=np.int64)
    edge[starts] += 1
    edge[starts + REPEAT_WINDOW] -= 1
    return int((np.cumsum(edge) > 0).sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def measure(block: Words) -> tuple[np.ndarray, np.ndarray]:
    """COUNTS and STATISTICS of each text in a block, one row for each."""
    tally = {name: _per_text(mask[block.data], block.bounds) for name, mask in _CLASSES.items()}
    chars = _per_text(_IS_CHAR[block.data] & ~_SPACE[block.data], block.bounds)
    lines, repeats, distinct, top = (np.zeros(block.texts, dtype=np.int64) for _ in range(4))
    for i in range(block.texts):
        own = block.hash[block.offset[i]:block.offset[i + 1]]
        lines[i] = repeated_lines(block.data[block.bounds[i]:block.bounds[i + 1]].tobytes())
        repeats[i] = repeated_words(own)
        if len(own):
            ordered = np.sort(own)
            runs = np.diff(np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1], [True]))))
            distinct[i], top[i] = len(runs), runs.max()
    n, c = np.maximum(block.count, 1), np.maximum(chars, 1)
    statistics = [np.log1p(block.count), chars / n, tally["symbols"] / c, tally["capitals"] / c, tally["digits"] / c,
                  tally["exclamations"] / c, tally["stops"] / c, distinct / n, top / n, lines / n, repeats / n]
    return np.stack([block.count, chars, tally["symbols"], lines, repeats], axis=1), np.stack(statistics, axis=1)


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``docs`` but for the text, with ``statistics array<double>``."""
    kept = [f for f in docs.schema.fields if f.name != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words(batch.column(text)):
                part = batch.slice(block.first, block.texts)
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(f.name) for f in kept], pa.array(list(measure(block)[1]), pa.list_(pa.float64()))],
                    names=[*[f.name for f in kept], "statistics"])

    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept], "statistics array<double>"])
    return docs.mapInArrow(run, schema)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Forest:
    """Trees fitted on at most ``sample_rows`` labelled documents, drawn by a hash of their id."""
    chosen = (labels.where("doc_id is not null and quality is not null").orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(sample_rows).select("doc_id", "quality"))
    sample = text_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).toPandas()
    sample = sample.sort_values("doc_id", kind="stable")
    x = np.stack(list(sample.statistics)) if len(sample) else np.zeros((0, len(STATISTICS)))
    return fit(x, sample.quality.to_numpy(np.float64), np.array(list(STATISTICS.values())))


def judge(docs: DataFrame, forest: Forest, least_score: float = 0.5) -> DataFrame:
    """The columns of ``docs`` but for ``text``, with COUNTS, ``base_failed``, ``score`` (how
    likely the text is a good one) and ``kept``, which replace columns of the same name.
    A null text counts as one without words."""
    own = [f for f in docs.schema.fields if f.name not in ("text", *COUNTS, "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words(batch.column("text")):
                counts, statistics = measure(block)
                part = batch.slice(block.first, block.texts)
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(f.name) for f in own], *map(pa.array, counts.T.copy()), pa.array(forest.probability(statistics))],
                    names=[*[f.name for f in own], *COUNTS, "score"])

    schema = [*[f"`{f.name}` {f.dataType.simpleString()}" for f in own], *[f"{c} bigint" for c in COUNTS], "score double"]
    counted = docs.mapInArrow(run, ", ".join(schema))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return (counted.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are good enough to train on, with the counts behind the plain rules."""
    docs = table(spark, folder, "documents")
    return judge(docs.select("doc_id", "text"), fit_quality(docs, table(spark, folder, "labels")))
