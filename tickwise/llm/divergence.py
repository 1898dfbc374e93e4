"""How the sources of a corpus differ in the words they use.

Every task sums the terms of its documents and stores them.  From then on only digests of
fixed width are shuffled, not terms.  Terms are counted by one digest; the least and the
greatest second digest among them show whether terms share the first, and such terms are
counted apart.  The text is joined back for the terms that are reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.letters import letter_runs, summed
from tickwise.llm.storage import stored, table

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
SCALE = 1_000_000_000
PRIOR = 5
CELL_VALUES = 50_000  # shares that are compared in one group
TERM = ["lang", "digest", "split"]  # ``split`` is the second digest where terms share the first, else 0
SOURCE = ["lang", "source"]


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term`` with occurrences ``n`` and documents ``docs``, summed by task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counts() -> Iterator[pa.Table]:
            for batch in batches:
                for runs in letter_runs(batch.column(2), latin=False):
                    found = pa.table({"text": runs.text, "code": runs.words.indices}).group_by(
                        ["text", "code"], use_threads=False).aggregate([([], "count_all")])
                    rows = pa.array(found["text"].to_numpy() + runs.first)
                    yield pa.table({"lang": batch.column(0).take(rows), "source": batch.column(1).take(rows),
                                    "term": runs.words.dictionary.take(found["code"].combine_chunks()).cast(pa.string()),
                                    "n": found["count_all"], "docs": np.ones(len(rows), dtype=np.int64)})

        yield from summed(counts(), ["lang", "source", "term"])

    return docs.select(*SOURCE, "text").mapInArrow(run, "lang string, source string, term string, n bigint, docs bigint")


def kept_counts(terms: DataFrame, least_documents: int) -> DataFrame:
    """The counts ``n`` of the terms kept in each language, per source.

    ``terms`` has the two digests ``digest`` and ``check``."""
    key = TERM[:2]

    def often(rows: DataFrame, by: list[str]) -> DataFrame:
        return rows.withColumn("_docs", F.sum("docs").over(Window.partitionBy(*by))).where(F.col("_docs") >= least_documents).drop("_docs", "docs")

    # One shuffle by term serves the sums per source and those over all sources.
    sums = (terms.select(*SOURCE, "digest", "check", "n", "docs").repartition(*key).groupBy(*SOURCE, "digest")
            .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.min("check").alias("least"), F.max("check").alias("most")))
    every = Window.partitionBy(*key)
    found = stored(often(sums, key).withColumn("shared", F.min("least").over(every) < F.max("most").over(every)).drop("least", "most"))
    shared = stored(found.where("shared").select(*key).distinct())
    apart = (terms.join(shared, key, "left_semi").groupBy(*SOURCE, "digest", F.col("check").alias("split"))
             .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    alone = found.where("not shared").select(*SOURCE, "digest", F.lit(0).cast("bigint").alias("split"), "n")
    return stored(alone.unionByName(often(apart, TERM)))


def named(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """``rows`` with the text of their terms as ``item``."""
    wanted = stored(rows.select(*TERM).distinct())
    fits = (F.col("split") == 0) | (F.col("split") == F.col("check"))
    names = terms.join(wanted, TERM[:2]).where(fits).groupBy(*TERM).agg(F.min("term").alias("item"))
    return rows.join(names, TERM)


def share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in billionths, in exact arithmetic."""
    whole = [F.coalesce(c, F.lit(0)).cast("decimal(19,0)") for c in (n, total, terms)]
    part = F.lit(SCALE).cast("decimal(10,0)") * (whole[0] + F.lit(PRIOR).cast("decimal(1,0)"))
    all_terms = whole[1] + F.lit(PRIOR).cast("decimal(1,0)") * whole[2]
    return F.call_function("div", part, F.nullif(all_terms, F.lit(0))) + 1  # null without kept terms


def _distances(cell: pd.DataFrame) -> pd.DataFrame:
    """The summed differences of all sources over the terms of one cell."""
    sources = cell[cell["digest"].isna()].sort_values("source", ignore_index=True)
    counted = cell[cell["digest"].notna()]
    term = counted.groupby(["digest", "split"]).ngroup().to_numpy()
    terms = int(cell["terms"].iat[0])  # terms of the cell
    shares = np.tile(sources["p"].to_numpy(dtype=np.int64), (terms, 1))
    shares[term, sources["source"].searchsorted(counted["source"])] = counted["p"]
    value = np.array([np.abs(shares - shares[:, [i]]).sum(axis=0) for i in range(len(sources))])
    one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
    names = sources["source"].to_numpy()
    return pd.DataFrame({"lang": cell["lang"].iat[0], "source": names[one], "item": names[other], "value": value[one, other]})


def source_distances(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """``lang, source, item, value``: each source with each other of its language, and the
    summed differences of their shares.

    ``shares`` holds the share ``p`` of the terms that a source has; ``sources`` the number
    of ``terms`` of its language and the share ``base`` of a term that it has not."""
    size = sources.groupBy("lang").agg(F.max("terms").alias("_terms"), F.count(F.lit(1)).alias("_sources"))
    size = size.select("lang", F.greatest(F.lit(1), F.ceil(F.col("_terms") * F.col("_sources") / CELL_VALUES)).cast("int").alias("cells"))
    cell = F.pmod(F.xxhash64("digest", "split"), "cells").cast("int")
    counted = shares.join(size, "lang").select(*SOURCE, cell.alias("cell"), "digest", "split", "p")
    terms = counted.select("lang", "cell", "digest", "split").distinct().groupBy("lang", "cell").agg(F.count(F.lit(1)).alias("terms"))
    everywhere = sources.join(size, "lang").select(
        *SOURCE, F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("cell"), F.lit(None).cast("bigint").alias("digest"),
        F.lit(None).cast("bigint").alias("split"), F.coalesce("base", F.lit(0)).alias("p"))
    rows = counted.unionByName(everywhere).join(terms, ["lang", "cell"], "left").fillna(0, ["terms"])
    parts = rows.groupBy("lang", "cell").applyInPandas(_distances, "lang string, source string, item string, value bigint")
    return parts.groupBy(*SOURCE, "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS,
                      digest_bits: int = 64) -> DataFrame:
    """What sets the sources of each language apart: ``lang, source, part, item, value, rank``.

    Part "pair" ranks the other sources by how much their use of terms differs, part "term"
    the ``top_terms`` terms that a source uses more than its language does.  Values are
    smoothed shares in billionths.  Terms are runs of A-Z, a-z and characters beyond ASCII,
    A-Z in lower case, and count from ``least_documents`` documents of a language on.

    ``docs`` has ``text, lang, source``; null ones count as empty, repeated rows count each
    time, other columns are ignored.  A source without terms is compared all the same.  An
    empty table gives no rows, a language with one source no pairs.  A very long text is read
    whole."""
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in (*SOURCE, "text")])
    found = stored(count_terms(docs)).withColumns({
        "digest": F.shiftright(F.xxhash64("term"), 64 - digest_bits), "check": F.xxhash64(F.lit(1), "term")})
    counts = kept_counts(found, least_documents)

    totals = counts.groupBy(*TERM).agg(F.sum("n").alias("total"))
    langs = totals.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.count(F.lit(1)).alias("terms"))
    sources = stored(
        docs.select(*SOURCE).distinct()
        .join(counts.groupBy(*SOURCE).agg(F.sum("n").alias("source_total")), SOURCE, "left").join(langs, "lang", "left")
        .fillna(0, ["terms"]).withColumn("base", share(F.lit(0), F.col("source_total"), F.col("terms"))))
    shares = stored(
        counts.join(totals, TERM).join(sources.drop("base"), SOURCE)
        .withColumns({"p": share(F.col("n"), F.col("source_total"), F.col("terms")),
                      "q": share(F.col("total"), F.col("lang_total"), F.col("terms"))}))

    pairs = source_distances(shares, sources).select(
        *SOURCE, F.lit("pair").alias("part"), "item", "value",
        F.row_number().over(Window.partitionBy(*SOURCE).orderBy(F.desc("value"), "item")).alias("rank"))
    # All terms as good as the last one stay until their texts decide.
    first = Window.partitionBy(*SOURCE).orderBy(F.desc("value"))
    best = (shares.where("p > q").select(*SOURCE, "digest", "split", (F.col("p") - F.col("q")).alias("value"))
            .withColumn("rank", F.rank().over(first)).where(F.col("rank") <= top_terms))
    terms = named(stored(best), found).select(
        *SOURCE, F.lit("term").alias("part"), "item", "value",
        F.row_number().over(first.orderBy(F.desc("value"), "item")).alias("rank"))
    return pairs.unionByName(terms.where(F.col("rank") <= top_terms))


def document_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of the documents differ in each language."""
    return source_divergence(table(spark, folder, "documents"))
