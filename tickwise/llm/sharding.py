"""Training shards that each hold the same mixture of sources.

Proportional stratified interleaving: the rows of every source are shuffled by a
seeded hash and ranked, and all rows are then ordered by their fractional rank
``(rank + start) / rows of the source``.  Any contiguous cut of that order holds every
source in proportion, up to one row, so the shards are equal cuts of it.  The start lies
between 0 and 1 and is drawn once per source, so that many small sources don't all have
their rows at the same places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.ranking import with_rank
from tickwise.llm.storage import materialize, table

SHARDS = 16


def stratified_shards(rows: DataFrame, key: str, stratum: str, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (the place in it, from 0).

    Row counts of shards differ by one at most.  ``rows`` should be small rows
    that name the documents.  A null stratum is a stratum of its own, a null key
    is a key like any other, and repeated rows each get a slot.  Columns of ``rows`` that
    are called ``shard`` or ``slot`` are replaced.
    """
    names = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    every = F.xxhash64(F.lit(seed), *[F.col(c) for c in names])
    rows = materialize(rows.select(F.struct(*names).alias("row"), F.xxhash64(F.lit(seed), key).alias("_draw"),
                                   every.alias("_tie"),
                                   F.coalesce(F.concat(F.lit("="), F.col(stratum).cast("string")), F.lit("")).alias("_stratum")))
    n = rows.count()
    even = F.col("_draw") / F.lit(2.0 ** 64) + 0.5
    inside = with_rank(rows, ["_stratum"], even, ["_draw", "_tie"], n)
    begin = (F.xxhash64(F.lit(seed), "_stratum") / F.lit(2.0 ** 64) + 0.5)
    placed = (inside.withColumn("_share", (F.col("rank") + begin) / F.col("group_rows")).drop("rank", "group_rows")
              .withColumn("_all", F.lit(0)))
    placed = with_rank(placed, ["_all"], F.col("_share"), ["_share", "_stratum", "_tie"], n)
    shard = F.expr(f"rank * {shards} div group_rows")
    first = F.expr(f"(shard * group_rows + {shards - 1}) div {shards}")
    return (placed.withColumn("shard", shard).withColumn("slot", F.col("rank") - first)
            .select("row.*", F.col("shard").cast("int").alias("shard"), "slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deals all documents into 16 shards with row counts at most one apart, each with
    the corpus' mixture of sources.  Equal texts are placed independently."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return stratified_shards(docs, "doc_id", "source").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
