"""From raw documents to packed training sequences.

STAGES are applied in order.  Each takes ``(spark, docs, folder)``, where ``docs`` is what
the stage before kept, and all but the last return the columns of ``documents``.
``run`` writes what each stage returns to the cluster's shared folder and reads it again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import near_duplicates, packing, personal_data, quality, toxicity
from tickwise.llm.storage import materialize, table
from tickwise.session import shared_dir


def _rows_with_text(docs: DataFrame) -> DataFrame:
    """Whole rows in one column, so that no name clashes with what an operator adds."""
    return docs.select(F.struct("*").alias("row"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely toxic than not go."""
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels"), F.lit(True))
    return toxicity.score_toxicity(_rows_with_text(docs), model).where("score < 0.5").select("row.*")


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that break the quality rules go."""
    model = quality.fit_quality(docs, table(spark, folder, "labels"))
    return quality.judge(_rows_with_text(docs), model).where("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies stays; so does one of equal rows."""
    key = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])
    keyed = docs.select(F.struct("*").alias("row"), "text", key.alias("key"))
    groups = materialize(near_duplicates.near_duplicate_groups(keyed, id_column="key"))
    counts = groups.where("kept").groupBy("key").count()
    once = keyed.join(counts.where("count = 1"), "key", "left_semi")
    repeated = keyed.join(counts.where("count > 1"), "key", "left_semi").dropDuplicates(["row"])
    return once.unionByName(repeated).select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers give way to tags."""
    judge = personal_data.fit_judge(materialize(personal_data.find_candidates(docs.select("text")).drop("text")))
    clean = personal_data.redact(_rows_with_text(docs), judge)
    length = F.when(F.col("text") == F.col("row.text"), F.col("row.n_chars")).otherwise(F.length("text"))
    return clean.select(F.col("row").withField("text", F.col("text")).withField("n_chars", length.cast("bigint")).alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces and their places in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near duplicates", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = table(spark, folder, "documents")
    place = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{k}")
        docs = spark.read.parquet(f"{place}/{k}")
    return docs
