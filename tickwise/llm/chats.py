"""Chat logs as training texts, without snapshots of a conversation that went on.

Logs often hold a conversation several times, each copy a few turns longer.  Every turn
gets a hash of the conversation up to it.  A conversation whose full hash is that of a
shorter prefix of another is a snapshot and is dropped; equal conversations leave the one
with the smallest id.  The rest are rendered with role markers.

One conversation may hold much of a log.  So turns are sorted into blocks of even size,
places and hashes run within a block, and what came in earlier blocks is added to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.storage import materialize, table

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
PART_CHARS = 10_000_000  # a longer conversation is rendered in several rows
HASHES = ("hash_a", "hash_b")  # 128 bits together, as each name starts its hash anew


def _unmarked(text: Column) -> Column:
    """``text`` with its markers broken up, so that it can't open or close a turn."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def _digest(text: Column) -> Column:
    """128 bits that stand for a text, as short as they can be stored."""
    return F.unhex(F.md5(text))


def _placed_turns(said: DataFrame, part_chars: int) -> DataFrame:
    """Every turn once, with its block, its place in the conversation (from 1), the part its
    text goes to, and the hashes of its block's turns up to it."""
    order = ["talk", F.col("turn").isNull(), "turn", "role", "content", "row"]
    turns = said.drop("shown").distinct().repartitionByRange(*order).withColumn("block", F.spark_partition_id())
    turns = materialize(turns)
    so_far = Window.partitionBy("talk", "block").orderBy(*order[1:])
    earlier = Window.partitionBy("talk").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = turns.groupBy("talk", "block").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("chars")).select(
        "talk", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("chars").over(earlier), F.lit(0)).alias("chars_before"))
    local = turns.withColumns({"place": F.row_number().over(so_far), "chars": F.sum("size").over(so_far) - F.col("size")})
    placed = local.join(blocks, ["talk", "block"]).select(
        "talk", "conv_id", "row", "block", "content", (F.col("place") + F.col("n_before")).alias("place"),
        F.floor((F.col("chars") + F.col("chars_before")) / part_chars).alias("part"))
    up_to = Window.partitionBy("talk", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return materialize(placed.select("talk", "conv_id", "row", "block", "place", "part", *[
        F.bit_xor(F.xxhash64(F.lit(name), "content", "place")).over(up_to).alias(name) for name in HASHES]))


def render_chats(turns: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """``conv_id, n_turns, copies, text, part`` of each maximal conversation in ``turns (conv_id,
    turn, role, text)``; ``copies`` counts the equal conversations it stands for.

    Turns are ordered by ``turn``, null last (equal ones by role, then by a hash of their text), and repeated rows count once.  A null text
    is an empty turn, a null role is ``unknown``, and each row without ``conv_id`` is a
    conversation of its own.  Markers inside a text or role are broken up, so none can open a turn.

    A conversation of more than ``part_chars`` characters has several rows, each of whole
    turns: ``n_turns`` counts those of the row, and ``part`` rises from 0 in their order.
    """
    role, text = F.coalesce("role", F.lit("unknown")), F.coalesce("text", F.lit(""))
    content = _digest(F.concat_ws("\u0000", role, text))
    row = _digest(F.to_json(F.struct("conv_id", "turn", F.hex(content).alias("content"))))
    shown = F.concat(F.lit(TURN_START), _unmarked(role), F.lit("\n"), _unmarked(text), F.lit(TURN_END + "\n"))
    said = turns.select(
        "conv_id", "turn", role.alias("role"), content.alias("content"), row.alias("row"),
        F.when(F.col("conv_id").isNull(), F.concat(F.lit("row "), F.hex(row))).otherwise(F.concat(F.lit("id "), F.col("conv_id").cast("string"))).alias("talk"),
        F.length(shown).cast("bigint").alias("size"), shown.alias("shown"))
    placed = _placed_turns(said, part_chars)

    by_block = Window.partitionBy("talk").orderBy("block")
    earlier, all_blocks = by_block.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("talk")
    blocks = materialize(placed.groupBy("talk", "conv_id", "block").agg(F.max("place").alias("end"), *[
        F.max_by(name, "place").alias(name) for name in HASHES]).select(
            "talk", "conv_id", "block", F.max("end").over(all_blocks).alias("length"),
            *[F.coalesce(F.bit_xor(name).over(earlier), F.lit(0)).alias(f"{name}_before") for name in HASHES],
            *[F.bit_xor(name).over(all_blocks).alias(f"{name}_whole") for name in HASHES]))

    whole = blocks.select("talk", "conv_id", F.col("length").alias("place"), *[F.col(f"{name}_whole").alias(name) for name in HASHES]).distinct()
    equal = whole.groupBy("place", *HASHES).agg(
        F.min(F.struct(F.col("conv_id").isNull().alias("late"), "conv_id", "talk")).alias("first"), F.count(F.lit(1)).alias("copies"))
    prefixes = placed.join(blocks.drop("conv_id"), ["talk", "block"]).where("place < length").select(
        "place", *[F.col(name).bitwiseXOR(F.col(f"{name}_before")).alias(name) for name in HASHES]).distinct()
    maximal = equal.join(prefixes, ["place", *HASHES], "left_anti").select("first.talk", "copies")

    # Joined by block first, so that the turns of a long conversation stay spread.
    kept = placed.join(blocks.select("talk", "block").join(maximal, "talk"), ["talk", "block"])
    texts = said.groupBy("row").agg(F.first("shown").alias("shown"))
    parts = kept.join(texts, "row").groupBy("talk", "conv_id", "copies", "part").agg(
        F.array_sort(F.collect_list(F.struct("place", "shown"))).alias("turns"))
    return parts.select("conv_id", F.size("turns").alias("n_turns"), "copies", F.array_join("turns.shown", "").alias("text"), "part")


def conversation_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All logged conversations as training texts, each in its longest version only."""
    return render_chats(table(spark, folder, "conversations"))
