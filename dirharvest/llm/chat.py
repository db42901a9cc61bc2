"""Chat logs as training texts, one per maximal conversation.

A chat service often logs the whole conversation again after every turn. Each turn gets the hash of the conversation up to
and including it, as a running sum of position-dependent hashes. A conversation whose last hash appears inside a longer one
is an earlier snapshot of it and is dropped; equal conversations leave one. What is left is rendered with role markers.

Everything is built-in DataFrame functions. A conversation is cut into parts of ``part_turns`` turns, for the running sums as
for the texts, so that a very long one never has to fit one task or one row, even if all its turns have the same number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dirharvest.llm.staging import staged

START, END = "<|im_start|>", "<|im_end|>"
# Running sums stay exact: 2^31 turns of 62-bit hashes fit 38 digits.
SUM = "decimal(38,0)"


def _running(value: Column, part: Column) -> Column:
    """Sum of ``value`` over the conversation's turns so far, within its part."""
    order = Window.partitionBy("conversation", part).orderBy("turn", "role", "text")
    return F.sum(value).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def numbered_turns(turns: DataFrame, part_turns: int) -> DataFrame:
    """Distinct turns with their ``place`` (from 0) in the conversation, its ``part`` and the conversation's ``length``.

    Range partitions cut the ordered turns into slices of similar size, whatever their numbers are. Turns are numbered inside
    a slice; those of the conversation's earlier slices are added.
    """
    order = ("turn", "role", "text")
    sliced = staged(turns.distinct().repartitionByRange("conversation", *order).withColumn("slice", F.spark_partition_id()), "chat-slices")
    sizes = sliced.groupBy("conversation", "slice").agg(F.count("*").alias("size"))
    whole = Window.partitionBy("conversation")
    sizes = sizes.select(F.col("conversation").alias("c"), F.col("slice").alias("s"), F.sum("size").over(whole).alias("length"),
                         (F.sum("size").over(whole.orderBy("slice")) - F.col("size")).alias("before"))
    within = F.row_number().over(Window.partitionBy("conversation", "slice").orderBy(*order)) - 1
    placed = sliced.withColumn("within", within).join(
        sizes, F.col("conversation").eqNullSafe(F.col("c")) & (F.col("slice") == F.col("s")))
    place = F.col("before") + F.col("within")
    return placed.select("conversation", *order, place.alias("place"), F.floor(place / part_turns).alias("part"), "length")


def prefix_hashes(placed: DataFrame) -> DataFrame:
    """``placed`` with ``prefix``, the hash of the conversation up to and including each turn."""
    # two independent hashes of each turn at its place; halves keep the sums in range
    value = [F.shiftright(F.xxhash64(F.lit(salt), "place", F.col("role").isNull(), "role", F.col("text").isNull(), "text"), 1)
             .cast(SUM) for salt in (1, 2)]
    hashed = placed.withColumns({"h1": value[0], "h2": value[1]})
    parts = hashed.groupBy("conversation", "part").agg(F.sum("h1").alias("s1"), F.sum("h2").alias("s2"))
    earlier = Window.partitionBy("conversation").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("conversation").alias("c"), F.col("part").alias("p"),
                         *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).cast(SUM).alias(s) for s in ("s1", "s2")])
    summed = hashed.withColumns({f"r{i}": _running(F.col(f"h{i}"), F.col("part")) for i in (1, 2)})
    joined = summed.join(parts, F.col("conversation").eqNullSafe(F.col("c")) & (F.col("part") == F.col("p")))
    prefix = F.struct((F.col("r1") + F.col("s1")).cast("string").alias("h1"), (F.col("r2") + F.col("s2")).cast("string").alias("h2"))
    return joined.select(*placed.columns, prefix.alias("prefix"))


def format_chats(turns: DataFrame, part_turns: int = 1000, conversation_column: str = "conv_id", turn_column: str = "turn",
                 role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Rendered texts of the maximal conversations: id, ``part``, ``n_turns`` of the part, ``n_copies``, ``text``.

    Joined in order of ``part``, a conversation's texts are its whole rendering. Conversations that equal each other,
    or the first turns of a longer one, are represented by it; of equal ones the smallest id stays and ``n_copies``
    says how many there were. Turns are ordered by number, then by role and text, nulls first; a turn logged twice
    counts once. A null role renders as ``unknown``, a null text as empty, and rows with a null id form one conversation.
    Other columns are ignored.
    """
    given = turns.select(F.col(conversation_column).alias("conversation"), F.col(turn_column).alias("turn"),
                         F.col(role_column).alias("role"), F.col(text_column).alias("text"))
    hashed = staged(prefix_hashes(numbered_turns(given, part_turns)), "chat-turns")
    last = F.col("place") == F.col("length") - 1
    whole = hashed.where(last).groupBy("place", "prefix").agg(
        F.min(F.struct(F.col("conversation").isNull().alias("none"), "conversation")).alias("first"), F.count("*").alias("n_copies"))
    # prefixes that some conversation continues
    continued = hashed.where(~last).select("place", "prefix").distinct()
    maximal = whole.join(continued, ["place", "prefix"], "left_anti")
    # joined part by part, a long conversation is spread over many tasks
    maximal = maximal.select(F.col("first.conversation").alias("c"), "n_copies",
                             F.explode(F.sequence(F.lit(0), F.floor(F.col("place") / part_turns))).alias("p"))
    role, text = F.coalesce("role", F.lit("unknown")), F.coalesce("text", F.lit(""))
    rendered = F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))
    kept = hashed.join(maximal, F.col("conversation").eqNullSafe(F.col("c")) & (F.col("part") == F.col("p")))
    parts = kept.groupBy("conversation", "part", "n_copies").agg(
        F.array_sort(F.collect_list(F.struct("place", rendered.alias("text")))).alias("turns"))
    return parts.select(F.col("conversation").alias(conversation_column), F.col("part").cast("int").alias("part"),
                        F.size("turns").alias("n_turns"), "n_copies", F.array_join("turns.text", "").alias("text"))
