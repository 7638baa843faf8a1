"""Logged conversations as chat training texts.

Chat logs often store a conversation again after every turn.  Rolling hashes of the
turns so far tell which stored conversations are the beginning of a longer one; only
the longest are kept, and rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strayline.llm.tables import read_table, stored

TEMPLATE = "<|{role}|>\n{text}<|end|>\n"


def whole_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, turns in order, and prefixes, the hash of the first 1, 2, ... turns.

    ``turns`` has conv_id, turn, role and text.  Repeated rows count once; turns with
    the same number follow each other by role and text.  A null role is ``unknown``, a
    null text empty; rows without a conversation go.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_set(said)).alias("turns"))

    def roll(hashes: Column, t: Column) -> Column:
        last = F.coalesce(F.try_element_at(hashes, F.lit(-1)), F.lit(""))
        return F.array_append(hashes, F.md5(F.concat_ws("\n", last, F.length(t["role"]), t["role"], t["text"]).cast("binary")))

    return whole.withColumn("prefixes", F.aggregate("turns", F.array().cast("array<string>"), roll))


def maximal_conversations(whole: DataFrame) -> DataFrame:
    """Drop conversations that begin a longer one; of equal ones the least conv_id stays.

    ``whole`` comes from ``whole_conversations`` and should be stored.
    """
    begun = whole.select(F.explode(F.slice("prefixes", F.lit(1), F.size("prefixes") - 1)).alias("all")).distinct()
    ends = whole.select("conv_id", F.element_at("prefixes", -1).alias("all")).groupBy("all").agg(F.min("conv_id").alias("conv_id"))
    return whole.join(ends.join(begun, "all", "left_anti").select("conv_id"), "conv_id", "left_semi")


def rendered(turns: str, template: str = TEMPLATE) -> Column:
    """An array of turns as one text; ``template`` holds {role} and {text}."""
    before, _, rest = template.partition("{role}")
    between, _, after = rest.partition("{text}")
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(before), t["role"], F.lit(between), t["text"], F.lit(after))), "")


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation that no longer one continues, as a chat text."""
    whole = stored(whole_conversations(read_table(spark, folder, "conversations", "conv_id", "turn", "role", "text")), "conversations")
    return maximal_conversations(whole).select("conv_id", F.size("turns").alias("n_turns"), rendered("turns").alias("text"))
