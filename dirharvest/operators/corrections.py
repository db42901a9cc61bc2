"""Hand-kept spelling corrections, applied as data.

* Whole-value sets (``registry``, ``municipality``, ``match_key``) are joined on the value: a left join
  against the set, one rule per wrong value (lowest position first). The planner broadcasts the set when
  its measured size is under the broadcast threshold and falls back to a shuffle join beyond it.
* Substring sets (``region``, ``circuit``, ``district``) are an ordered fold of literal replacements: the set's
  rules become one array, and a native fold over it rewrites each text. An ordered fold needs all its rules beside each
  text, so a set must fit one row; its size changes neither the plan nor the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_value_rules(corrections: DataFrame, set_name: str) -> DataFrame:
    """(wrong, fixed) of one set, one row per wrong value: the rule with the lowest position wins."""
    return (corrections.where(F.col("set_name") == set_name)
            .groupBy("wrong")
            .agg(F.min_by("fixed", F.struct("position", "correction_id")).alias("fixed")))


def replace_values(df: DataFrame, column: str, corrections: DataFrame, set_name: str,
                   output: str | None = None) -> DataFrame:
    """Whole-value corrections: ``output`` (default: ``column`` itself) gets the fixed value when the value
    equals a rule's wrong value exactly, else the value. A fixed value is not fed to further rules."""
    rules = whole_value_rules(corrections, set_name).withColumnsRenamed({"wrong": "_wrong", "fixed": "_fixed"})
    joined = df.join(rules, df[column] == rules["_wrong"], "left")
    return (joined.withColumn(output or column, F.coalesce(F.col("_fixed"), F.col(column)))
            .drop("_wrong", "_fixed"))


def apply_substring_set(df: DataFrame, source: str, target: str, corrections: DataFrame,
                        set_name: str) -> DataFrame:
    """``df`` with ``target`` set to ``source`` after every rule of the substring set, in position order.

    Each rule replaces every non-overlapping occurrence of its wrong text, taken literally; case-sensitive.
    """
    rules = (corrections.where(F.col("set_name") == set_name).where("wrong IS NOT NULL AND fixed IS NOT NULL")
             .agg(F.sort_array(F.collect_list(F.struct("position", "correction_id", "wrong", "fixed"))).alias("rules")))
    fixed = F.aggregate("_rules", F.col("_text"), lambda text, rule: F.replace(text, rule["wrong"], rule["fixed"]))
    held = df.withColumns({"_text": F.col(source), "_rules": rules.scalar()})
    return held.withColumn(target, fixed).drop("_text", "_rules")
