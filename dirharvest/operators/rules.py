"""Spelling rules learned from corrections of whole names.

Each wrong name is aligned with its right form, letter by letter. What was replaced, with up to ``CONTEXT`` letters around it,
is a possible rule. A rule is good when many corrections follow it and few right names would be damaged by it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTEXT = 3
START, END = "^", "$"


def replaced_parts(wrong: str, fixed: str) -> list[tuple[int, int, int, int]]:
    """The fewest edits from one text to another, as parts: start and end in ``wrong``, start and end in ``fixed``."""
    cost = [list(range(len(fixed) + 1))]
    for i, a in enumerate(wrong, 1):
        row = [i]
        for j, b in enumerate(fixed, 1):
            row.append(min(cost[-1][j - 1] + (a != b), cost[-1][j] + 1, row[-1] + 1))
        cost.append(row)
    parts, i, j = [], len(wrong), len(fixed)
    while i or j:
        to = (i, j)
        if i and j and cost[i][j] == cost[i - 1][j - 1] + (wrong[i - 1] != fixed[j - 1]):
            i, j = i - 1, j - 1
        elif i and cost[i][j] == cost[i - 1][j] + 1:
            i -= 1
        else:
            j -= 1
        if cost[to[0]][to[1]] == cost[i][j]:
            continue
        if parts and (parts[-1][0], parts[-1][2]) == to:  # neighbouring edits are one part
            parts[-1] = (i, parts[-1][1], j, parts[-1][3])
        else:
            parts.append((i, to[0], j, to[1]))
    return parts[::-1]


def _replacements(wrong: pd.Series, fixed: pd.Series) -> pd.Series:
    return pd.Series([[{"before": a[max(i - CONTEXT, 0):i], "old": a[i:k], "new": b[j:m], "after": a[k:k + CONTEXT]}
                       for i, k, j, m in replaced_parts(a, b)] for a, b in zip(wrong, fixed)], dtype=object)


def learn_rules(pairs: DataFrame, names: DataFrame, least_support: int = 2) -> DataFrame:
    """Replacements that several corrections (``wrong``, ``fixed``) share: the text ``wrong``, what it becomes (``fixed``), how many
    corrections follow the rule (``support``) and how many right ``names`` hold its text although they are right (``exceptions``).

    ``^`` and ``$`` stand for the start and the end of a name. Of the rules that explain a correction equally, which differ in
    the letters around the replacement, the most reliable one counts. Repeated, null and unchanged pairs teach nothing.
    """
    marked = [F.concat(F.lit(START), F.col(c), F.lit(END)).alias(c) for c in ("wrong", "fixed")]
    pairs = pairs.select("wrong", "fixed").dropna().where("wrong <> fixed").distinct().select(*marked)
    replacements = F.pandas_udf(_replacements, "array<struct<before:string,old:string,new:string,after:string>>")
    edits = pairs.select(F.struct("wrong", "fixed").alias("pair"), F.posexplode(replacements("wrong", "fixed")).alias("place", "edit"))
    sizes = F.sequence(F.lit(0), F.lit(CONTEXT))
    around = edits.select("*", F.explode(sizes).alias("left")).select("*", F.explode(sizes).alias("right"))
    around = around.where((F.col("left") <= F.length("edit.before")) & (F.col("right") <= F.length("edit.after")))
    before, after = F.right("edit.before", F.col("left")), F.left("edit.after", F.col("right"))
    tried = around.select("pair", "place", F.concat(before, "edit.old", after).alias("wrong"), F.concat(before, "edit.new", after).alias("fixed"))
    tried = tried.where("wrong <> ''")
    shared = tried.groupBy("wrong", "fixed").agg(F.count_distinct("pair").alias("support")).where(F.col("support") >= least_support)

    # the texts of all names up to the length of the longest rule, so that rules meet names in a plain join
    right = names.toDF("name").dropna().distinct().select(F.concat(F.lit(START), "name", F.lit(END)).alias("name"))
    longest = shared.agg(F.coalesce(F.max(F.length("wrong")), F.lit(1))).scalar()
    texts = right.select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("at"))
    texts = texts.select("name", "at", F.explode(F.sequence(F.lit(1), F.least(longest, F.length("name") - F.col("at") + 1))).alias("size"))
    texts = texts.select("name", F.substring("name", F.col("at"), F.col("size")).alias("wrong"))
    damaged = texts.join(shared.select("wrong").distinct(), "wrong", "left_semi").distinct().groupBy("wrong").agg(
        F.count("*").alias("exceptions"))
    rules = shared.join(damaged, "wrong", "left").select("wrong", "fixed", "support", F.coalesce("exceptions", F.lit(0)).alias("exceptions"))

    # one more exception than seen keeps a rule that two corrections share from beating one that twenty share
    reliable = F.col("support") / (F.col("support") + F.col("exceptions") + 1)
    best = F.max_by(F.struct("wrong", "fixed", "support", "exceptions"), F.struct(reliable, -F.length("wrong"), "wrong", "fixed"))
    return tried.join(rules, ["wrong", "fixed"]).groupBy("pair", "place").agg(best.alias("rule")).select("rule.*").distinct()
