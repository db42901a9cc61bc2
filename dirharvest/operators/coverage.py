"""How complete a search for ids is, judged by how often each id was found.

This is the capture-recapture method of ecology. Searches are traps: where many ids were found by one search only, many
more were found by none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NORMAL_95 = 1.96


def unseen_ids(found: DataFrame, group: str, search: str, id_column: str) -> DataFrame:
    """Per ``group``: how many ids there probably are, given each ``id_column`` that each ``search`` found.

    ``searches`` found something, ``ids`` were found, ``once`` and ``twice`` by so many searches. ``estimated`` is Chao's
    estimate of all ids, which is a lower bound where some ids are harder to find than others, and ``low`` to ``high`` its
    95 % interval. Repeated rows count once; rows with a null count nowhere. With at most one id found once, nothing
    suggests unseen ids, and all three equal ``ids``.
    """
    rows = found.select(group, search, id_column).dropna().distinct()
    searches = rows.groupBy(group).agg(F.count_distinct(search).alias("searches"))
    times = rows.groupBy(group, id_column).agg(F.count("*").alias("times"))
    counts = times.groupBy(group).agg(F.count("*").alias("ids"), F.count_if(F.col("times") == 1).alias("once"),
                                      F.count_if(F.col("times") == 2).alias("twice"))
    once, more = F.col("once").cast("double"), F.col("twice") + F.lit(1.0)
    share = (F.col("searches") - 1) / F.col("searches")
    unseen = share * once * (once - 1) / (2 * more)
    variance = (unseen + share * share * once * (2 * once - 1) * (2 * once - 1) / (4 * more * more)
                + share * share * once * once * F.col("twice") * (once - 1) * (once - 1) / (4 * more * more * more * more))
    spread = F.exp(NORMAL_95 * F.sqrt(F.log(1 + variance / (unseen * unseen))))
    added = {"estimated": unseen, "low": unseen / spread, "high": unseen * spread}
    return counts.join(searches, group).select(
        group, "searches", "ids", "once", "twice",
        *[(F.col("ids") + F.when(unseen > 0, F.round(n)).otherwise(0).cast("long")).alias(name) for name, n in added.items()])
