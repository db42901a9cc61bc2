"""Links from building names, as municipality pages show them, to building ids.

A name and a building are compared only if they share one of the name's rarest letter patterns: a word in which one letter may
be anything, alone or together with the municipality. A misspelt letter thus costs no link, and words that most names
have are never joined on. How much each kind of agreement says is learned from all compared pairs by expectation
maximisation, which needs no known links: it splits the pairs into links and others so that agreements are explained best.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirharvest.operators.reconcile import with_match_key

PATTERNS_PER_NAME = 3
MOST_LETTERS = 8
# What learning starts from, and what keeps a small weight beside the pairs seen, so that a single misspelt name among many clean
# ones is still linked: the share of letters wrong in names of linked pairs, how many letters differ in other pairs, and how
# often linked and other pairs lie in another or in the same municipality.
WRONG_LETTERS = 0.2
OTHER_LETTERS = np.array([1, 1, 1, 2, 2, 3, 4, 6, 80]) / 100
TOWNS = np.array([[0.1, 0.9], [0.7, 0.3]])
GUESS_WEIGHT = 0.05
ROUNDS = 100


def _patterns(name: str, town: str) -> Column:
    """Letter patterns of a name: every word with one letter left open, alone and with the municipality."""
    words = F.filter(F.split(name, " "), lambda w: F.length(w) > 0)
    open_words = F.flatten(F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(1), F.length(w)), lambda i: F.overlay(w, F.lit("*"), i, F.lit(1)))))
    local = F.when(F.col(town).isNotNull(), F.transform(open_words, lambda p: F.concat(F.col(town).cast("string"), F.lit(" "), p)))
    return F.array_distinct(F.concat(open_words, F.coalesce(local, F.array().cast("array<string>"))))


def _compared(names: DataFrame, buildings: DataFrame) -> DataFrame:
    """Pairs of a name (``name``, ``town``) and a row of ``buildings`` (name ``other``, municipality ``place``) worth comparing."""
    index = buildings.select("*", F.explode(_patterns("other", "place")).alias("pattern"))
    common = index.groupBy("pattern").agg(F.count("*").alias("n"))
    sought = names.select("name", "town", F.explode(_patterns("name", "town")).alias("pattern")).join(common, "pattern")
    local = F.col("pattern").contains(" ")
    rarest = F.slice(F.sort_array(F.collect_list(F.struct("n", "pattern"))), 1, PATTERNS_PER_NAME)
    chosen = sought.groupBy("name", "town", local.alias("local")).agg(rarest.alias("rarest"))
    keys = chosen.select("name", "town", F.explode("rarest.pattern").alias("pattern"))
    return keys.join(index, "pattern").drop("pattern").distinct()


def match_weights(counts: dict[tuple[int, int | None, bool], int]) -> dict[tuple[int, int | None], float]:
    """Odds that a pair with the given differences is a link: the number of different letters (up to ``MOST_LETTERS``), and the
    same municipality (1), another (0) or an unknown one (None).

    ``counts`` has the number of pairs with each combination, and whether no other building is closer to the name. Only these
    pairs can be links while learning; all others show how much buildings differ that are not meant. Each wrong letter makes
    a link less likely by the same factor.
    """
    n = np.array(list(counts.values()), float)
    letters, closest = np.array([k[0] for k in counts]), np.array([k[2] for k in counts])
    town = np.array([-1 if k[1] is None else k[1] for k in counts])
    wrong, other_letters, towns, linked = WRONG_LETTERS, OTHER_LETTERS, TOWNS, 0.5

    def odds() -> np.ndarray:
        # more different letters never speak more for a link, though numbered buildings such as "II" may make it seem so
        by_letters = np.minimum.accumulate((1 - wrong) * wrong ** np.arange(MOST_LETTERS + 1) / other_letters)[letters]
        return linked / (1 - linked) * by_letters * np.where(town < 0, 1.0, (towns[0] / towns[1])[town])

    def mixed(column: np.ndarray, weight: np.ndarray, guess: np.ndarray) -> np.ndarray:
        seen = np.bincount(column[column >= 0], weight[column >= 0], len(guess))
        return (1 - GUESS_WEIGHT) * seen / seen.sum() + GUESS_WEIGHT * guess if seen.sum() else guess

    for _ in range(ROUNDS):
        link = np.where(closest, odds() / (1 + odds()), 0.0)
        yes, no = n * link, n * (1 - link)
        wrong = GUESS_WEIGHT * WRONG_LETTERS + (1 - GUESS_WEIGHT) * (yes * letters).sum() / max((yes * (letters + 1)).sum(), 1e-9)
        other_letters = mixed(letters, no, OTHER_LETTERS)
        towns = np.array([mixed(town, yes, TOWNS[0]), mixed(town, no, TOWNS[1])])
        linked = (yes.sum() + 0.5) / (n[closest].sum() + 1)
    return {kind[:2]: value for kind, value in zip(counts, odds().tolist())}


def link_building_names(names: DataFrame, buildings: DataFrame, corrections: DataFrame) -> DataFrame:
    """The building most likely meant by each (id_municipio_tjsp, imovel), with the link's probability; NULL when no building is
    more likely than not.

    Names are compared by their match keys. All candidates of a name compete, so buildings that can't be told apart are not
    linked. A name that a single building has, in the same municipality, is always linked to it.
    """
    names = with_match_key(names.select("id_municipio_tjsp", "imovel").distinct(), "imovel", corrections, "name")
    known = with_match_key(buildings.select("id_imovel", "imovel", F.col("id_municipio_tjsp").alias("place")), "imovel", corrections, "other")
    known = known.groupBy("other", "place").agg(F.min("id_imovel").alias("id_imovel"), F.count_distinct("id_imovel").alias("alike"))
    known = known.join(known.groupBy("other").agg(F.sum("alike").alias("bearers")), "other")

    pairs = _compared(names.select("name", F.col("id_municipio_tjsp").alias("town")).distinct(), known).withColumns({
        "letters": F.least(F.levenshtein("name", "other"), F.lit(MOST_LETTERS)), "same": (F.col("town") == F.col("place")).cast("int")}).checkpoint()
    nearest = pairs.groupBy("name", "town").agg(F.min("letters").alias("least"))
    kinds = pairs.join(nearest, ["name", "town"]).groupBy("letters", "same", (F.col("letters") == F.col("least")).alias("closest")).count()
    counts = {(r["letters"], r["same"], r["closest"]): r["count"] for r in kinds.collect()}
    odds = F.lit(0.0)
    for (letters, same), value in match_weights(counts).items():
        odds = F.when((F.col("letters") == letters) & F.col("same").eqNullSafe(F.lit(same)), F.lit(value)).otherwise(odds)

    certain = (F.col("letters") == 0) & F.col("same").eqNullSafe(F.lit(1)) & (F.col("bearers") == 1)
    rated = pairs.select("name", "town", "id_imovel", "alike", certain.alias("certain"), odds.alias("odds"))
    best = rated.groupBy("name", "town").agg(
        F.max(F.struct("certain", "odds", (-F.col("id_imovel")).alias("id"))).alias("best"), F.sum(F.col("odds") * F.col("alike")).alias("all"))
    share = F.col("best.odds") / (1 + F.col("all"))
    best = best.select("name", F.col("town").alias("id_municipio_tjsp"), (-F.col("best.id")).alias("id_imovel"), share.alias("probability"),
                       F.col("best.certain").alias("certain")).where(F.col("certain") | (share > 0.5))
    return names.join(best, ["name", "id_municipio_tjsp"], "left").select("id_municipio_tjsp", "imovel", "id_imovel", "probability")
