"""Search-term generation for enumerating entities behind a ten-hit autocomplete.

The longest name bounds every prefix; it is a scalar subquery, evaluated once and inlined, so the term
generation stays one narrow pass (``explode`` of a ``sequence``) followed by one distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirharvest import config
from dirharvest.functions.text import ANY_WS, SPLIT_ON_WS, trim_ws
from dirharvest.operators.extract import json_array
from dirharvest.operators.requests import latest_by
from dirharvest.operators.responses import successful


def max_name_length(names: DataFrame, column: str) -> DataFrame:
    """One row: the greatest length in characters of ``column`` and its number of distinct values."""
    return names.agg(F.max(F.length(column)).cast("int").alias("max_length"),
                     F.count_distinct(column).alias("n_names"))


def name_prefix_terms(names: DataFrame, column: str, min_length: int = 3) -> DataFrame:
    """Distinct trimmed, non-empty prefixes of every name, of ``min_length`` up to (longest name - 1)
    characters; a shorter name contributes itself. Case and accents are kept."""
    longest = names.agg(F.max(F.length(column))).scalar()
    n = F.length(column)
    upper = F.least(n, longest - 1)
    ks = (F.when(longest - 1 < min_length, F.array().cast("array<int>"))
          .when(n < min_length, F.array(n))
          .otherwise(F.sequence(F.lit(min_length), upper)))
    terms = (names.where(F.col(column).isNotNull())
             .select(F.col(column).alias("_name"), F.explode(ks).alias("_k"))
             .select(trim_ws(F.substring("_name", F.lit(1), F.col("_k"))).alias("term")))
    return terms.where(F.col("term") != "").distinct()


def word_prefix_terms(names: DataFrame, column: str, min_word: int = 5, min_length: int = 4) -> DataFrame:
    """Distinct lower-case prefixes of the words (``min_word`` characters or more) of every name, from
    ``min_length`` up to (longest whole name - 1) characters; a shorter word contributes itself."""
    longest = names.agg(F.max(F.length(column))).scalar()
    words = (names.where(F.col(column).isNotNull())
             .select(F.explode(F.split(trim_ws(column), SPLIT_ON_WS)).alias("_w"))
             .where(F.length("_w") >= min_word)
             .select(F.lower("_w").alias("_w")))
    n = F.length("_w")
    ks = (F.when(longest - 1 < min_length, F.array().cast("array<int>"))
          .otherwise(F.sequence(F.lit(min_length), F.least(n, longest - 1))))
    return (words.select(F.col("_w"), F.explode(ks).alias("_k"))
            .select(F.substring("_w", F.lit(1), F.col("_k")).alias("term"))
            .distinct())


def fewest_search_terms(names: DataFrame, column: str, max_hits: int, min_length: int = 3) -> DataFrame:
    """The shortest prefix of each name that at most ``max_hits`` names start with: ``term``, its number of names and
    whether a search for it is ``complete``.

    A term has at least ``min_length`` characters and no white space at its ends. A name without such a prefix is searched
    whole, and shorter names are not searched. Prefixes are counted by a grouped sum and joined back, so a prefix that
    many names share is never gathered in one task.
    """
    prefixes = (names.select(F.col(column).alias("_name")).distinct().where(F.length("_name") >= min_length)
                .select("_name", F.explode(F.sequence(F.lit(min_length), F.length("_name"))).alias("_k"))
                .select("_name", "_k", F.substring("_name", F.lit(1), F.col("_k")).alias("term")))
    counts = prefixes.groupBy("term").agg(F.count("*").alias("n_names"))
    fits = (F.col("n_names") <= max_hits) & (F.col("term") == trim_ws("term"))
    # the whole name sorts after every prefix that fits
    rank = F.when(fits, F.col("_k")).when(F.col("term") == F.col("_name"), F.length("_name") + 1)
    chosen = prefixes.join(counts, "term").groupBy("_name").agg(F.min_by(F.struct("term", "n_names"), rank).alias("_term"))
    return chosen.select("_term.*").distinct().withColumn("complete", F.col("n_names") <= max_hits)


def search_answers(responses: DataFrame) -> DataFrame:
    """The newest answer to each search term: endpoint, term (trimmed) and ``names``, the names found. An answer is a
    successful response that holds a JSON array or says that nothing was found; maintenance pages are none."""
    rows = successful(responses).where(F.col("endpoint").isin(list(config.AUTOCOMPLETE_ENDPOINTS)))
    found = F.when(trim_ws("body") == config.EMPTY_HITS, F.array().cast("array<string>")).otherwise(json_array("body", "string"))
    rows = rows.select("endpoint", trim_ws("key").alias("term"), "fetched_at", "fetch_id", found.alias("found"))
    newest = latest_by(rows.where(F.col("found").isNotNull()), ["endpoint", "term"], ["fetched_at", "fetch_id"])
    names = F.transform("found", lambda hit: F.from_json(hit, "struct<Descricao:string>")["Descricao"])
    return newest.select("endpoint", "term", names.alias("names"))


def next_search_terms(answers: DataFrame, max_hits: int) -> DataFrame:
    """The searches to send next, given ``search_answers``: only a term whose answer was cut off at ``max_hits`` names is split.

    A cut term is followed by each letter that occurs in any name found on its endpoint, with and without a space before it;
    terms with an answer are left out. Asking these terms again and again ends when nothing is hidden any more. The
    letters of an endpoint are at most as many as Unicode has, so they are sent to all tasks.
    """
    letter = F.explode(F.array_distinct(F.flatten(F.transform(F.array_compact("names"), lambda name: F.split(name, "")))))
    letters = (answers.select("endpoint", letter.alias("letter")).where(~F.col("letter").rlike(ANY_WS) & (F.col("letter") != ""))
               .groupBy("endpoint").agg(F.collect_set("letter").alias("letters")))
    cut = answers.where(F.size("names") >= max_hits).select("endpoint", F.col("term").alias("cut_term"))
    longer = cut.join(F.broadcast(letters), "endpoint").select("endpoint", "cut_term", F.explode("letters").alias("letter"))
    terms = longer.select("endpoint", "cut_term", F.explode(F.array(
        F.concat("cut_term", "letter"), F.concat("cut_term", F.lit(" "), "letter"))).alias("term"))
    return terms.join(answers.select("endpoint", "term"), ["endpoint", "term"], "left_anti").select("endpoint", "term", "cut_term")
