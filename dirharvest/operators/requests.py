"""Operators over the request queue: key validation, request bodies, incremental refresh and restart."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dirharvest import config
from dirharvest.functions.text import is_plain_integer, trim_ws
from dirharvest.operators.responses import attempts, changed_rows


def is_id_endpoint(endpoint: str = "endpoint") -> Column:
    """Endpoints whose key is a numeric id."""
    e = F.col(endpoint)
    return e.isin(list(config.ID_ENDPOINTS)) | e.startswith(config.ID_ENDPOINT_PREFIX)


def key_is_valid(endpoint: str = "endpoint", key: str = "key") -> Column:
    """Validity of a trimmed key: not NULL or empty; a non-zero plain integer for id endpoints; at least
    three characters for the municipality search; any other non-empty key otherwise."""
    k = F.col(key)
    e = F.col(endpoint)
    id_ok = is_plain_integer(k) & ~k.rlike(r"^0+\z")
    return (k.isNotNull() & (k != "")
            & F.when(is_id_endpoint(endpoint), id_ok)
               .when(e == config.MUNICIPALITY_SEARCH, F.length(k) >= config.MIN_SEARCH_TERM)
               .otherwise(F.lit(True)))


def valid_keys(queue: DataFrame) -> DataFrame:
    """Distinct (endpoint, trimmed key) of the queue that pass ``key_is_valid``."""
    return (queue.select("endpoint", trim_ws("key").alias("key"))
            .where(key_is_valid())
            .distinct())


def request_spec(endpoint: str = "endpoint", key: str = "key") -> dict[str, Column]:
    """Path, method and JSON body of the request for (endpoint, key)."""
    e, k = F.col(endpoint), F.col(key)
    tipo = F.regexp_extract(e, r"\?tipo=([0-9]+)\z", 1)
    is_get = e.isin(list(config.GET_ENDPOINTS))
    body = (F.when(is_get, F.lit(None).cast("string"))
            .when(e.startswith("AutoComplete/"), F.to_json(F.struct(k.alias("texto"))))
            .when(tipo != "", F.to_json(F.struct(k.alias("parmsEntrada"), tipo.cast("int").alias("codigoTipoBusca"))))
            .when(e.isin("ListaTelefonica/ObterImovel", "ListaTelefonica/ObterSetoresPorImovel"),
                  F.to_json(F.struct(k.alias("codigo")))))
    return {
        "path": F.regexp_replace(e, r"\?tipo=[0-9]+\z", ""),
        "method": F.when(is_get, F.lit("GET")).otherwise(F.lit("POST")),
        "body": body,
    }


def build_requests(keys: DataFrame) -> DataFrame:
    """Valid keys to (endpoint, key, path, method, body)."""
    spec = request_spec()
    return keys.select("endpoint", "key", spec["path"].alias("path"), spec["method"].alias("method"),
                       spec["body"].alias("body"))


def _fresh(responses: DataFrame, as_of, max_age: timedelta) -> DataFrame:
    """Successful responses younger than ``max_age`` at ``as_of``."""
    ts = F.col("fetched_at")
    upper = as_of if isinstance(as_of, Column) else F.to_timestamp_ntz(F.lit(as_of.isoformat(sep=" ")))
    lower = upper - F.make_dt_interval(F.lit(max_age.days), F.lit(0), F.lit(0), F.lit(max_age.seconds))
    return attempts(responses).where(F.col("ok") & (ts > lower) & (ts <= upper))


def pending_requests(queue: DataFrame, responses: DataFrame, as_of: datetime | Column | None = None,
                     max_age: timedelta = timedelta(days=config.DEFAULT_MAX_AGE_DAYS)) -> DataFrame:
    """Valid planned (endpoint, key) pairs without a successful response younger than ``max_age`` at
    ``as_of`` (default: the newest fetch in the log, as a scalar subquery). Rows after ``as_of`` do not
    count; ``max_age`` zero makes every valid pair pending."""
    if as_of is None:
        as_of = responses.agg(F.max("fetched_at")).scalar()
    fresh = _fresh(responses, as_of, max_age).select("endpoint", trim_ws("key").alias("key")).distinct()
    return valid_keys(queue).join(fresh, ["endpoint", "key"], "left_anti")


def refresh_plan(queue: DataFrame, responses: DataFrame, as_of: datetime | None = None,
                 max_age: timedelta = timedelta(days=config.DEFAULT_MAX_AGE_DAYS)) -> DataFrame:
    """Every valid planned (endpoint, key) with the newest answer that may be reused: ``fetch_id`` and ``fetched_at``, NULL
    when the site has to be asked. Ages count from ``as_of``, by default the newest fetch in the log."""
    clock = responses.agg(F.max("fetched_at")).scalar() if as_of is None else as_of
    answers = (_fresh(responses, clock, max_age).groupBy("endpoint", trim_ws("key").alias("key"))
               .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_newest")))
    return valid_keys(queue).select("endpoint", "key").join(answers, ["endpoint", "key"], "left").select(
        "endpoint", "key", "_newest.fetch_id", "_newest.fetched_at")


def resume_stopped_run(queue: DataFrame, runs: DataFrame, responses: DataFrame,
                       states=("stopped", "failed")) -> DataFrame:
    """Requests planned by stopped or failed runs that still have no successful response from any run.

    One row per (endpoint, trimmed key): the greatest planning run_id and the payload of the newest
    planning request (greatest request_id). Keys compare trimmed on both sides.
    """
    return (_left_to_resume(queue, runs, responses, states).groupBy("endpoint", "key")
            .agg(F.max("run_id").alias("run_id"), F.max_by("payload", "request_id").alias("payload")))


def _left_to_resume(queue: DataFrame, runs: DataFrame, responses: DataFrame, states) -> DataFrame:
    """Valid requests of the halted runs without a successful response from any run."""
    halted = runs.where(F.col("state").isin(list(states))).select("run_id")
    planned = (queue.join(halted, "run_id", "left_semi")
               .select("endpoint", trim_ws("key").alias("key"), "run_id", "request_id", "payload")
               .where(key_is_valid()))
    done = (attempts(responses).where("ok").select("endpoint", trim_ws("key").alias("key")).distinct())
    return planned.join(done, ["endpoint", "key"], "left_anti")


def resumed_runs(queue: DataFrame, runs: DataFrame, responses: DataFrame, states=("stopped", "failed")) -> DataFrame:
    """Per stopped or failed run: how many of the keys it planned still need resuming (0 when it is complete). A key that
    several runs planned counts for each."""
    halted = runs.where(F.col("state").isin(list(states))).select("run_id", "state")
    counts = (_left_to_resume(queue, runs, responses, states).select("run_id", "endpoint", "key").distinct()
              .groupBy("run_id").agg(F.count("*").alias("to_resume")))
    return halted.join(counts, "run_id", "left").select(
        "run_id", "state", F.coalesce("to_resume", F.lit(0)).alias("to_resume"))


def latest_by(df: DataFrame, keys, order) -> DataFrame:
    """The row with the greatest ``order`` per ``keys`` (window top-1, partial before the shuffle)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def flag_terms(terms: DataFrame, endpoint: str, queue: DataFrame, responses: DataFrame) -> DataFrame:
    """``terms`` with ``planned`` and ``fetched``: whether the queue, and a successful response of any age, has the
    endpoint with exactly that trimmed key."""
    def keys(rows: DataFrame, flag: str) -> DataFrame:
        found = rows.where(F.col("endpoint") == endpoint).select(trim_ws("key").alias("term")).distinct()
        return found.withColumn(flag, F.lit(True))

    flagged = terms.join(keys(queue, "planned"), "term", "left").join(
        keys(attempts(responses).where("ok"), "fetched"), "term", "left")
    return flagged.select("term", F.coalesce("planned", F.lit(False)).alias("planned"),
                          F.coalesce("fetched", F.lit(False)).alias("fetched"))


def unfetched_terms(terms: DataFrame, queue: DataFrame, responses: DataFrame) -> DataFrame:
    """Generated search terms (endpoint, term) that were never planned or never fetched successfully.

    ``planned``: a valid queue key of the endpoint equals the term; ``fetched``: a successful response of
    the endpoint has that key. Keys compare trimmed, case and accents kept. Both flags come from left joins
    on (endpoint, term) against distinct keys, so no group is gathered in one place.
    """
    planned = valid_keys(queue).select("endpoint", F.col("key").alias("term"), F.lit(True).alias("planned"))
    fetched = (attempts(responses).where("ok").select("endpoint", trim_ws("key").alias("term")).distinct()
               .withColumn("fetched", F.lit(True)))
    flagged = (terms.select("endpoint", "term").distinct()
               .join(planned, ["endpoint", "term"], "left")
               .join(fetched, ["endpoint", "term"], "left")
               .select("endpoint", "term", F.coalesce("planned", F.lit(False)).alias("planned"),
                       F.coalesce("fetched", F.lit(False)).alias("fetched")))
    return flagged.where(~F.col("planned") | ~F.col("fetched"))


def id_range_scan(queue: DataFrame, responses: DataFrame, hits: DataFrame, searches: dict[str, str]) -> DataFrame:
    """Ranges of page ids that were neither planned nor fetched, between 1 and the largest id seen for the endpoint.

    ``searches`` maps each page endpoint to the autocomplete endpoint whose hits name its ids. The largest id is that of a
    valid planned key, a fetched key or a search hit. One row per range, so a single mistyped huge id adds one row and not
    one for every id below it. Gaps are found inside blocks of about a million ids; only the last id of each block is
    ordered over a whole endpoint.
    """
    pages = list(searches)

    def page_ids(df: DataFrame) -> DataFrame:
        k = trim_ws("key")
        return (df.where(F.col("endpoint").isin(pages) & is_plain_integer(k))
                .select("endpoint", k.try_cast("long").alias("id")).where(F.col("id") > 0).distinct())

    tried = page_ids(queue).unionByName(page_ids(attempts(responses).where("ok")))
    page_of = F.create_map(*[F.lit(name) for page, search in searches.items() for name in (search, page)])
    named = hits.where(F.col("endpoint").isin(list(searches.values())) & (F.col("id") > 0)).select(
        page_of[F.col("endpoint")].alias("endpoint"), "id")
    largest = tried.unionByName(named).groupBy("endpoint").agg(F.max("id").alias("id"))
    ids = (tried.withColumn("tried", F.lit(True)).unionByName(largest.withColumn("tried", F.lit(False)))
           .groupBy("endpoint", "id").agg(F.max("tried").alias("tried"))
           .withColumn("_block", F.shiftright("id", 20)))

    blocks = ids.groupBy("endpoint", "_block").agg(F.max("id").alias("_last")).select(
        "endpoint", "_block", F.lag("_last").over(Window.partitionBy("endpoint").orderBy("_block")).alias("_before_block"))
    before = F.lag("id").over(Window.partitionBy("endpoint", "_block").orderBy("id"))
    ends = ids.withColumn("_before", before).join(blocks, ["endpoint", "_block"]).select(
        "endpoint", (F.coalesce("_before", "_before_block", F.lit(0)) + 1).alias("first_id"),
        F.when(F.col("tried"), F.col("id") - 1).otherwise(F.col("id")).alias("last_id"))
    return ends.where("first_id <= last_id").withColumn("n_ids", F.col("last_id") - F.col("first_id") + 1)


def refetch_plan(responses: DataFrame, budget: int, as_of=None) -> DataFrame:
    """The ``budget`` known pages that have most likely changed since they were last fetched, as of a moment (default: the
    newest fetch in the log).

    A page is expected to change as often as it did between its first and last fetch. Pages seen once or for a short time tell
    little, so the mean rate of their endpoint counts as one more day of observation. Bodies are compared by digests, and
    a page that was fetched all the time is split over many tasks.
    """
    now = responses.agg(F.max("fetched_at")).scalar() if as_of is None else F.lit(as_of).cast("timestamp_ntz")
    rows = attempts(responses).where("ok").where(F.col("fetched_at") <= now)
    changed = (changed_rows(rows.select("endpoint", "key", "fetched_at", "fetch_id", "digest"), ["endpoint", "key"])
               .groupBy("endpoint", "key").agg(F.count("prev_fetch_id").alias("changes")))
    seen = rows.groupBy("endpoint", "key").agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last_fetched_at"))

    def days(start: str, end) -> Column:
        return F.timestamp_diff("MICROSECOND", F.col(start), end) / 86_400_000_000

    pages = seen.join(changed, ["endpoint", "key"]).select(
        "*", days("last_fetched_at", now).alias("age"), (days("first", F.col("last_fetched_at")) + 1).alias("watched"))
    base = pages.groupBy("endpoint").agg(F.avg(F.col("changes") / F.col("watched")).alias("base"))
    expected = F.col("age") * (F.col("changes") + F.col("base")) / F.col("watched")
    return (pages.join(F.broadcast(base), "endpoint").select("endpoint", "key", "last_fetched_at", "changes", expected.alias("expected"))
            .orderBy(F.desc("expected"), "last_fetched_at", "endpoint", "key").limit(budget))
