"""Fetching planned requests from the remote site into the response log.

The only network step of the library. Requests are spread over a fixed number of partitions and each
partition sends them from a small thread pool, so at most ``partitions * threads`` requests are in flight:
the site, not the cluster size, bounds the concurrency. A partition starts at most one request per
``min_interval`` seconds. Each request gives one response row: a failure (HTTP error, timeout, refused
connection) is kept as a row with its error text and the batch goes on.

Fetching has side effects, so its output is written once and read back: recomputing a lazy plan would send
the requests again. A retried task may repeat its own requests; the file commit keeps only one copy of its
output. The transport is a plain callable, so tests inject an in-process fake and no server is needed.
"""

from __future__ import annotations

import threading
import time
import urllib.error
import urllib.request
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirharvest import config

RESPONSE_SCHEMA = ("fetch_id long, run_id string, endpoint string, key string, status int, body string, "
                   "error string, fetched_at timestamp_ntz")


class UrlTransport:
    """HTTP transport over ``urllib``: GET for the registry and the hierarchy page, JSON POST otherwise.

    Returns ``(status, body, error)``; ``status`` is None when no answer came back (timeout, DNS or
    connection failure). A request whose site has no address is not sent: its error says so.
    """

    def __init__(self, site_base_url: str | None = None, registry_base_url: str | None = None, timeout: float = 60.0):
        self.site = site_base_url
        self.registry = registry_base_url
        self.timeout = timeout

    def url(self, endpoint: str, path: str, key: str, method: str) -> str:
        base = self.registry if endpoint == config.REGISTRY else self.site
        if method == "GET" and key and "?" in key:
            return f"{base}{path}?{key.split('?', 1)[1]}"
        if method == "GET" and key and "=" in key:
            return f"{base}{path}?{key}"
        return f"{base}{path}"

    def __call__(self, endpoint: str, path: str, key: str, method: str, body: str | None):
        if not (self.registry if endpoint == config.REGISTRY else self.site):
            return None, None, "no site set"
        data = None if body is None else body.encode("utf-8")
        request = urllib.request.Request(self.url(endpoint, path, key, method), data=data, method=method,
                                         headers={"Content-Type": "application/json"} if data else {})
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as answer:
                return answer.status, answer.read().decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as e:
            return e.code, None, f"HTTP {e.code} {e.reason}"
        except Exception as e:  # timeouts, DNS and connection failures: logged as a row, the batch goes on
            return None, None, f"{type(e).__name__}: {e}"


def fetch(requests: DataFrame, run_id: str, transport, partitions: int, min_interval: float = 0.0,
          threads: int = 1) -> DataFrame:
    """Send each request (columns endpoint, key, path, method, body) through ``transport``.

    ``threads`` requests run at once inside each partition (the transport must then be thread-safe).
    Returns a lazy DataFrame with the response-log schema; write it once (see ``fetch_into``).
    """
    planned = requests.select(
        F.abs(F.xxhash64(F.lit(run_id), "endpoint", "key")).alias("fetch_id"), F.lit(run_id).alias("run_id"),
        "endpoint", "key", "path", "method", "body")

    def send(batches):
        gate = threading.Lock()
        next_start = [0.0]

        def call(row):
            if min_interval > 0:
                with gate:  # one start per interval for the whole partition
                    wait = next_start[0] - time.monotonic()
                    if wait > 0:
                        time.sleep(wait)
                    next_start[0] = time.monotonic() + min_interval
            status, text, error = transport(row.endpoint, row.path, row.key, row.method, row.body)
            fetched = datetime.now(timezone.utc).replace(tzinfo=None)
            return row.fetch_id, row.run_id, row.endpoint, row.key, status, text, error, fetched

        with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
            for batch in batches:
                out = list(pool.map(call, batch.itertuples(index=False)))
                frame = pd.DataFrame(out, columns=["fetch_id", "run_id", "endpoint", "key", "status", "body",
                                                   "error", "fetched_at"])
                frame["status"] = frame["status"].astype("Int32")
                yield frame

    return planned.repartition(partitions).mapInPandas(send, RESPONSE_SCHEMA)


def fetch_into(requests: DataFrame, path: str, run_id: str, transport, partitions: int,
               min_interval: float = 0.0, threads: int = 1) -> DataFrame:
    """Fetch, append the responses to the Parquet log at ``path`` and return the new rows read back."""
    fetched = fetch(requests, run_id, transport, partitions, min_interval, threads)
    fetched.write.mode("append").parquet(path)
    return requests.sparkSession.read.parquet(path).where(F.col("run_id") == run_id)
