"""Spark jobs that turn raw web-directory responses into clean, linked hierarchy tables.

Layers, each a set of ``DataFrame -> DataFrame`` functions:

* ``sources``    read the response log, request queue, run log and correction sets; CSV in/out; HTTP fetch.
* ``functions``  column expressions for trimming, splitting, number parsing, Unicode folding and HTML reading.
* ``operators``  reusable table operators: latest responses, key validation, extraction, corrections,
                 reconciliation joins, checks and crawl monitoring.
* ``plans``      the published tables (regions, circuits, districts, municipalities, buildings, sectors and
                 the dimensions) and the end-to-end publishing run.
* ``streaming``  the same results maintained incrementally from a stream of responses.
"""

__version__ = "0.1.0"
