"""Table-driven fetching of remote payloads.

A table of requests (one URL per row) is spread over tasks; each task fetches its rows in
turn, pausing between requests so one task never floods a server, and returns one payload
row per request: success flag, status, body and error. A failure is a row, not an exception,
so a retried task re-fetches harmlessly and the payloads can be landed before any parsing.
The transport is injectable; the default uses `urllib` (http, https and file URLs).
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

PAYLOAD_SCHEMA = "request_id long, url string, ok boolean, status int, body string, error string, fetched_at timestamp_ntz"

# A transport takes (url, timeout seconds) and returns (status, body bytes).
Transport = Callable[[str, float], tuple[int, bytes]]


def urllib_transport(url: str, timeout: float) -> tuple[int, bytes]:
    with urllib.request.urlopen(url, timeout=timeout) as resp:
        return getattr(resp, "status", 200) or 200, resp.read()


def _fetch_batches(timeout: float, delay: float, encoding: str, transport: Transport):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for request_id, url in zip(pdf["request_id"], pdf["url"]):
                started = pd.Timestamp.now(tz="UTC").tz_localize(None)
                try:
                    status, body = transport(url, timeout)
                    ok = 200 <= status < 300
                    out.append((request_id, url, ok, status, body.decode(encoding) if ok else None, None if ok else f"HTTP {status}", started))
                except urllib.error.HTTPError as exc:
                    out.append((request_id, url, False, exc.code, None, f"HTTP {exc.code} {exc.reason}", started))
                except Exception as exc:  # every transport failure becomes a status-0 payload row
                    out.append((request_id, url, False, 0, None, f"{type(exc).__name__}: {exc}", started))
                if delay:
                    time.sleep(delay)
            yield pd.DataFrame(out, columns=["request_id", "url", "ok", "status", "body", "error", "fetched_at"])

    return run


def fetch_payloads(
    requests: DataFrame,
    tasks: int | None = None,
    timeout: float = 10.0,
    delay: float = 0.0,
    encoding: str = "utf-8",
    transport: Transport = urllib_transport,
) -> DataFrame:
    """One payload row per request row (`request_id`, `url`)."""
    reqs = requests.select("request_id", "url")
    if tasks:
        reqs = reqs.repartition(tasks, "request_id")
    return reqs.mapInPandas(_fetch_batches(timeout, delay, encoding, transport), PAYLOAD_SCHEMA)
