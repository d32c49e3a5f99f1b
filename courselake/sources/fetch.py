"""Enrich a table of request keys with one fetched response each.

Requests run inside Spark tasks (``mapInPandas``), spread over ``partitions`` tasks, and
each task keeps several open at once. Each key is retried on its own: after a transport
error or a reply that is not JSON it waits ``delay_ms``, doubling each time, while other
keys go on. Spark may rerun a task, so the transport must only issue idempotent reads,
and the envelopes should be landed (written) before they are used twice.
"""

from __future__ import annotations

import heapq
import itertools
import json
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait

import pandas as pd
from pyspark.sql import DataFrame

from courselake.functions.shipping import ship_by_value

ship_by_value(__name__)

Transport = Callable[[dict], str]


def _is_json(text: str) -> bool:
    try:
        json.loads(text)
    except (TypeError, ValueError):
        return False
    return True


def _request(key: dict, transport: Transport) -> tuple[str | None, str | None]:
    """The reply for ``key`` or the reason why there is none."""
    try:
        body = transport(key)
    except Exception as exc:
        return None, f"{type(exc).__name__}: {exc}"
    return (body, None) if _is_json(body) else (None, "reply is not JSON")


def fetch_all(keys: Iterable[dict], transport: Transport, retries: int = 3, delay_ms: int = 100, open_requests: int = 8,
              gap: float = 0.0) -> Iterator[dict]:
    """The envelope of every key as soon as it is settled: the key, ok, attempts, body, error.

    Up to ``open_requests`` run at once, and any two start at least ``gap`` seconds apart,
    retries included. A key that waits for its next attempt takes no one's place.
    """
    keys, waiting, running = iter(keys), [], {}
    order, next_start, more = itertools.count(), 0.0, True
    with ThreadPoolExecutor(open_requests) as pool:
        while more or waiting or running:
            now = time.monotonic()
            if len(running) < open_requests and now >= next_start:
                due = waiting and waiting[0][0] <= now
                key = None if due else next(keys, None)
                more = more and (due or key is not None)
                if due or key is not None:
                    key, attempt = heapq.heappop(waiting)[2:] if due else (key, 1)
                    running[pool.submit(_request, key, transport)] = key, attempt
                    next_start = now + gap
                    continue
            # Wake when a request ends, a retry is due or the next start is allowed.
            ready = max(next_start, waiting[0][0] if waiting and not more else now)
            pause = max(ready - now, 0.001) if len(running) < open_requests and (more or waiting) else None
            if not running:
                time.sleep(pause or 0)
                continue
            for done in wait(running, pause, FIRST_COMPLETED).done:
                key, attempt = running.pop(done)
                body, error = done.result()
                if error and attempt <= retries:
                    due = time.monotonic() + delay_ms * 2 ** (attempt - 1) / 1000
                    heapq.heappush(waiting, (due, next(order), key, attempt + 1))
                else:
                    yield {**key, "ok": error is None, "attempts": attempt, "body": body, "error": error}


def fetch_by_key(requests: DataFrame, key_cols: list[str], transport: Transport, retries: int = 3,
                 delay_ms: int = 100, partitions: int | None = None,
                 max_per_second: float | None = None, open_requests: int = 8) -> DataFrame:
    """One envelope per request key: key columns, ok, attempts, body, error.

    ``max_per_second`` caps the rate of all tasks together; each has an equal share.
    """
    partitions = partitions or requests.sparkSession.sparkContext.defaultParallelism
    keys = requests.select(*key_cols).distinct().repartition(partitions, *key_cols)
    gap = partitions / max_per_second if max_per_second else 0.0
    columns = [*key_cols, "ok", "attempts", "body", "error"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.to_dict("records"))
        settled = fetch_all(rows, transport, retries, delay_ms, open_requests, gap)
        while some := list(itertools.islice(settled, 1_000)):
            yield pd.DataFrame(some, columns=columns)

    schema = ", ".join(f"{c} string" for c in key_cols) + ", ok boolean, attempts int, body string, error string"
    return keys.mapInPandas(run, schema)
