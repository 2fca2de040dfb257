"""Fetch pages over HTTP inside tasks."""

import sys
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException
from socket import gaierror
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle

FETCH_SCHEMA = (
    "url string, fetched_at timestamp, http_status int, html string, error string"
)

_FETCH_ARROW_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "http_status": pa.int32(),
        "html": pa.string(),
        "error": pa.string(),
    }
)
_PAGES_IN_MEMORY = 256

# Tasks get this module with their code, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def http_get(url: str, timeout_seconds: float) -> tuple[int, str]:
    """The status and the text of a page. An error page is a page too."""
    try:
        response = urlopen(url, timeout=timeout_seconds)
    except HTTPError as error_page:
        response = error_page
    with response:
        charset = response.headers.get_content_charset("utf-8")
        return response.status, response.read().decode(charset, "replace")


@dataclass(frozen=True)
class Fetcher:
    """How a task fetches. It tries every URL, however many requests to a host have failed.

    After a failure it pauses before its next request to that host, and doubles the pause with each
    further one, up to `longest_pause_seconds`. A name that doesn't resolve burdens no host.
    """

    get: Callable[[str, float], tuple[int, str]] = http_get
    timeout_seconds: float = 10.0
    threads: int = 4
    first_pause_seconds: float = 0.005
    longest_pause_seconds: float = 0.1

    def _fetch(self, pauses: dict[str, float], url: str, host: str) -> dict:
        time.sleep(pause := pauses.get(host, 0))
        page = {"url": url, "fetched_at": datetime.now(UTC)}
        try:
            page["http_status"], page["html"] = self.get(url, self.timeout_seconds)
            pauses.pop(host, None)
        except (OSError, HTTPException, ValueError, LookupError) as error:
            page["error"] = f"{type(error).__name__}: {error}"
            is_unknown_host = isinstance(getattr(error, "reason", None), gaierror)
            if isinstance(error, OSError) and not is_unknown_host:
                pauses[host] = min(
                    2 * pause or self.first_pause_seconds, self.longest_pause_seconds
                )
        return page

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Turn batches of url and host into `FETCHED` rows, one for every URL."""
        fetch = partial(self._fetch, {})
        with ThreadPoolExecutor(self.threads) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, _PAGES_IN_MEMORY):
                    wanted = batch.slice(start, _PAGES_IN_MEMORY).to_pydict()
                    pages = list(pool.map(fetch, wanted["url"], wanted["host"]))
                    yield pa.RecordBatch.from_pylist(pages, _FETCH_ARROW_SCHEMA)
