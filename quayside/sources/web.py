"""Fetch the URLs in a DataFrame on the executors and return the responses as text."""

import sys
import time
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode, urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.operators.joins import lookup_join
from quayside.plans.writes import overwrite_table
from quayside.sources.tables import as_schema

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HTTP_OK = 200
RESPONSE_SCHEMA = "url STRING, fetched_at TIMESTAMP_NTZ, http_status INT, body STRING, attempts INT, error STRING"

# Maximum number of response bodies that a task holds in memory at once.
_RESPONSES_PER_BATCH = 64


@dataclass(frozen=True)
class HttpClientConfig:
    """Settings for HTTP requests.

    ``secret_params`` and ``secret_headers`` are added inside the task, so they never appear in a column or
    query plan. Only the type of an error is recorded, because its message may contain the request. ``file`` is
    excluded from the default ``schemes`` so that input URLs cannot read an executor's local files.
    """

    schemes: tuple[str, ...] = ("https", "http")
    timeout: float = 30
    retries: int = 1
    retry_delay: float = 1
    connections_per_task: int = 4
    secret_params: Mapping[str, str] = field(default_factory=dict, repr=False)
    secret_headers: Mapping[str, str] = field(default_factory=dict, repr=False)

    def get(self, url: str) -> dict[str, object]:
        """Fetch ``url`` with retries and return a ``RESPONSE_SCHEMA`` row. Failures are recorded in ``error``, not raised."""
        for attempt in range(1, self.retries + 2):
            result = self._attempt(url)
            if "error" not in result or attempt > self.retries:
                break
            time.sleep(self.retry_delay)
        return {
            "url": url,
            "fetched_at": datetime.now(UTC).replace(tzinfo=None),
            "attempts": attempt,
            **result,
        }

    def _attempt(self, url: str) -> dict[str, object]:
        try:
            if urlsplit(url).scheme not in self.schemes:
                return {"error": "SchemeNotAllowed"}
            with urlopen(self._request(url), timeout=self.timeout) as response:
                body = response.read().decode(
                    response.headers.get_content_charset() or "utf-8"
                )
                return {"http_status": response.status or HTTP_OK, "body": body}
        except HTTPError as error:
            return {"http_status": error.code, "error": "HTTPError"}
        except (OSError, HTTPException, ValueError, LookupError) as error:
            cause = getattr(error, "reason", None)
            return {
                "error": type(cause if isinstance(cause, Exception) else error).__name__
            }

    def _request(self, url: str) -> Request:
        parts = urlsplit(url)
        query = "&".join(filter(None, [parts.query, urlencode(self.secret_params)]))
        request = Request(
            parts._replace(query="" if parts.scheme == "file" else query).geturl()
        )
        for name, value in self.secret_headers.items():
            request.add_unredirected_header(name, value)
        return request


def fetch_text(
    requests: DataFrame,
    client: HttpClientConfig = HttpClientConfig(),
    num_tasks: int | None = None,
) -> DataFrame:
    """Fetch each distinct non-null ``url`` once across ``num_tasks`` tasks and return ``RESPONSE_SCHEMA`` rows.

    The result is lazy, so every action repeats the requests. Use :func:`fetch_and_store_responses` to materialize it.
    """
    schema = to_arrow_schema(as_schema(RESPONSE_SCHEMA))

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(client.connections_per_task) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                    urls = batch["url"].slice(start, _RESPONSES_PER_BATCH).to_pylist()
                    yield pa.RecordBatch.from_pylist(
                        list(pool.map(client.get, urls)), schema
                    )

    # URLs are small but expensive to fetch. An explicit partition count stops Spark from coalescing the partitions.
    urls = requests.select("url").where(F.col("url").isNotNull()).distinct()
    num_tasks = num_tasks or requests.sparkSession.sparkContext.defaultParallelism
    return urls.repartition(num_tasks, F.xxhash64("url")).mapInArrow(
        fetch_partition, RESPONSE_SCHEMA
    )


def with_responses(
    requests: DataFrame,
    client: HttpClientConfig = HttpClientConfig(),
    num_tasks: int | None = None,
) -> DataFrame:
    """Left join each request to its response or error. The result is lazy, as in :func:`fetch_text`."""
    return lookup_join(
        requests, fetch_text(requests, client, num_tasks), ["url"], "left"
    )


def fetch_and_store_responses(
    requests: DataFrame,
    table: str,
    client: HttpClientConfig = HttpClientConfig(),
    num_tasks: int | None = None,
) -> DataFrame:
    """Overwrite ``table`` with each request and its response or error. Return the stored rows to avoid refetching."""
    return overwrite_table(with_responses(requests, client, num_tasks), table)
