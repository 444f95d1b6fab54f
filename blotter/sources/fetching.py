"""Run a DataFrame of HTTP requests on the executors."""

from __future__ import annotations

import json
import sys
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from itertools import count
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle

# Takes a URL, query parameters and headers, and returns the response body. Raises OSError if there is no response.
Transport = Callable[[str, Mapping[str, str], Mapping[str, str]], str]

TIMEOUT_SECONDS = 60

# `is_short` marks a page with fewer records than requested, which ends pagination. `failure` describes why
# an attempt failed, such as its HTTP status.
ATTEMPT_SCHEMA = pa.schema(
    {
        "run_id": pa.int64(),
        "source": pa.string(),
        "endpoint": pa.string(),
        "kind": pa.string(),
        "layer_no": pa.int32(),
        "page_offset": pa.int32(),
        "page_size": pa.int32(),
        "fetched_at": pa.timestamp("us"),
        "body": pa.string(),
        "is_short": pa.bool_(),
        "failure": pa.string(),
    }
)

# Maps each kind of ArcGIS response to the key of its item list and the key required in every item.
_ARCGIS_LIST_KEYS = {
    "page": ("features", "attributes"),
    "layers": ("layers", "id"),
    "fields": ("fields", "name"),
}

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def http_get(
    url: str, parameters: Mapping[str, str], headers: Mapping[str, str]
) -> str:
    """Send a GET request and return the response body. This is the default transport."""
    request = urllib.request.Request(
        f"{url}?{urllib.parse.urlencode(parameters)}", headers=dict(headers)
    )
    with urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS) as response:
        return response.read().decode(errors="replace")


@dataclass(frozen=True)
class Client:
    """HTTP client for the agencies' services, with pagination and retries.

    A pull is split across `lanes` tasks, each fetching every `lanes`-th page, so the work stays balanced even if
    records are skewed over time. `lanes` is also the request concurrency that an agency's server sees per pull.
    `app_token` raises Socrata's rate limit; it is sent only to Socrata services and never recorded.
    """

    transport: Transport = http_get
    app_token: str | None = field(default=None, repr=False)
    attempts: int = 4
    first_pause_seconds: float = 2.0
    lanes: int = 4

    def fetch(
        self, request_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Fetch each listing and paginate through each lane, yielding one row per attempt. Used with `mapInArrow`."""
        for batch in request_batches:
            for request in batch.to_pylist():
                for attempts in self._answers(request):
                    yield pa.RecordBatch.from_pylist(attempts, ATTEMPT_SCHEMA)

    def _answers(self, request: dict[str, Any]) -> Iterator[list[dict[str, Any]]]:
        if request["kind"] != "page":
            yield self._attempts(request, dict(request["parameters"]))
            return
        page_size = request["page_size"]
        for page_start in count(request["lane"] * page_size, self.lanes * page_size):
            offset = page_start
            while offset < page_start + page_size:
                attempts = self._page(request, offset, page_start + page_size - offset)
                yield attempts
                if attempts[-1]["failure"] or attempts[-1]["is_short"]:
                    return
                offset += attempts[-1]["page_size"]

    def _page(
        self, request: dict[str, Any], offset: int, page_size: int
    ) -> list[dict[str, Any]]:
        """Fetch one page. A page truncated by the server's limit counts as full at that size, so paging continues."""
        page_parameters = {
            request["offset_parameter"]: str(offset),
            request["size_parameter"]: str(page_size),
        }
        page_request = request | {"page_offset": offset, "page_size": page_size}
        attempts = self._attempts(
            page_request, dict(request["parameters"]) | page_parameters
        )
        last_attempt = attempts[-1]
        if not last_attempt["failure"]:
            last_attempt["page_size"] = (
                min(page_size, last_attempt["records"])
                if last_attempt["has_more"]
                else page_size
            )
            last_attempt["is_short"] = (
                last_attempt["records"] < last_attempt["page_size"]
            )
        return attempts

    def _attempts(
        self, request: dict[str, Any], parameters: Mapping[str, str]
    ) -> list[dict[str, Any]]:
        """Send a request, retrying failures with exponential backoff, and return all attempts."""
        headers = (
            {"X-App-Token": self.app_token}
            if self.app_token and request["is_socrata"]
            else {}
        )
        attempts = []
        for attempt_index in range(self.attempts):
            if attempt_index:
                time.sleep(self.first_pause_seconds * 2 ** (attempt_index - 1))
            attempt = request | {"body": None, "failure": None}
            try:
                attempt["body"] = self.transport(request["url"], parameters, headers)
                attempt |= _parse_response_metadata(attempt["body"], request)
            except (OSError, HTTPException, ValueError) as error:
                attempt["failure"] = f"{type(error).__name__}: {error}"
            attempts.append(
                attempt | {"fetched_at": datetime.now(UTC).replace(tzinfo=None)}
            )
            if not attempt["failure"]:
                break
        return attempts


def _parse_response_metadata(body: str, request: dict[str, Any]) -> dict[str, Any]:
    """Return a response's `records` count and `has_more` flag. Raises ValueError if the response is invalid."""
    payload = json.loads(body)
    if isinstance(payload, dict) and "error" in payload:
        raise ValueError(f"the service reported {json.dumps(payload['error'])}")
    items, required_key, has_more = payload, None, False
    if not request["is_socrata"]:
        if not isinstance(payload, dict):
            raise ValueError("the answer is not an object")
        list_key, required_key = _ARCGIS_LIST_KEYS[request["kind"]]
        items, has_more = (
            [] if payload.get(list_key) is None else payload[list_key]
        ), bool(payload.get("exceededTransferLimit"))
    if not isinstance(items, list) or not all(isinstance(item, dict) for item in items):
        raise ValueError("the answer holds no list of objects")
    if required_key and any(item.get(required_key) is None for item in items):
        raise ValueError(f"an item lacks its {required_key}")
    if has_more and not items:
        raise ValueError("the service announced more records but sent none")
    return {"records": len(items), "has_more": has_more}
