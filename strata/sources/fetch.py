"""Fetching JSON pages from URIs into landing rows.

The URI table is spread over the executors and each task fetches its own
URIs inside ``mapInPandas``; the driver never sees a response. Every
attempt becomes one landing row (status, content type, body, or a NULL
status where a URI is malformed or gives no answer), the same shape as the landing
table, so fetched rounds go through the same completeness checks and
ingest as any other landed crawl. Spark may rerun a task, so write the
landing rows once and read them afterwards instead of fetching again.
"""

from __future__ import annotations

import base64
import datetime
import http.client
import threading
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from contextlib import suppress

import pandas as pd
from pyspark.sql import DataFrame

from strata.spec import LANDING_DDL

TIMEOUT_SECONDS = 30
# Pages that a task holds at once.
ROWS = 64

# HTTP status, media type and body.
Answer = tuple[int | None, str | None, str | None]


def _text(content: bytes) -> str | None:
    """The content as UTF-8, or None if it is something else."""
    try:
        return content.decode("utf-8")
    except UnicodeDecodeError:
        return None


def _read_data_uri(uri: str) -> Answer:
    """The media type and content of a ``data:`` URI; broken base64 is an error."""
    head, comma, data = uri.partition(":")[2].partition(",")
    if not comma:
        raise ValueError("data URI without a comma")
    content = urllib.parse.unquote_to_bytes(data)
    if head.lower().endswith(";base64"):
        content = base64.b64decode(b"".join(content.split()), validate=True)
    return 200, head.split(";")[0].strip().lower() or "text/plain", _text(content)


def _read_answer(uri: str, timeout: float, deadline: float) -> Answer:
    """Status, media type and whole body of what answers, error answers included."""
    try:
        answer = urllib.request.urlopen(uri, timeout=timeout)
    except urllib.error.HTTPError as error:
        answer = error
    parts = []
    with answer:
        while part := answer.read1(1 << 16) if hasattr(answer, "read1") else answer.read(1 << 16):
            parts.append(part)
            if time.monotonic() > deadline:
                raise TimeoutError
        missing = getattr(answer, "length", None)
        if missing:
            raise http.client.IncompleteRead(b"", missing)
        return getattr(answer, "status", None) or 200, _media_type(answer.headers), _text(b"".join(parts))


def fetch_uri(uri: str, timeout: float) -> Answer:
    """What a URI gives within ``timeout`` seconds, or three times None.

    A wait for a name or a slow answer can't be cut short from outside, so it
    has a thread of its own, which is left behind once time is up and ends
    with its next read.
    """
    found: list[Answer] = []

    def run() -> None:
        with suppress(OSError, ValueError, http.client.HTTPException):
            found.append(_read_answer(uri, timeout, time.monotonic() + timeout))

    scheme = uri.partition(":")[0].strip().lower()
    if scheme == "data":
        with suppress(ValueError):
            return _read_data_uri(uri)
    elif scheme in ("http", "https", "file"):
        reader = threading.Thread(target=run, daemon=True)
        reader.start()
        reader.join(timeout)
    return found[0] if found else (None, None, None)


def _media_type(headers) -> str | None:
    """The Content-Type in lower case without its parameters."""
    value = headers.get("Content-Type") if headers else None
    return value.split(";")[0].strip().lower() if value else None


def fetch_landing_rows(requests: DataFrame, timeout: float = TIMEOUT_SECONDS) -> DataFrame:
    """Fetch every requested page; one landing row per attempt.

    ``requests`` has fetch_id, round_id, source, uri, page_no and attempt, and
    may have requested_at, which is the time of the fetch otherwise. The URIs
    are dealt over as many tasks as a shuffle has, so a small table of them is
    not fetched by one task alone.
    """
    timed = "requested_at" in requests.columns

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                b = batch.iloc[start : start + ROWS].copy()
                stamps, answers = [], []
                for uri in b["uri"]:
                    stamps.append(datetime.datetime.now(datetime.UTC).replace(tzinfo=None, microsecond=0))
                    answers.append(fetch_uri(uri or "", timeout))
                if not timed:
                    b["requested_at"] = pd.to_datetime(stamps)
                b["http_status"] = pd.array([x[0] for x in answers], dtype="Int32")
                b["content_type"] = [x[1] for x in answers]
                b["body"] = [x[2] for x in answers]
                yield b[[c.split()[0] for c in LANDING_DDL.split(", ")]]

    cols = ["fetch_id", "round_id", "source", "uri", "page_no", "attempt", *(["requested_at"] if timed else [])]
    spread = requests.select(*cols).repartition(int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fetch_id")
    return spread.mapInPandas(fetch, LANDING_DDL)
