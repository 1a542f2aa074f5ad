"""Posting JSON documents to a search service over HTTP."""

import base64
import time
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from typing import NamedTuple
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

RESULT_SCHEMA = "delivered boolean, http_status int, attempts int, error string"

# During an outage the pause between two posts grows up to this multiple of the first.
MAX_BACKOFF = 64


class PostResult(NamedTuple):
    """What became of one document."""

    delivered: bool
    http_status: int | None
    attempts: int
    error: str | None


def open_connection(service: "SearchService") -> HTTPConnection:
    """Connect within the connect timeout, then allow each answer the read timeout."""
    url = urlsplit(service.url)
    kind = HTTPSConnection if url.scheme == "https" else HTTPConnection
    connection = kind(url.hostname, url.port, timeout=service.connect_timeout)
    connection.connect()
    connection.sock.settimeout(service.read_timeout)
    return connection


@dataclass(frozen=True)
class SearchService:
    """An index's document endpoint. A document is posted to ``<url>/<document_id>``."""

    url: str
    user: str
    password: str = field(repr=False)
    connect_timeout: float = 5
    read_timeout: float = 15
    attempts: int = 3
    backoff_seconds: float = 0.5
    connections: int = 16
    connect: Callable[["SearchService"], HTTPConnection] = open_connection


class DocumentPoster:
    """Posts one task's documents over a connection that is kept open between them."""

    def __init__(self, service: SearchService):
        credentials = base64.b64encode(
            f"{service.user}:{service.password}".encode()
        ).decode()
        self._headers = {
            "Authorization": f"Basic {credentials}",
            "Content-Type": "application/json",
        }
        self._path = urlsplit(service.url).path.rstrip("/")
        self._service = service
        self._connection: HTTPConnection | None = None
        self._backoff = 0

    def post(self, document_id: str, body: str) -> PostResult:
        """Post one document, trying again after network errors and temporary refusals.

        Each failure in a row doubles the pause before the next try, also from one document to the
        next. So an outage holds the task up, and no document goes untried when the service is back.
        """
        for attempt in range(1, self._service.attempts + 1):
            time.sleep(self._service.backoff_seconds * self._backoff)
            status, answer = self._request(f"{self._path}/{document_id}", body)
            if (
                status is not None
                and status < 500
                and status != HTTPStatus.TOO_MANY_REQUESTS
            ):
                self._backoff = 0
                delivered = 200 <= status < 300
                return PostResult(
                    delivered, status, attempt, None if delivered else answer
                )
            self._backoff = min(2 * self._backoff or 1, MAX_BACKOFF)
        return PostResult(False, status, attempt, answer)

    def close(self) -> None:
        """Hang up. The next post connects again."""
        if self._connection is not None:
            self._connection.close()
        self._connection = None

    def _request(self, path: str, body: str) -> tuple[int | None, str]:
        try:
            self._connection = self._connection or self._service.connect(self._service)
            self._connection.request("POST", path, body.encode(), self._headers)
            response = self._connection.getresponse()
            answer = response.read().decode(errors="replace")
        except (OSError, HTTPException) as error:
            self.close()
            return None, repr(error)
        if response.will_close:
            self.close()
        return response.status, answer


def post_documents(documents: DataFrame, service: SearchService) -> DataFrame:
    """Post each row's ``body`` under its ``document_id``, and add the columns of the result.

    The posts happen whenever the returned rows are computed. Since the id names the document, a
    task that runs twice overwrites its documents instead of doubling them.
    """

    def post_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with closing(DocumentPoster(service)) as poster:
            for batch in batches:
                results = map(poster.post, batch["document_id"], batch["body"])
                yield batch.join(pd.DataFrame(results, batch.index, PostResult._fields))

    schema = StructType([*documents.schema, *StructType.fromDDL(RESULT_SCHEMA)])
    spread = documents.repartition(service.connections, "document_id")
    return spread.mapInPandas(post_batches, schema)
