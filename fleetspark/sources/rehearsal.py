"""A fake search service for simulating deliveries and outages without a network.

No port is opened. Each task handles its own requests and logs accepted ones to a shared directory.
"""

import io
import json
import uuid
from http import HTTPStatus

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from fleetspark.sources.files import Folder
from fleetspark.sources.search_service import SearchService


class FakeSearchService:
    """Stores documents of up to ``max_body_bytes`` in ``folder`` and rejects larger ones."""

    def __init__(self, spark: SparkSession, folder: str, max_body_bytes: int):
        self._spark = spark
        self._folder = folder
        self._max_body_bytes = max_body_bytes
        Folder(spark, folder).make("")

    def endpoint(self, is_up: bool = True) -> SearchService:
        """Return an endpoint backed by this fake. Connections are refused if ``is_up`` is false."""
        folder = self._folder
        max_body_bytes = self._max_body_bytes

        def connect(_: SearchService) -> _FakeConnection:
            if not is_up:
                raise ConnectionRefusedError("the stand-in service is down")
            return _FakeConnection(folder, max_body_bytes)

        url = "http://stand-in.invalid/alerts/_doc"
        return SearchService(url, "", "", backoff_seconds=0, connect=connect)

    def accepted(self) -> DataFrame:
        """Return each accepted document's ``path`` and ``body``, deduplicating repeated POSTs."""
        return (
            self._spark.read.schema("path string, body string")
            .json(self._folder)
            .distinct()
        )


class _FakeResponse(io.BytesIO):
    will_close = False

    def __init__(self, status: HTTPStatus):
        super().__init__(status.phrase.encode())
        self.status = status.value


class _FakeConnection:
    """Commits its request log on close, so a lost task never exposes partial output."""

    def __init__(self, folder: str, max_body_bytes: int):
        self._files, path = FileSystem.from_uri(folder)
        file_name = f"{uuid.uuid4().hex}.jsonl"
        self._draft = f"{path}/_{file_name}"
        self._final = f"{path}/{file_name}"
        self._notes = self._files.open_output_stream(self._draft)
        self._max_body_bytes = max_body_bytes

    def request(
        self, method: str, path: str, body: bytes, headers: dict[str, str]
    ) -> None:
        self._fits = len(body) <= self._max_body_bytes
        if self._fits:
            self._notes.write(
                f"{json.dumps({'path': path, 'body': body.decode()})}\n".encode()
            )

    def getresponse(self) -> _FakeResponse:
        return _FakeResponse(
            HTTPStatus.CREATED if self._fits else HTTPStatus.REQUEST_ENTITY_TOO_LARGE
        )

    def close(self) -> None:
        self._notes.close()
        self._files.move(self._draft, self._final)
