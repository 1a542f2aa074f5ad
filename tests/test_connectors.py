"""Test the database and HTTP connectors without a live server. All credentials are fake."""

import base64
import io
import json
from contextlib import closing
from dataclasses import replace
from http.client import HTTPConnection
from unittest.mock import Mock

import pytest
from fleetspark.plans import alerts
from fleetspark.sources import search_service
from fleetspark.sources.search_service import DocumentPoster, SearchService
from tests.compare import to_sorted_tuples
from tests.rows import make_df


def make_search_service(**overrides) -> SearchService:
    url = "http://search.invalid:9200/alerts/_doc"
    return SearchService(url, "crew", "made-up", backoff_seconds=0, **overrides)


class ScriptedSocket:
    """Fake socket that records sent data and returns predefined responses."""

    def __init__(self):
        self.answers = []
        self.sent = b""
        self.timeouts = []

    def connect(self, address, timeout, source_address):
        self.timeouts.append(timeout)
        return self

    def settimeout(self, timeout):
        self.timeouts.append(timeout)

    def sendall(self, data):
        self.sent += data

    def makefile(self, mode):
        status = self.answers.pop(0)
        if status is None:
            return Mock(readline=Mock(side_effect=TimeoutError("no answer")))
        return io.BytesIO(b"HTTP/1.1 %d X\r\nContent-Length: 2\r\n\r\nno" % status)

    def setsockopt(self, *args):
        pass

    def close(self):
        pass


@pytest.fixture
def network(monkeypatch) -> ScriptedSocket:
    fake_socket = ScriptedSocket()
    monkeypatch.setattr("socket.create_connection", fake_socket.connect)
    return fake_socket


def test_posts_use_basic_auth_preserve_body_and_reuse_connection(network):
    network.answers = [201, 200]
    body = '{"anomaly_type":  "ısı"} '
    with closing(DocumentPoster(make_search_service())) as poster:
        assert [poster.post(doc_id, body).delivered for doc_id in "ab"] == [True, True]
    assert network.timeouts == [5, 15]
    assert network.sent.startswith(b"POST /alerts/_doc/a HTTP/1.1")
    assert b"Authorization: Basic " + base64.b64encode(b"crew:made-up") in network.sent
    assert b"Content-Type: application/json" in network.sent
    assert network.sent.endswith(b"\r\n\r\n" + body.encode())


@pytest.mark.parametrize(
    ("answers", "expected"),
    [
        ([None, 429, 201], (True, 201, 3, None)),
        ([400], (False, 400, 1, "no")),
        ([503, 503, None], (False, None, 3, "TimeoutError('no answer')")),
    ],
)
def test_retries_only_transient_failures(network, answers, expected):
    network.answers = list(answers)
    assert DocumentPoster(make_search_service()).post("a", "{}") == expected


def test_delivers_remaining_documents_after_service_recovers(network, monkeypatch):
    monkeypatch.setattr(search_service, "time", mock_time := Mock())
    network.answers = [429] * 16 + [201] * 1000
    poster = DocumentPoster(replace(make_search_service(), backoff_seconds=1))
    assert [poster.post("a", "{}").delivered for _ in range(1000)] == [False] * 5 + [
        True
    ] * 995
    backoff_delays = [call.args[0] for call in mock_time.sleep.call_args_list]
    assert backoff_delays == [0, 1, 2, 4, 8, 16, 32] + [64] * 10 + [0] * 994


def test_repr_omits_password():
    assert "made-up" not in repr(make_search_service())


def test_failed_posts_are_retried_on_next_run(spark, store):
    def make_failing_service(fail_on: bytes):
        class FakeSocket(io.BytesIO):
            def sendall(self, data):
                self.status = 503 if fail_on in data else 201

            def makefile(self, mode):
                return io.BytesIO(
                    b"HTTP/1.1 %d X\r\nContent-Length: 0\r\n\r\n" % self.status
                )

        def connect(_):
            connection = HTTPConnection("search.invalid")
            connection.sock = FakeSocket()
            return connection

        return make_search_service(connect=connect)

    def deliver(lines, service):
        result_df = alerts.deliver_alerts(
            make_df(spark, "raw_line string", zip(lines)), store, service
        )
        return to_sorted_tuples(
            result_df.select("anomaly_type", "delivered", "http_status")
        )

    anomaly_types = ("topple", "topple", "tamper", " ", None)
    lines = [
        json.dumps({"anomaly_type": anomaly_type}) for anomaly_type in anomaly_types
    ]
    assert deliver(lines, None) == [("tamper", False, None), ("topple", False, None)]
    assert deliver(lines, make_failing_service(b"tamper")) == [
        ("tamper", False, 503),
        ("topple", True, 201),
    ]
    assert deliver([], make_failing_service(b"nothing")) == [("tamper", True, 201)]
    assert deliver(lines, make_failing_service(b"topple")) == []
    assert store.table(alerts.WAITING_ALERTS).read().isEmpty()
