"""Tests for remote models, using fake in-process services."""

import json
import time
from functools import partial
from pathlib import Path

import pytest
import requests
from pyspark.errors import PySparkException

from scoreloom.models.remote import (
    HttpTransport,
    ServiceConfigError,
    Refused,
    RemoteModel,
    Response,
    ServiceConfig,
    ServiceUnavailableError,
)
from scoreloom.operators.scoring import score
from tests.helpers import values

URL = "http://scoring.invalid/model"


def make_logging_transport(log_path: Path, handler):
    """Return a transport class that logs each request to `log_path` and gets its response from `handler`."""

    class LoggingTransport:
        def send(self, method, url, body, timeout):
            with log_path.open("a") as file:
                file.write(f"{method} {body}\n")
            status, response_body = handler(None if body is None else json.loads(body))
            return status, json.dumps(response_body)

    return LoggingTransport


class ScriptedTransport:
    def __init__(self, *replies):
        self.replies = list(replies)

    def send(self, method, url, body, timeout):
        reply = self.replies.pop(0)
        if isinstance(reply, Exception):
            raise reply
        return reply


def test_retries_only_transient_errors():
    call = partial(
        ServiceConfig(URL, first_pause_seconds=0).call, method="POST", body="{}"
    )
    assert call(
        ScriptedTransport(Response(503, ""), TimeoutError(), Response(200, "[1]"))
    ) == [1]
    with pytest.raises(ServiceUnavailableError, match="429"):
        call(
            ScriptedTransport(
                Response(500, ""),
                Response(502, ""),
                Response(429, ""),
                Response(200, "[1]"),
            )
        )
    with pytest.raises(Refused, match="422: no age"):
        call(ScriptedTransport(Response(422, "no age"), Response(200, "[1]")))
    with pytest.raises(ServiceConfigError, match="404"):
        call(ScriptedTransport(Response(404, "")))
    for invalid_json in ("<html>", "[NaN, {}]"):
        with pytest.raises(Refused, match="no JSON"):
            call(ScriptedTransport(Response(200, invalid_json)))


def test_only_post_is_accepted():
    with pytest.raises(ValueError, match="only be sent by POST"):
        ServiceConfig(URL, method="GET")


def test_http_transport_sends_json_with_timeout(monkeypatch):
    def fake_send(_adapter, request, timeout, **_):
        response = requests.Response()
        response.status_code = 201
        response._content = (
            f"{request.method} {request.headers['Content-Type']} {timeout} ".encode()
            + request.body
        )
        return response

    monkeypatch.setattr(requests.adapters.HTTPAdapter, "send", fake_send)
    assert HttpTransport().send("POST", URL, '"é"', 2.5) == (
        201,
        'POST application/json 2.5 "é"',
    )


def test_restart_skips_records_with_checkpointed_responses(spark, tmp_path):
    records = spark.range(4, numPartitions=4).selectExpr(
        "'k' AS common_id", "string(id) AS data", "id AS seq"
    )
    checkpoint_dir = tmp_path / "replies"

    def run_scoring(log_name, handler):
        service = ServiceConfig(
            URL,
            attempts=1,
            transport=make_logging_transport(tmp_path / log_name, handler),
        )
        return dict(
            RemoteModel(service)
            .ask_once(records, str(checkpoint_dir))
            .select("seq", "status")
            .collect()
        )

    def failing_handler(record_id):
        deadline = time.monotonic() + 60
        while record_id == 3:
            if (
                len(list(checkpoint_dir.glob("part-*"))) == 3
                or time.monotonic() > deadline
            ):
                raise RuntimeError("the run stops here")
            time.sleep(0.05)
        return [200, 422, 503][record_id], [0.5, None]

    with pytest.raises(PySparkException, match="the run stops here"):
        run_scoring("first", failing_handler)
    expected = {0: "scored", 1: "refused", 2: "scored", 3: "scored"}
    assert run_scoring("second", lambda _: (200, [0.5, None])) == expected
    assert sorted((tmp_path / "second").read_text().splitlines()) == [
        "POST 2",
        "POST 3",
    ]
    assert run_scoring("third", failing_handler) == expected
    assert not (tmp_path / "third").exists()
