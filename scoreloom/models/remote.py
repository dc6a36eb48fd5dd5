"""Models served over HTTP.

Requests are sent from the executors, with each task making a few concurrent requests over pooled connections.
Delivery is at-least-once: a retried task resends its requests. Responses are materialized before use, so
downstream steps never repeat a request.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any, NamedTuple, Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom import files
from scoreloom.frames import materialize
from scoreloom.functions.payloads import Payload
from scoreloom.functions.variants import compact_json
from scoreloom.models.base import Model, ModelFactory
from scoreloom.operators.picking import first_per_key

SCORED = "scored"
REFUSED = "refused"
UNAVAILABLE = "unavailable"

# Retried in addition to 5xx: Request Timeout, Too Early and Too Many Requests.
_RETRYABLE_STATUSES = (408, 425, 429)

# Unauthorized, Forbidden, Not Found and Method Not Allowed indicate misconfiguration, not a bad record.
_CONFIG_ERROR_STATUSES = (401, 403, 404, 405)

_RESPONSE_COLUMNS = ["status", "score", "details", "problem"]


class Response(NamedTuple):
    """An HTTP response."""

    status: int
    body: str


class Transport(Protocol):
    """Sends requests for a single task. Raises OSError if a request times out or cannot be delivered."""

    def send(
        self, method: str, url: str, body: str | None, timeout: float
    ) -> Response: ...


class HttpTransport:
    """The default transport, backed by a `requests` session."""

    def __init__(self) -> None:
        import requests

        self._session = requests.Session()
        self._session.headers.update(
            {"Content-Type": "application/json", "Accept": "application/json"}
        )

    def send(self, method: str, url: str, body: str | None, timeout: float) -> Response:
        response = self._session.request(
            method, url, data=None if body is None else body.encode(), timeout=timeout
        )
        return Response(
            response.status_code, response.content.decode("utf-8", errors="replace")
        )


class Refused(Exception):
    """Raised on a non-retryable failure: a rejected request or a malformed response."""


class ServiceConfigError(Exception):
    """Raised when the URL or credentials are wrong. Fails the job so that records are not saved as refused."""


class ServiceUnavailableError(Exception):
    """Raised when every attempt fails with a transient error."""


@dataclass(frozen=True)
class ServiceConfig:
    """Endpoint, timeout, retry and concurrency settings. All fields except `transport` are score step parameters."""

    url: str
    method: str = "POST"
    timeout_seconds: float = 30.0
    attempts: int = 3
    first_pause_seconds: float = 0.5
    requests_per_task: int = 4
    transport: Callable[[], Transport] = HttpTransport

    def __post_init__(self) -> None:
        if self.method != "POST":
            raise ValueError(f"Features can only be sent by POST, not by {self.method}")
        if self.attempts < 1 or self.requests_per_task < 1:
            raise ValueError("attempts and requests_per_task must be at least 1")

    def call(self, transport: Transport, method: str, body: str | None = None) -> Any:
        """Send a request and return the parsed response, retrying transient errors with exponential backoff."""
        for attempt in range(self.attempts):
            if attempt and self.first_pause_seconds:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            try:
                status, text = transport.send(
                    method, self.url, body, self.timeout_seconds
                )
            except OSError as error:
                error_message = repr(error)
                continue
            if 200 <= status < 300:
                try:
                    return json.loads(text, parse_constant=_reject_json_constant)
                except ValueError:
                    raise Refused(f"the reply is no JSON: {text}") from None
            error_message = f"HTTP {status}: {text}"
            if status in _CONFIG_ERROR_STATUSES:
                raise ServiceConfigError(error_message)
            if status < 500 and status not in _RETRYABLE_STATUSES:
                raise Refused(error_message)
        raise ServiceUnavailableError(error_message)


# Scores one record, given its key and its payload as a JSON string. Returns the score and its details.
Scorer = Callable[[str | None, str], tuple[Any, Any]]


def rest_scorer(service: ServiceConfig) -> Scorer:
    """Create a scorer that POSTs the payload and expects a `[score, details]` response."""
    transport = service.transport()

    def score(_key: str | None, payload: str) -> tuple[Any, Any]:
        response = service.call(transport, "POST", payload)
        if not isinstance(response, list) or len(response) != 2:
            raise Refused(
                f"the reply is no [score, meta] pair: {compact_json(response)}"
            )
        return response[0], response[1]

    return score


def model_server_scorer(service: ServiceConfig) -> Scorer:
    """Create a scorer that POSTs `{id, arguments}` and returns the `result`, with the model metadata as details."""
    transport = service.transport()
    model_metadata = service.call(transport, "GET")

    def score(key: str | None, payload: str) -> tuple[Any, Any]:
        response = service.call(
            transport, "POST", f'{{"id":{json.dumps(key)},"arguments":{payload}}}'
        )
        if not isinstance(response, dict) or "result" not in response:
            raise Refused(f"the reply has no result: {compact_json(response)}")
        return response["result"], model_metadata

    return score


@dataclass(frozen=True)
class RemoteModel(Model):
    """A model evaluated by `service`. `connect` creates a scorer for its protocol and is called once per task.

    Scores are passed through unchanged and need not be numeric.
    """

    service: ServiceConfig
    connect: Callable[[ServiceConfig], Scorer] = rest_scorer

    def evaluate(self, df: DataFrame) -> DataFrame:
        return (
            materialize(self.ask(df.drop("meta")))
            .withColumn("score", F.try_parse_json("score"))
            .drop("status")
        )

    def ask(self, df: DataFrame) -> DataFrame:
        """Call the service for each record, adding `status`, JSON-encoded `score` and `details`, and `problem`.

        Every Spark action on the result resends the requests.
        """
        service = self.service
        create_scorer = self.connect

        @F.pandas_udf(", ".join(f"{name} string" for name in _RESPONSE_COLUMNS))
        def score_udf(
            batches: Iterator[tuple[pd.Series, pd.Series]],
        ) -> Iterator[pd.DataFrame]:
            yield from _score_batches(
                create_scorer(service), service.requests_per_task, batches
            )

        body = F.coalesce(Payload.of(df).json_as_stored(), F.lit("null"))
        responses_df = df.withColumn(
            "_reply", score_udf.asNondeterministic()("common_id", body)
        )
        return responses_df.select(*df.columns, "_reply.*")

    def ask_once(self, df: DataFrame, checkpoint_dir: str) -> DataFrame:
        """Like `ask`, but save responses to `checkpoint_dir` and only send records whose `seq` has no saved response.

        Each task commits its responses on completion, so an interrupted run loses little work. Records that fail with
        only transient errors are returned as unavailable and retried on the next run.
        """
        spark = df.sparkSession
        schema = self.ask(df).select("seq", *_RESPONSE_COLUMNS).schema

        pending_df = df
        if files.exists(spark, files.resolve_path(checkpoint_dir, "part-*")):
            completed_df = (
                spark.read.schema(schema)
                .parquet(checkpoint_dir)
                .where(F.col("status") != UNAVAILABLE)
            )
            pending_df = df.join(completed_df, "seq", "left_anti")
        writer = self.ask(pending_df).select(*schema.names).write.mode("append")
        writer.option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(
            checkpoint_dir
        )

        responses_df = spark.read.schema(schema).parquet(checkpoint_dir)
        return df.join(
            first_per_key(
                responses_df,
                ["seq"],
                [F.col("status") == UNAVAILABLE, *_RESPONSE_COLUMNS],
            ),
            "seq",
        )


def remote_model(
    create_scorer: Callable[[ServiceConfig], Scorer], transport: Callable[[], Transport]
) -> ModelFactory:
    """Create a remote model factory that can be registered by name. It accepts the parameters of `ServiceConfig`."""

    def build_model(parameters: Mapping[str, Any]) -> RemoteModel:
        return RemoteModel(
            ServiceConfig(**parameters, transport=transport), create_scorer
        )

    return build_model


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


def _score_batches(
    scorer: Scorer, concurrency: int, batches: Iterator[tuple[pd.Series, pd.Series]]
) -> Iterator[pd.DataFrame]:
    def score_record(key: str | None, payload: str) -> tuple:
        try:
            score, details = scorer(key, payload)
        except Refused as error:
            return REFUSED, None, None, str(error)
        except ServiceUnavailableError as transient_error:
            return UNAVAILABLE, None, None, str(transient_error)
        return (
            SCORED,
            compact_json(score),
            None if details is None else compact_json(details),
            None,
        )

    with ThreadPoolExecutor(concurrency) as pool:
        map_fn = pool.map if concurrency > 1 else map
        for keys, payloads in batches:
            yield pd.DataFrame(
                list(map_fn(score_record, keys, payloads)),
                columns=_RESPONSE_COLUMNS,
                dtype=object,
            )
