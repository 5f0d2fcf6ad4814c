"""Deliver installs to the key-value store, one call each, with retries and one row per attempt.

A call creates the key's Bloom filter if it is missing, adds the app, and extends the key's TTL.
The reply has a status code for each step (see ``operators.replies``). Calls are idempotent and
order-independent, so task retries are safe for the store.
"""

import logging
import re
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from keelstream.functions.bloom import ERROR_RATE
from keelstream.operators.replies import KEY_CREATED, KEY_EXISTED, INTEGER_REPLY_PATTERN
from keelstream.schemas import LONG, STORE_REPLIES, build_schema
from keelstream.session import ship_package
from keelstream.sinks.key_value import CONNECTIONS, MAX_ATTEMPTS

log = logging.getLogger(__name__)

ATTEMPTS_SCHEMA = build_schema(STORE_REPLIES, postback_id=LONG)
INITIAL_FILTER_CAPACITY = 1

# Call fields: store_key, app_id, ttl_seconds, error_rate, capacity, postback_id, call_id, attempt.
Call = dict[str, Any]
Reply = Sequence[str | None] | None
Client = Callable[[list[Call]], list[Reply]]


class Store(Protocol):
    """Interface for a key-value store that receives calls."""

    connections: int
    connect: Callable[[], AbstractContextManager[Client]]

    def route(self, calls_df: DataFrame) -> DataFrame:
        """Repartition the calls into one partition per connection."""


class RedisStore:
    """A Redis-compatible store with Bloom filters. ``connect`` returns a redis-py-style client."""

    def __init__(self, connect: Callable[[], Any], connections: int = CONNECTIONS):
        self.connections = connections
        self._connect = connect

    def route(self, calls_df: DataFrame) -> DataFrame:
        """Repartition round-robin. Any connection can serve any key, so hot keys cause no skew."""
        return calls_df.repartition(self.connections)

    @contextmanager
    def connect(self) -> Iterator[Client]:
        """Yield a client that executes a list of calls in a single transaction."""
        with self._connect() as connection:
            yield lambda calls: _execute_transaction(
                connection.pipeline(transaction=True), calls
            )


def _execute_transaction(pipeline: Any, calls: list[Call]) -> list[Reply]:
    for call in calls:
        key = call["store_key"]
        pipeline.execute_command(
            "BF.RESERVE", key, call["error_rate"], call["capacity"]
        )
        pipeline.execute_command("BF.ADD", key, call["app_id"])
        # An already expired install must not shorten the key's TTL or delete the key.
        for condition in ("NX", "GT") if call["ttl_seconds"] >= 0 else ():
            pipeline.execute_command("EXPIRE", key, call["ttl_seconds"], condition)
    responses = iter(pipeline.execute(raise_on_error=False))

    def read_status(num_commands: int) -> str:
        results = [next(responses) for _ in range(num_commands)]
        error = next(
            (result for result in results if isinstance(result, Exception)), None
        )
        return repr(error) if error else str(int(any(results)))

    return [
        [
            KEY_CREATED if read_status(1) == "1" else KEY_EXISTED,
            read_status(1),
            read_status(2 * (c["ttl_seconds"] >= 0)),
        ]
        for c in calls
    ]


def _is_valid_reply(reply: Reply) -> bool:
    if reply is None or len(reply) < 3 or None in reply[:3]:
        return False
    return all(re.fullmatch(INTEGER_REPLY_PATTERN, code) for code in reply[1:3])


@dataclass(frozen=True)
class _Sender:
    connect: Callable[[], AbstractContextManager[Client]]
    max_attempts: int
    retry_pause_seconds: float
    seconds_per_call: float
    calls_per_request: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(ATTEMPTS_SCHEMA)
        with self.connect() as client:
            for batch in batches:
                for start in range(0, len(batch), self.calls_per_request):
                    calls = batch.slice(start, self.calls_per_request).to_pylist()
                    yield pa.RecordBatch.from_pylist(
                        list(self._attempts(client, calls)), schema
                    )

    def _attempts(self, client: Client, calls: list[Call]) -> Iterator[Call]:
        for attempt in range(1, self.max_attempts + 1):
            time.sleep(self.retry_pause_seconds * (attempt - 1))
            results = self._request(
                client, [call | {"attempt": attempt} for call in calls]
            )
            yield from results
            calls = [
                call
                for call, result in zip(calls, results)
                if not _is_valid_reply(result["reply"])
            ]
            if not calls:
                break

    def _request(self, client: Client, calls: list[Call]) -> list[Call]:
        started_at = time.time_ns() // 1000
        start_monotonic = time.monotonic()
        try:
            replies = client(calls)
        except Exception as error:
            log.warning("%d calls got no reply: %r", len(calls), error)
            replies = [None] * len(calls)
        elapsed_seconds = time.monotonic() - start_monotonic
        time.sleep(max(0.0, self.seconds_per_call * len(calls) - elapsed_seconds))
        for call, reply in zip(calls, replies, strict=True):
            duration_ms = None if reply is None else round(1000 * elapsed_seconds)
            call.update(started_at=started_at, duration_ms=duration_ms, reply=reply)
        return calls


def deliver(
    calls_df: DataFrame,
    store: Store,
    *,
    max_attempts: int = MAX_ATTEMPTS,
    retry_pause_seconds: float = 0.5,
    calls_per_second: int | None = None,
    calls_per_request: int = 200,
) -> DataFrame:
    """Send the calls from the executors and return one ``ATTEMPTS_SCHEMA`` row per attempt.

    A call with a missing or malformed reply is retried with linear backoff, without affecting the
    outcome of other calls. An attempt's duration is that of the request that contained it.
    ``calls_per_second`` limits the combined rate of all connections. The result is lazy and calls
    are sent when it is evaluated, so write it only once.
    """
    ship_package(calls_df.sparkSession)
    routed_df = store.route(
        calls_df.select("postback_id", "store_key", "app_id", "ttl_seconds")
    )
    call_columns = {
        "call_id": F.monotonically_increasing_id(),
        "error_rate": F.lit(ERROR_RATE),
        "capacity": F.lit(INITIAL_FILTER_CAPACITY),
    }
    seconds_per_call = store.connections / calls_per_second if calls_per_second else 0.0
    sender = _Sender(
        store.connect,
        max_attempts,
        retry_pause_seconds,
        seconds_per_call,
        calls_per_request,
    )
    return routed_df.withColumns(call_columns).mapInArrow(sender, ATTEMPTS_SCHEMA)
