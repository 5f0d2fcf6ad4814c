"""Export of the install history to a Redis-compatible server with Bloom filter support.

The server builds each filter from the commands generated here, so the filters use its native
format and clients can keep querying them with ``BF.EXISTS``. The commands for a key are idempotent
and order-independent, so task retries are safe.
"""

import time
from collections.abc import Callable, Iterator
from functools import partial
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelstream.folders import Folder
from keelstream.functions.arrays import distinct_values
from keelstream.functions.bloom import ERROR_RATE

APPS_PER_CALL = 1_000
CONNECTIONS = 8
MAX_ATTEMPTS = 3

_LINE_END = "\r\n"


def build_store_commands(
    devices_df: DataFrame, apps_per_call: int = APPS_PER_CALL
) -> DataFrame:
    """Build one call per key and chunk (``part``) of its apps, as an array of ``commands``.

    Each call creates the filter if it is missing, sized for all of the key's apps, and inserts its
    chunk. It then sets the expiry if there is none (NX) or if the stored one is earlier (GT).
    """
    key, apps = F.col("store_key"), F.col("apps")
    app_chunks = F.transform(
        F.sequence(F.lit(1), F.size(apps), F.lit(apps_per_call)),
        lambda start: F.slice(apps, start, apps_per_call),
    )
    insert_command = _string_array(
        "BF.INSERT", key, "CAPACITY", F.col("capacity"), "ERROR", ERROR_RATE, "ITEMS"
    )
    expire_commands = [
        F.when(
            F.col("expires_at").isNotNull(),
            _string_array("PEXPIREAT", key, F.unix_millis("expires_at"), condition),
        )
        for condition in ("NX", "GT")
    ]
    return (
        devices_df.withColumn("apps", F.sort_array(distinct_values(apps)))
        .withColumn("capacity", F.size(apps))
        .where(F.col("capacity") > 0)
        .select(
            key,
            "capacity",
            "expires_at",
            F.posexplode(app_chunks).alias("part", "apps"),
        )
        .select(
            key,
            "part",
            F.size(apps).cast("long").alias("app_count"),
            "expires_at",
            F.array_compact(
                F.array(F.concat(insert_command, apps), *expire_commands)
            ).alias("commands"),
        )
    )


def write_bulk_files(calls_df: DataFrame, folder: Folder) -> None:
    """Write the commands in the Redis wire protocol (RESP), for bulk loading with ``--pipe``."""

    def encode_bulk_string(arg: Column) -> Column:
        return F.concat(
            F.lit("$"), F.octet_length(arg).cast("string"), F.lit(_LINE_END), arg
        )

    command = F.col("command")
    header = F.concat(F.lit("*"), F.size(command).cast("string"))
    encoded_df = calls_df.select(F.explode("commands").alias("command")).select(
        F.concat_ws(_LINE_END, header, F.transform(command, encode_bulk_string))
    )
    encoded_df.write.text(folder.path, lineSep=_LINE_END)


def connector(url: str) -> Callable[[], Any]:
    """Return a client factory for ``redis://[:password@]host:port/db``.

    Requires the optional ``redis`` package.
    """
    try:
        from redis import Redis
    except ImportError as error:
        raise ImportError(
            "sending to a server needs the package redis on all nodes"
        ) from error
    return partial(Redis.from_url, url)


def send_calls(
    calls_df: DataFrame,
    client_factory: Callable[[], Any],
    *,
    connections: int = CONNECTIONS,
    calls_per_second: int | None = None,
    max_attempts: int = MAX_ATTEMPTS,
    calls_per_pipeline: int = 200,
    retry_pause_seconds: float = 0.5,
) -> DataFrame:
    """Send the calls from the executors and return (store_key, part, attempts, error) for each.

    ``client_factory`` returns a redis-py compatible client. Calls are pipelined, failures are
    retried with linear backoff, and ``calls_per_second`` limits the rate across all connections.
    ``error`` is null for a successful call. Nothing is sent until an action runs on the result.
    """
    seconds_per_call = connections / calls_per_second if calls_per_second else 0.0

    def execute_pipeline(client: Any, batch: pd.Series) -> list[str | None]:
        """Execute the batch once and return each call's first error, or None if it succeeded."""
        start_time = time.monotonic()
        try:
            pipeline = client.pipeline(transaction=False)
            for commands in batch:
                for command in commands:
                    pipeline.execute_command(*command)
            replies = iter(pipeline.execute(raise_on_error=False))
            replies_by_call = [[next(replies) for _ in commands] for commands in batch]
        except Exception as error:
            replies_by_call = [[error]] * len(batch)
        time.sleep(
            max(0.0, start_time + seconds_per_call * len(batch) - time.monotonic())
        )
        return [
            next(
                (repr(reply) for reply in call_replies if isinstance(reply, Exception)),
                None,
            )
            for call_replies in replies_by_call
        ]

    def send_with_retries(client: Any, batch: pd.DataFrame) -> pd.DataFrame:
        results = batch[["store_key", "part"]].assign(attempts=0, error=None)
        pending = batch.index
        for attempt in range(max_attempts):
            if pending.empty:
                break
            time.sleep(retry_pause_seconds * attempt)
            results.loc[pending, "error"] = execute_pipeline(
                client, batch.loc[pending, "commands"]
            )
            results.loc[pending, "attempts"] += 1
            pending = results.index[results["error"].notna()]
        return results

    def send_partition(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with client_factory() as client:
            for pdf in pdfs:
                for start in range(0, len(pdf), calls_per_pipeline):
                    yield send_with_retries(
                        client, pdf.iloc[start : start + calls_per_pipeline]
                    )

    return (
        calls_df.select("store_key", "part", "commands")
        .repartition(connections, "store_key", "part")
        .mapInPandas(
            send_partition, "store_key string, part int, attempts bigint, error string"
        )
    )


def _string_array(*values: object) -> Column:
    return F.array(*(F.lit(value).cast("string") for value in values))
