"""Streaming jobs that look up rows in the device store and append results to a feed exactly once.

Each micro-batch reads only the store buckets that contain its keys. The queries are stateless:
processed keys are tracked in a table alongside the feed.
"""

from pyspark.sql import DataFrame

from keelstream.folders import Folder
from keelstream.operators import lookups, postbacks
from keelstream.schemas import LONG, STRING, build_schema
from keelstream.sinks.keyed_table import KeyedTable
from keelstream.sinks.seen_keys import SeenKeyStore
from keelstream.streaming.runner import get_checkpoint_folder, run_stream

FIRST_INSTALLS_SCHEMA = build_schema(store_key=STRING, app_id=STRING)
ANSWERS_SCHEMA = build_schema(lookup_id=LONG, answer=STRING)


def publish_first_installs(
    stream: DataFrame, devices: KeyedTable, feed: Folder, interval: str | None = None
) -> None:
    """Append each (store_key, app_id) pair in a postback stream that is not in ``devices``."""
    seen_keys = SeenKeyStore(feed, FIRST_INSTALLS_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with seen_keys.admitting(batch_df, batch_id) as new_pairs_df:
            first_installs_df = lookups.find_unknown_pairs(
                new_pairs_df, devices.covering(new_pairs_df)
            )
            feed.add_once(f"batch={batch_id}", first_installs_df)

    installs_df = postbacks.extract_installs(stream).select(*lookups.DEVICE_APP_KEY)
    run_stream(installs_df, write_batch, get_checkpoint_folder(feed), interval=interval)


def answer_lookups(
    stream: DataFrame, devices: KeyedTable, feed: Folder, interval: str | None = None
) -> None:
    """Append the exact result of each lookup request in a stream to ``feed``."""
    seen_keys = SeenKeyStore(feed, build_schema(lookup_id=LONG), rising="lookup_id")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with seen_keys.admitting(batch_df, batch_id) as requests_df:
            answers_df = lookups.answers(requests_df, devices.covering(requests_df))
            feed.add_once(f"batch={batch_id}", answers_df)

    run_stream(
        lookups.with_store_key(stream),
        write_batch,
        get_checkpoint_folder(feed),
        interval=interval,
    )
