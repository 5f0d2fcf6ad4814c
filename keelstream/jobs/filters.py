"""Jobs for per-device Bloom filters that are stored without the underlying app lists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keelstream.folders import Folder
from keelstream.functions.bloom import FILTER_TYPE
from keelstream.operators import devices, filters
from keelstream.schemas import STRING, build_schema
from keelstream.session import cached
from keelstream.sinks.keyed_table import KeyedTable, upsert_strategy
from keelstream.sinks.named_folders import (
    decode_partition_values,
    encode_partition_values,
)


def filter_table(folder: Folder) -> KeyedTable:
    """Return the keyed table that stores one Bloom filter per device."""
    return KeyedTable(
        folder,
        build_schema(store_key=STRING, filter=FILTER_TYPE),
        upsert_strategy("store_key"),
    )


def build(devices_df: DataFrame, folder: Folder) -> KeyedTable:
    """Overwrite a :func:`filter_table` with filters built from each device's ``apps``."""
    table = filter_table(folder)
    table.replace(filters.build(devices_df))
    return table


def add_installs(table: KeyedTable, installs_df: DataFrame) -> None:
    """Add installs to each device's Bloom filter, creating or growing the filter as needed."""
    version = table.version()
    with cached(
        devices.aggregate_by_device(installs_df).select("store_key", "apps")
    ) as updates_df:
        with table.updating(
            filters.update_filters(table.covering(updates_df), updates_df),
            overwriting=version,
        ):
            pass


def write_suppression_lists(
    table: KeyedTable, app_ids: Sequence[str], output_folder: Folder
) -> DataFrame:
    """Write the devices whose filter matches each app, partitioned by app, and return the rows."""
    matches_df = encode_partition_values(
        filters.find_matching_keys(table.read(), app_ids), "app_id"
    )
    return decode_partition_values(
        output_folder.write(matches_df, ["app_id"]), "app_id"
    )
