"""A simulated key-value store for dry runs of delivery and retries without a server."""

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelstream.operators.replies import KEY_CREATED, KEY_EXISTED
from keelstream.operators.skew import compute_max_salt, get_shuffle_partitions
from keelstream.sinks.delivery import Call, Client, Reply
from keelstream.sinks.key_value import MAX_ATTEMPTS

# Attempt n of a call is dropped if its postback id is divisible by LOSS_BASE ** n.
LOSS_BASE = 10

_SHARD_KEY = ["store_key", "shard"]


class SimulatedStore:
    """An exact-membership store that runs inside the sending tasks and drops some attempts.

    Its initial state is ``devices_df`` (store_key, apps, ttl_seconds), and each task holds only a
    few keys in memory at a time. A hot key is salted across several shards that behave as if they
    ran sequentially: each shard's initial state includes the writes of the preceding shards.
    """

    def __init__(self, devices_df: DataFrame, max_attempts: int = MAX_ATTEMPTS):
        self.connections = get_shuffle_partitions(devices_df)
        self._devices = devices_df
        self._max_attempts = max_attempts

    def route(self, calls_df: DataFrame) -> DataFrame:
        """Partition the calls by shard and attach the shard's initial state to each call."""
        max_shard = compute_max_salt(calls_df, ["store_key"])
        max_shard = F.lit(0) if max_shard is None else max_shard
        sharded_df = calls_df.withColumn(
            "shard", F.pmod(F.hash("postback_id"), max_shard + 1)
        )
        is_delivered = F.col("postback_id") % LOSS_BASE**self._max_attempts != 0
        prior_writes_df = (
            sharded_df.filter((max_shard > 0) & is_delivered)
            .groupBy("store_key", "app_id")
            .agg(
                (F.min("shard") + 1).alias("shard"),
                F.min("ttl_seconds").alias("held_ttl"),
            )
        )
        initial_state_df = self._devices.select(
            "store_key",
            F.explode_outer("apps").alias("app_id"),
            F.lit(0).alias("shard"),
            F.coalesce("ttl_seconds", F.lit(-1)).alias("held_ttl"),
        )
        shard_state_df = (
            initial_state_df.unionByName(prior_writes_df)
            .filter(F.col("shard") <= max_shard)
            .withColumn("shard", F.explode(F.sequence("shard", max_shard)))
        )
        return (
            sharded_df.unionByName(shard_state_df, allowMissingColumns=True)
            .repartition(self.connections, *_SHARD_KEY)
            .withColumn(
                "held_app",
                F.count("held_ttl").over(Window.partitionBy(*_SHARD_KEY, "app_id")),
            )
            .withColumn(
                "held_ttl", F.max("held_ttl").over(Window.partitionBy(*_SHARD_KEY))
            )
            .filter(F.col("postback_id").isNotNull())
            .sortWithinPartitions(*_SHARD_KEY, "app_id")
        )

    @staticmethod
    def connect() -> AbstractContextManager[Client]:
        """Return a client for one task. It expects calls in the order produced by :meth:`route`."""
        return nullcontext(_ShardCache())


class _ShardCache:
    """Holds the state of the shards currently receiving calls. Earlier shards are evicted."""

    def __init__(self) -> None:
        self._ttls: dict[tuple, int] = {}
        self._apps: set[tuple] = set()

    def __call__(self, calls: list[Call]) -> list[Reply]:
        first_call = calls[0]
        if first_call["attempt"] == 1:
            shard_key = (first_call["store_key"], first_call["shard"])
            self._ttls = {
                key: ttl for key, ttl in self._ttls.items() if key == shard_key
            }
            self._apps &= {(*shard_key, first_call["app_id"])}
        return [self._reply(call) for call in calls]

    def _reply(self, call: Call) -> Reply:
        if call["postback_id"] % LOSS_BASE ** call["attempt"] == 0:
            return None
        shard_key = (call["store_key"], call["shard"])
        ttl = self._ttls.get(shard_key, call["held_ttl"])
        reserve_reply, ttl = (KEY_CREATED, -1) if ttl is None else (KEY_EXISTED, ttl)
        is_new = not call["held_app"] and (*shard_key, call["app_id"]) not in self._apps
        self._apps.add((*shard_key, call["app_id"]))
        self._ttls[shard_key] = max(ttl, call["ttl_seconds"])
        return [reserve_reply, str(int(is_new)), str(int(call["ttl_seconds"] > ttl))]
