"""Assign rows to shards using Maglev consistent hashing.

Each shard has its own permutation of the lookup table's slots, and shards claim their first free
slot in round-robin order. Slot counts therefore differ by at most one, and adding or removing a
shard moves few rows between the other shards. See Eisenbud et al., "Maglev: a fast and reliable
software network load balancer", 2016.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.errors import FeedError
from feedmill.frames import create_local_df
from feedmill.sources import storage
from feedmill.workspace import save_table

TABLE_SIZE = 65_537
# The table is broadcast, so its size is capped. 100 slots per shard keeps the skew within 1%.
MAX_TABLE_SIZE = 2_000_003


def make_shard_names(count: int) -> list[str]:
    return [f"shard-{shard_idx:05d}" for shard_idx in range(count)]


def build_lookup_table(
    shards: Iterable[str], table_size: int = TABLE_SIZE
) -> list[str]:
    """Return the shard that owns each slot. The result depends on shard names, not their order."""
    names = sorted(set(shards))
    if not 0 < len(names) <= table_size <= MAX_TABLE_SIZE:
        raise ValueError(f"expected 1 <= shards <= table_size <= {MAX_TABLE_SIZE}")
    if table_size < 2 or any(
        table_size % n == 0 for n in range(2, math.isqrt(table_size) + 1)
    ):
        raise ValueError(
            "table_size must be prime, so that every stride visits every slot"
        )

    owners: list[str | None] = [None] * table_size
    round_robin = cycle([(name, _slot_permutation(name, table_size)) for name in names])
    for name, preferences in islice(round_robin, table_size):
        owners[next(slot for slot in preferences if owners[slot] is None)] = name
    return owners


def _slot_permutation(name: str, table_size: int) -> Iterator[int]:
    offset = xxhash.xxh64_intdigest(name.encode(), seed=1) % table_size
    stride = xxhash.xxh64_intdigest(name.encode(), seed=2) % (table_size - 1) + 1
    return ((offset + i * stride) % table_size for i in range(table_size))


def assign_shards(
    df: DataFrame,
    shards: Iterable[str],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add or replace the ``slot`` and ``shard`` columns without a shuffle.

    The key is hashed as a string, so changing its integer type does not reassign rows. Equal keys,
    including nulls, share a shard. Use a high-cardinality key: a source name would cause skew.
    """
    owners = enumerate(build_lookup_table(shards, table_size))
    lookup_df = create_local_df(df.sparkSession, owners, "slot int, shard string")
    slot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(table_size)).cast("int")
    slotted_df = df.withColumn("slot", slot).drop("shard")
    return slotted_df.join(
        F.broadcast(lookup_df), slotted_df["slot"] == lookup_df["slot"]
    ).drop(lookup_df["slot"])


def write_shards(
    df: DataFrame,
    path: str,
    shards: Iterable[str],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Write one Parquet partition per non-empty shard to ``path`` and return the written data.

    ``path`` must be new or empty; existing data is never overwritten. A shard that is too large
    for one task is split across several.
    """
    if storage.list_names(df.sparkSession, path):
        raise FeedError(f"{path} is not empty, and shards need a folder of their own")
    sharded_df = assign_shards(df, shards, key, table_size)
    return save_table(
        sharded_df.hint("rebalance", "shard"), path, "shard", mode="append"
    )
