"""Cuckoo filters (Fan et al., 2014), with a sharded variant for 128-bit keys.

A cuckoo filter tests approximate membership with no false negatives, using about two bytes per key.
Unlike a Bloom filter it supports deletion, but only keys that it contains may be deleted.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, length, lit, pmod

from fundsift.llm.arrays import mix_hashes
from fundsift.operators.skew import SALT_COLUMN, HotKeys
from fundsift.sources.scratch import materialize

FILTER_SCHEMA = "shard int, slots binary"
MAX_BROADCAST_BYTES = 64 << 20

KeyedRows = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_BUCKET_SLOTS = 4
_MAX_KICKS = 500
_INITIAL_LOAD_FACTOR = 0.7


class CuckooFilter:
    """Cuckoo filter with four 16-bit tags per bucket (0 if empty) and two buckets per key."""

    def __init__(self, slots: bytes | bytearray) -> None:
        self.buckets = np.frombuffer(slots, "<u2").reshape(-1, _BUCKET_SLOTS)

    @classmethod
    def holding(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build a filter from distinct 64-bit keys, leaving spare capacity."""
        num_buckets = (
            1 << int(len(keys) / (_BUCKET_SLOTS * _INITIAL_LOAD_FACTOR)).bit_length()
        )
        while not (
            cuckoo_filter := cls(bytearray(2 * _BUCKET_SLOTS * num_buckets))
        ).add(keys):
            num_buckets *= 2
        return cuckoo_filter

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64(len(self.buckets) - 1)).astype(np.int64)

    def _other_bucket(self, buckets: np.ndarray, tags: np.ndarray) -> np.ndarray:
        return buckets ^ self._bucket(mix_hashes(tags.astype(np.uint64)))

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix_hashes(keys.view(np.uint64))
        return self._bucket(hashes), np.maximum(hashes >> np.uint64(48), 1).astype(
            np.uint16
        )

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test keys for membership, with no false negatives and about 0.01% false positives."""
        buckets, tags = self._locate(keys)
        candidates = np.hstack(
            [self.buckets[buckets], self.buckets[self._other_bucket(buckets, tags)]]
        )
        return (candidates == tags[:, None]).any(axis=1)

    def add(self, keys: np.ndarray) -> bool:
        """Insert new keys. Return False if the filter overflowed and must be rebuilt."""
        buckets, tags = self._locate(np.sort(keys))
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            if not len(tags):
                break
            targets, tag_idx = np.unique(buckets, return_index=True)
            is_free = self.buckets[targets] == 0
            eviction_slots = rng.integers(_BUCKET_SLOTS, size=len(targets))
            slots = np.where(
                is_free.any(axis=1), is_free.argmax(axis=1), eviction_slots
            )
            self.buckets[targets, slots], tags[tag_idx] = (
                tags[tag_idx],
                self.buckets[targets, slots],
            )
            buckets[tag_idx] = self._other_bucket(targets, tags[tag_idx])
            buckets = buckets[tags != 0]
            tags = tags[tags != 0]
        return not len(tags)

    def remove(self, keys: np.ndarray) -> None:
        """Delete existing keys. Keys that share a tag and buckets each remove one copy of it."""
        buckets, tags = self._locate(keys)
        for primary, alternate, tag in zip(
            buckets, self._other_bucket(buckets, tags), tags
        ):
            bucket = self.buckets[
                primary if tag in self.buckets[primary] else alternate
            ]
            bucket[bucket.tolist().index(tag)] = 0


def _serialize_shard(shard: pa.Scalar, cuckoo_filter: CuckooFilter | None) -> pa.Table:
    slots = pa.array([cuckoo_filter and cuckoo_filter.buckets.tobytes()], pa.binary())
    return pa.table({"shard": pa.array([shard]), "slots": slots})


def _update_shard(key: tuple, changes: pa.Table, stored: pa.Table) -> pa.Table:
    """Apply inserts and deletes to a shard. Return null ``slots`` if it is new or overflows."""
    if not len(stored):
        return _serialize_shard(key[0], None)
    cuckoo_filter = CuckooFilter(bytearray(stored["slots"][0].as_py()))
    keys = changes["low"].to_numpy()
    is_insert = changes["joins"].to_numpy()
    cuckoo_filter.remove(np.sort(keys[~is_insert]))
    return _serialize_shard(
        key[0], cuckoo_filter if cuckoo_filter.add(keys[is_insert]) else None
    )


def _build_shard(key: tuple, members: pa.Table) -> pa.Table:
    return _serialize_shard(key[0], CuckooFilter.holding(members["low"].to_numpy()))


def _probe_shard(rows: pa.Table, stored: pa.Table) -> pa.Table:
    if not len(stored):
        return rows[:0]
    return rows.filter(
        CuckooFilter(stored["slots"][0].as_py()).may_hold(rows["low"].to_numpy())
    )


@dataclass(frozen=True)
class ShardedFilter:
    """One filter per row of ``filters``. Keys are sharded by ``high`` and stored by ``low``."""

    filters: DataFrame
    shards: int
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES

    def _sharded(self, keys: DataFrame) -> DataFrame:
        return keys.withColumn("shard", pmod("high", lit(self.shards)).cast("int"))

    def updated(self, changes: DataFrame, members: DataFrame) -> "ShardedFilter":
        """Return a new filter with ``changes`` applied: insert if ``joins`` is true, else delete.

        ``members`` is the exact key set after the update. It is only read to build new shards and
        rebuild those that overflow.
        """
        by_shard = (
            self._sharded(changes)
            .groupBy("shard")
            .cogroup(self.filters.groupBy("shard"))
        )
        updated_shards = materialize(
            by_shard.applyInArrow(_update_shard, FILTER_SCHEMA)
        )
        shards_to_rebuild = broadcast(
            updated_shards.filter("slots IS NULL").select("shard")
        )
        shard_members = (
            self._sharded(members).join(shards_to_rebuild, "shard").groupBy("shard")
        )
        filters = updated_shards.dropna().union(
            shard_members.applyInArrow(_build_shard, FILTER_SCHEMA)
        )
        return ShardedFilter(
            materialize(filters), self.shards, self.max_broadcast_bytes
        )

    def likely_members(
        self, source: DataFrame, key_fn: KeyedRows, schema: str
    ) -> DataFrame:
        """Apply ``key_fn`` to ``source`` and keep rows with member keys, plus rare false positives.

        Broadcast the filters if their total size allows it. Otherwise shuffle the rows by shard.
        """
        (total_bytes,) = self.filters.agg(F.sum(length("slots"))).first()
        if (total_bytes or 0) <= self.max_broadcast_bytes:
            return source.mapInArrow(self._probing(key_fn), schema)
        sharded = materialize(self._sharded(source.mapInArrow(key_fn, schema)))
        hot_keys = HotKeys.find(sharded, ["shard"])
        probes = hot_keys.scatter(sharded, sharded.columns)
        filters = hot_keys.replicate(self.filters).groupBy(*hot_keys.join_keys)
        cogrouped = probes.groupBy(*hot_keys.join_keys).cogroup(filters)
        return cogrouped.applyInArrow(_probe_shard, probes.schema).drop(
            "shard", SALT_COLUMN
        )

    def _probing(self, key_fn: KeyedRows) -> KeyedRows:
        """Fuse keying and probing, since each Python step of a task needs its own process."""
        filters_bc = self.filters.sparkSession.sparkContext.broadcast(
            dict(self.filters.collect())
        )
        shard_count = self.shards

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in key_fn(batches):
                shards = batch["high"].to_numpy() % shard_count
                keys = batch["low"].to_numpy()
                order = np.argsort(shards)
                unique_shards, starts = np.unique(shards[order], return_index=True)
                mask = np.zeros(len(batch), bool)
                for shard, indices in zip(unique_shards, np.split(order, starts[1:])):
                    if shard in filters_bc.value:
                        mask[indices] = CuckooFilter(filters_bc.value[shard]).may_hold(
                            keys[indices]
                        )
                yield batch.filter(mask)

        return probe
