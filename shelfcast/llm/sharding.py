"""Hash sharding with a fixed number of virtual slots.

Each record id always hashes to the same one of thousands of slots. A small, versioned map assigns slots to shards.
Rebalancing updates that map, so only records in reassigned slots change shards. Records are processed entirely with
Spark SQL functions.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.arrays import int_array
from shelfcast.functions.names import alias_expressions
from shelfcast.llm.frames import (
    select_with_passthrough,
    extend,
    restore_passthrough_columns,
)
from shelfcast.sources import files

DEFAULT_SLOTS = 8192
RECORD_OVERHEAD = 16
RECORD_SIZE = f"coalesce(octet_length(text), 0) + {RECORD_OVERHEAD}L"


@dataclass(frozen=True)
class SlotMap:
    """A versioned assignment of slots to shards."""

    version: int
    n_shards: int
    shards: list[int]

    def rebalanced(
        self, slot_bytes: Sequence[int], n_shards: int, tolerance: float = 0.005
    ) -> SlotMap:
        """Return the next version of the map after rebalancing, or this one if nothing changes.

        Slots from removed shards are reassigned to the least loaded shards. Slots then move one at a time from
        overloaded shards to the least loaded one, until loads differ by at most ``tolerance`` times the mean shard
        size or no move reduces the skew.
        """
        if not 1 <= n_shards <= len(self.shards):
            raise ValueError(
                f"the number of shards must be from 1 to that of the slots, {len(self.shards)}"
            )
        shards, loads = list(self.shards), [0] * n_shards
        shard_slots: list[set[int]] = [set() for _ in range(n_shards)]

        def assign_slot(slot: int, shard: int) -> None:
            shards[slot] = shard
            shard_slots[shard].add(slot)
            loads[shard] += slot_bytes[slot]

        for slot in sorted(
            range(len(shards)),
            key=lambda slot: (shards[slot] >= n_shards, -slot_bytes[slot]),
        ):
            fallback_shard = (
                loads.index(min(loads)) if slot_bytes[slot] else slot % n_shards
            )
            assign_slot(
                slot, shards[slot] if shards[slot] < n_shards else fallback_shard
            )
        while (
            slot := _find_slot_to_move(
                shard_slots, loads, slot_bytes, tolerance * sum(loads) / n_shards
            )
        ) is not None:
            target_shard = loads.index(min(loads))
            shard_slots[shards[slot]].remove(slot)
            loads[shards[slot]] -= slot_bytes[slot]
            assign_slot(slot, target_shard)
        unchanged = self.version > 0 and (n_shards, shards) == (
            self.n_shards,
            self.shards,
        )
        return self if unchanged else SlotMap(self.version + 1, n_shards, shards)


def _find_slot_to_move(
    shard_slots: Sequence[set[int]],
    loads: Sequence[int],
    slot_bytes: Sequence[int],
    max_gap: float,
) -> int | None:
    """Return the next slot to move to the least loaded shard, or None if there is none.

    From the most loaded shard with a movable slot, pick the slot whose size is closest to half the load gap.
    """
    min_load = min(loads)
    for shard in sorted(range(len(loads)), key=lambda shard: -loads[shard]):
        gap = loads[shard] - min_load
        if gap > max_gap and (
            candidates := [
                slot for slot in shard_slots[shard] if 0 < slot_bytes[slot] < gap
            ]
        ):
            return min(
                candidates, key=lambda slot: (abs(2 * slot_bytes[slot] - gap), slot)
            )
    return None


class SlotMapStore:
    """A directory of slot map versions, each stored as a small, immutable JSON file."""

    def __init__(self, spark: SparkSession, directory: str):
        self.spark, self.folder = spark, directory

    def versions(self) -> list[int]:
        """List the saved versions, oldest first."""
        matches = (
            re.fullmatch(r"map-(\d+)\.json", name)
            for name in files.list_names(self.spark, self.folder)
        )
        return sorted(int(match[1]) for match in matches if match)

    def load(self, version: int) -> SlotMap:
        """Load the given version of the slot map."""
        return SlotMap(
            **json.loads(
                files.read_bytes(self.spark, f"{self.folder}/map-{version}.json")
            )
        )

    def save(self, slot_map: SlotMap) -> None:
        """Save a new version. Fails if another writer has already committed that version."""
        content = json.dumps(asdict(slot_map)).encode()
        files.publish_bytes(
            self.spark, f"{self.folder}/map-{slot_map.version}.json", content
        )


def shard_documents(
    docs: DataFrame, n_shards: int, map_dir: str, n_slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Assign rows to shards of similar byte size, rebalancing the latest map in ``map_dir`` or creating one.

    Adds ``size``, ``virtual_slot``, ``shard``, ``position`` (contiguous from 0 within a shard) and ``map_version``. An
    existing map keeps its slot count. Rows with null text have size ``RECORD_OVERHEAD``, and rows with a null id are
    hashed by text. Duplicate texts and large sources are distributed like any other rows. Duplicate rows are preserved
    at adjacent positions. A document larger than the target shard size gets its own shard. Empty input produces empty
    output but still gets a slot map.
    """
    store = SlotMapStore(docs.sparkSession, map_dir)
    versions = store.versions()
    old_map = (
        store.load(versions[-1])
        if versions
        else SlotMap(0, n_slots, list(range(n_slots)))
    )
    n_slots = len(old_map.shards)
    df = select_with_passthrough(
        docs,
        id="doc_id",
        text_hash="xxhash64(text)",
        size=RECORD_SIZE,
        virtual_slot=virtual_slot_sql(n_slots),
    )

    slot_row_counts = [0] * n_slots
    slot_bytes = [0] * n_slots
    for slot, n_rows, n_bytes in (
        df.groupBy("virtual_slot")
        .agg(*alias_expressions(n="count(*)", size="sum(size)"))
        .collect()
    ):
        slot_row_counts[slot], slot_bytes[slot] = n_rows, n_bytes
    new_map = old_map.rebalanced(slot_bytes, n_shards)
    if new_map is not old_map:
        store.save(new_map)

    slot_offsets = []
    shard_row_counts = [0] * n_shards
    for shard, n_rows in zip(new_map.shards, slot_row_counts, strict=True):
        slot_offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += n_rows
    position_in_slot = (
        "row_number() OVER (PARTITION BY virtual_slot ORDER BY id, text_hash) - 1"
    )
    sharded_df = extend(
        df,
        shard=f"{int_array(new_map.shards)}[virtual_slot]",
        position=f"from_json('{json.dumps(slot_offsets)}', 'array<bigint>')[virtual_slot] + {position_in_slot}",
        map_version=str(new_map.version),
    )
    return restore_passthrough_columns(
        sharded_df, docs, "size", "virtual_slot", "shard", "position", "map_version"
    )


def find_moved_documents(
    docs: DataFrame, old_map: SlotMap, new_map: SlotMap
) -> DataFrame:
    """Return rows that change shards between two map versions, with ``old_shard`` and ``shard``. Does not shuffle."""
    slot = virtual_slot_sql(len(old_map.shards))
    df = select_with_passthrough(
        docs,
        old_shard=f"{int_array(old_map.shards)}[{slot}]",
        shard=f"{int_array(new_map.shards)}[{slot}]",
    )
    return restore_passthrough_columns(
        df.filter("old_shard != shard"), docs, "old_shard", "shard"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``shard_documents`` as Parquet, partitioned by shard and sorted by position."""
    sort_cols = ("shard", "position")
    sharded_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    ).write.partitionBy("shard").parquet(path)


def virtual_slot_sql(n_slots: int) -> str:
    """Return SQL for a document's virtual slot."""
    return f"cast(pmod(if(doc_id IS NULL, xxhash64(text), xxhash64(cast(doc_id AS bigint))), {n_slots}) AS int)"
