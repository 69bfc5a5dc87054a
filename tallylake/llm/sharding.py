"""Sharding with fixed virtual slots, implemented with DataFrame functions only.

Each record hashes to one of thousands of fixed virtual slots, and a small slot map assigns each slot to a shard.
Rebalancing updates the map, so only records in reassigned slots need to be copied.
"""

import heapq
import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from tallylake.sources.journal import Journal

# Limits on the number of rows collected to the driver and broadcast, respectively.
MAX_SLOTS = 1 << 20
NUMBERING_CELLS = 1 << 14


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping. ``moved_bytes`` is the size of the slots reassigned since the last version.

    Records in the same group share a slot. Skewed slots that exceed the target shard size are listed in
    ``spread_slots``, and their records are rehashed by key across all slots.
    """

    version: int
    shards: int
    shard_of_slot: list[int]
    spread_slots: list[int]
    moved_bytes: int


def record_bytes(text: Column | str, overhead: int = 16) -> Column:
    """Return the UTF-8 byte length of the text (0 for null) plus a fixed per-record overhead."""
    return coalesce(octet_length(text), lit(0)).cast("long") + overhead


def rebalance(
    records: DataFrame,
    folder: str,
    shards: int,
    *,
    key: str,
    group: str,
    size: str,
    slots: int = 8192,
) -> SlotMap:
    """Measure the bytes per slot and write the next slot map version to ``folder``, creating the first if needed.

    Slots from overloaded or removed shards are reassigned, largest first, to the least loaded shard. Afterwards no
    shard exceeds the mean shard size by more than one slot. ``slots`` only applies to the first version. Null sizes
    count as 0, null keys and groups are hashed like any other value, and an empty table gives every shard an equal
    number of slots.
    """
    journal = Journal(records.sparkSession, folder)
    before = (
        SlotMap(**entry)
        if (entry := journal.latest())
        else SlotMap(0, 0, [-1] * slots, [], 0)
    )
    slots = len(before.shard_of_slot)
    if not 0 < shards <= slots <= MAX_SLOTS:
        raise ValueError(f"{shards} shards cannot be made of {slots} slots")

    spread_slots = before.spread_slots
    slot_bytes, multi_key_slots = _collect_slot_stats(
        records, _virtual_slot(key, group, slots, spread_slots), key, size, slots
    )
    target_bytes = sum(slot_bytes) / shards
    if skewed_slots := {
        slot for slot in multi_key_slots if slot_bytes[slot] > target_bytes
    } - set(spread_slots):
        spread_slots = sorted({*spread_slots, *skewed_slots})
        slot_bytes, _ = _collect_slot_stats(
            records, _virtual_slot(key, group, slots, spread_slots), key, size, slots
        )

    assignments = _rebalance_slots(before.shard_of_slot, slot_bytes, shards)
    moved_bytes = sum(
        n_bytes
        for n_bytes, old, new in zip(slot_bytes, before.shard_of_slot, assignments)
        if old not in (-1, new)
    )
    return SlotMap(
        **journal.append(
            **asdict(
                SlotMap(
                    before.version + 1, shards, assignments, spread_slots, moved_bytes
                )
            )
        )
    )


def load_slot_map(
    spark: SparkSession, folder: str, version: int | None = None
) -> SlotMap:
    """Load the given slot map version, defaulting to the latest."""
    journal = Journal(spark, folder)
    version = len(journal) if version is None else version
    if not 0 < version <= len(journal):
        raise LookupError(f"{folder} holds no version {version} of a slot map")
    return SlotMap(**journal.entries(skip=version - 1)[0])


def assign_shards(
    records: DataFrame, slot_map: SlotMap, *, key: str, group: str
) -> DataFrame:
    """Add or replace the ``virtual_slot`` and ``shard`` columns without a shuffle. Duplicate rows are preserved."""
    slot = _virtual_slot(key, group, len(slot_map.shard_of_slot), slot_map.spread_slots)
    shard_of_slot = from_json(lit(json.dumps(slot_map.shard_of_slot)), "array<int>")
    return records.withColumns(
        {"virtual_slot": slot, "shard": get(shard_of_slot, slot)}
    )


def find_records_to_move(
    sharded_df: DataFrame, before: SlotMap, after: SlotMap, *, key: str, group: str
) -> DataFrame:
    """Return the rows whose shard changes from ``before`` to ``after``, with ``from_shard`` and their new assignment.

    Source shards are derived from the two maps, which enables partition pruning on tables partitioned by shard.
    Duplicate rows and other columns are preserved. Identical maps return no rows.
    """
    slot_assignments = enumerate(
        zip(before.shard_of_slot, after.shard_of_slot, strict=True)
    )
    newly_spread = set(after.spread_slots) - set(before.spread_slots)
    source_shards = {
        old
        for slot, (old, new) in slot_assignments
        if old != new or slot in newly_spread
    }
    # Skip pruning when a rollback removes a spread slot, since its records can be in any shard.
    if set(before.spread_slots) <= set(after.spread_slots):
        sharded_df = sharded_df.filter(col("shard").isin(sorted(source_shards)))
    reassigned_df = assign_shards(
        sharded_df.withColumn("from_shard", col("shard")), after, key=key, group=group
    )
    return reassigned_df.filter(col("shard") != col("from_shard"))


def number_within_shards(
    sharded_df: DataFrame, shards: int, order_cols: list[str], output_col: str
) -> DataFrame:
    """Add or replace ``output_col`` with a contiguous, zero-based row number within each shard.

    To avoid processing a whole shard in one task, rows are bucketed by the hash of ``order_cols``. Each bucket is
    numbered independently and offset by the row count of the preceding buckets. Ties get consecutive numbers.
    """
    bucket = pmod(xxhash64(*order_cols), lit(max(NUMBERING_CELLS // shards, 1)))
    bucketed_df = sharded_df.select(
        "shard",
        bucket.alias("lane"),
        struct(*order_cols).alias("order"),
        struct("*").alias("row"),
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - col("count")
    offsets_df = (
        bucketed_df.groupBy("shard", "lane")
        .count()
        .select("shard", "lane", bucket_offset.alias("first"))
    )
    row_index = (
        col("first")
        + row_number().over(Window.partitionBy("shard", "lane").orderBy("order"))
        - 1
    )
    numbered_df = bucketed_df.join(broadcast(offsets_df), ["shard", "lane"]).select(
        "row", row_index.alias("place")
    )
    return numbered_df.select(
        col("row").withField(output_col, col("place")).alias("row")
    ).select("row.*")


def _virtual_slot(key: str, group: str, slots: int, spread_slots: list[int]) -> Column:
    group_slot, salted_slot = (
        pmod(xxhash64(*columns), lit(slots)).cast("int")
        for columns in ([group], [group, key])
    )
    return (
        when(group_slot.isin(spread_slots), salted_slot).otherwise(group_slot)
        if spread_slots
        else group_slot
    )


def _collect_slot_stats(
    records: DataFrame, slot: Column, key: str, size: str, slots: int
) -> tuple[list[int], list[int]]:
    """Return the bytes per slot and the slots with multiple distinct keys. Collects one row per slot to the driver."""
    key_hash = xxhash64(key)
    stats = (
        records.groupBy(slot)
        .agg(F.sum(size), F.min(key_hash) != F.max(key_hash))
        .collect()
    )
    slot_bytes = [0] * slots
    for slot_id, n_bytes, _ in stats:
        slot_bytes[slot_id] = n_bytes or 0
    return slot_bytes, [
        slot_id for slot_id, _, has_multiple_keys in stats if has_multiple_keys
    ]


def _rebalance_slots(
    shard_of_slot: list[int], slot_bytes: list[int], shards: int
) -> list[int]:
    target_bytes = sum(slot_bytes) / shards
    target_slots = len(slot_bytes) / shards
    shard_bytes = [0] * shards
    empty_slot_counts = [0] * shards
    unassigned_slots = []
    for slot in sorted(range(len(slot_bytes)), key=lambda slot: -slot_bytes[slot]):
        shard = shard_of_slot[slot]
        fits = 0 <= shard < shards and (
            shard_bytes[shard] == 0
            or shard_bytes[shard] + slot_bytes[slot] <= target_bytes
        )
        if fits and empty_slot_counts[shard] < target_slots:
            shard_bytes[shard] += slot_bytes[slot]
            empty_slot_counts[shard] += slot_bytes[slot] == 0
        else:
            unassigned_slots.append(slot)

    assignments = list(shard_of_slot)
    # Balance empty slots by count so that future records are also distributed evenly.
    for is_empty, loads in ((False, shard_bytes), (True, empty_slot_counts)):
        load_heap = sorted(zip(loads, range(shards)))
        for slot in (
            slot for slot in unassigned_slots if (slot_bytes[slot] == 0) == is_empty
        ):
            load, assignments[slot] = load_heap[0]
            heapq.heapreplace(
                load_heap, (load + (slot_bytes[slot] or 1), assignments[slot])
            )
    return assignments
