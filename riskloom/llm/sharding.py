"""Hash-based sharding over a fixed set of virtual slots.

Each record hashes permanently to one of several thousand slots. A small, persisted map assigns
slots to shards and is versioned on every change. Rebalancing updates that map, so only records in
reassigned slots change shard. Records are processed with built-in Spark functions only; the map is
computed from one aggregate row per slot. Positions are computed from keys and sizes, so full
records are shuffled only once.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.rows import KEY, row_key, join_full_rows
from riskloom.sources.folders import list_names, publish_text, read_text
from riskloom.sources.scratch import materialize

DEFAULT_SLOTS = 16_384
# Limits the size of the totals collected to the driver and of the map shipped with each task.
MAX_SLOTS = 1 << 20
_SLOTS_PER_CHUNK = 16


@dataclass(frozen=True)
class SlotMap:
    """Versioned slot-to-shard mapping, where ``0 <= shards[slot] < n_shards``."""

    version: int
    n_shards: int
    shards: list[int]


def read_slot_map(
    spark: SparkSession, folder: str, version: int | None = None
) -> SlotMap | None:
    """Read a slot map version (default: latest) from ``folder``; return None if there is no map."""
    names = list_names(spark, folder) if version is None else [_file_name(version)]
    return (
        SlotMap(**json.loads(read_text(spark, f"{folder}/{names[-1]}")))
        if names
        else None
    )


def _file_name(version: int) -> str:
    return f"slots-{version:08d}.json"


def balance_slots(
    slot_bytes: Sequence[int],
    n_shards: int,
    current: Sequence[int] = (),
    tolerance: float = 0.01,
) -> list[int]:
    """Assign slots to shards, balancing bytes with few changes to the ``current`` assignment.

    If any shard's relative deviation from the mean load exceeds ``tolerance``, shards above the
    mean release slots without dropping below it. Released and unassigned slots are then assigned
    greedily, largest first, to the least-loaded shard.
    """
    largest_first = sorted(range(len(slot_bytes)), key=lambda slot: -slot_bytes[slot])
    assignments = {
        slot: shard for slot, shard in enumerate(current) if shard < n_shards
    }
    loads = [0] * n_shards
    mean_load = sum(slot_bytes) / n_shards
    for slot, shard in assignments.items():
        loads[shard] += slot_bytes[slot]
    if max(abs(load - mean_load) for load in loads) > tolerance * mean_load:
        for slot in largest_first:
            if (
                slot in assignments
                and 0 < slot_bytes[slot] <= loads[assignments[slot]] - mean_load
            ):
                loads[assignments.pop(slot)] -= slot_bytes[slot]

    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in largest_first:
        if slot not in assignments and slot_bytes[slot]:
            load, assignments[slot] = load_heap[0]
            heapq.heapreplace(load_heap, (load + slot_bytes[slot], assignments[slot]))
    # Assign the remaining empty slots round-robin so future records are evenly distributed too.
    return [assignments.get(slot, slot % n_shards) for slot in range(len(slot_bytes))]


def _update_slot_map(
    spark: SparkSession, folder: str, slot_bytes: list[int], n_shards: int
) -> SlotMap:
    """Rebalance and return the slot map, persisting a new version only if it changed."""
    current = read_slot_map(spark, folder) or SlotMap(0, 0, [])
    if current.shards and len(current.shards) != len(slot_bytes):
        raise ValueError(
            f"the map in {folder} has {len(current.shards)} slots; that cannot change"
        )
    shards = balance_slots(slot_bytes, n_shards, current.shards)
    if (n_shards, shards) == (current.n_shards, current.shards):
        return current
    updated = SlotMap(current.version + 1, n_shards, shards)
    publish_text(
        spark, f"{folder}/{_file_name(updated.version)}", json.dumps(vars(updated))
    )
    return updated


def _lookup_by_slot(values: list[int]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<long>")[F.col("virtual_slot")]


def _assign_slots(records: DataFrame, n_slots: int) -> DataFrame:
    """Return each distinct row's key and size, with its count (``copies``) per ``virtual_slot``.

    To avoid skew, duplicates are distributed round-robin starting from the row's hash slot.
    """
    steps = F.explode(F.sequence(F.lit(0), F.least("copies", F.lit(n_slots)) - 1))
    base_slot = F.pmod("key_hash", F.lit(n_slots))
    return (
        records.select(*row_key(records), "size")
        .groupBy(*KEY, "size")
        .agg(F.count("*").alias("copies"))
        .withColumn("step", steps)
        .withColumn("virtual_slot", ((base_slot + F.col("step")) % n_slots).cast("int"))
        .withColumn("copies", F.ceil((F.col("copies") - F.col("step")) / n_slots))
    )


def assign_shards(
    records: DataFrame,
    size: Column,
    n_shards: int,
    map_folder: str,
    n_slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Assign ``records`` to shards balanced by total ``size``, using the map in ``map_folder``.

    The slot map is created if missing, and a new version is written if ``n_shards`` has changed or
    the shards have become unbalanced. Adds ``size``, ``virtual_slot``, ``shard``, ``position``
    (contiguous from 0 within each shard, in hash order) and ``map_version``, overwriting input
    columns with the same names.

    A record's slot is a hash of all its columns, which must include ``doc_id``. Nulls are hashed
    like any other value and a null size counts as 0. Duplicate rows are preserved and distributed
    across slots. Records are never split, so one that exceeds the target shard size occupies a
    shard almost exclusively. Equal-sized slots are assigned in index order. Empty input produces an
    empty result.
    """
    if not 1 <= n_shards <= n_slots <= MAX_SLOTS:
        raise ValueError(f"need 1 <= n_shards <= n_slots <= {MAX_SLOTS}")
    with_size = records.drop(
        "virtual_slot", "shard", "position", "map_version"
    ).withColumn("size", F.coalesce(size.cast("long"), F.lit(0)))
    key_slots = materialize(_assign_slots(with_size, n_slots))
    slot_counts = [0] * n_slots
    slot_bytes = [0] * n_slots
    agg_exprs = F.sum("copies"), F.sum(F.col("copies") * F.col("size"))
    for slot, n_rows, n_bytes in (
        key_slots.groupBy("virtual_slot").agg(*agg_exprs).collect()
    ):
        slot_counts[slot], slot_bytes[slot] = n_rows, n_bytes
    slot_map = _update_slot_map(records.sparkSession, map_folder, slot_bytes, n_shards)

    shard_counts, slot_offsets = [0] * n_shards, []
    for shard, n_rows in zip(slot_map.shards, slot_counts):
        slot_offsets.append(shard_counts[shard])
        shard_counts[shard] += n_rows
    slot_window = Window.partitionBy("virtual_slot").orderBy(*reversed(KEY))
    positions = key_slots.select(
        *KEY,
        F.floor(F.col("step") / _SLOTS_PER_CHUNK).alias("lot"),
        "virtual_slot",
        "copies",
        (_lookup_by_slot(slot_offsets) + F.sum("copies").over(slot_window)).alias(
            "end"
        ),
    )
    end = F.col("end")
    return join_full_rows(positions, with_size).select(
        "row.*",
        "virtual_slot",
        _lookup_by_slot(slot_map.shards).cast("int").alias("shard"),
        F.explode(F.sequence(end - F.col("copies"), end - 1)).alias("position"),
        F.lit(slot_map.version).alias("map_version"),
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``shard``, with a contiguous ``position`` range in each file."""
    sorted_df = df.repartitionByRange("shard", "position").sortWithinPartitions(
        "shard", "position"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
