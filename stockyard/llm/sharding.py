"""Partition an ordered corpus into shards, minimizing the largest shard without splitting any group."""

from bisect import bisect_left, bisect_right, insort
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import ColumnOrName, to_column, nested_literal
from stockyard.llm.documents import (
    DOC_KEY,
    doc_rank,
    text_bytes,
    text_hash,
    join_decisions,
)
from stockyard.llm.ordering import with_running_totals
from stockyard.session import materialize

# Per-record overhead in bytes, in addition to the text.
RECORD_OVERHEAD = 8


class _GroupRange(NamedTuple):
    """The byte range of a group in the ordered corpus, and the position of its first row."""

    start: int
    end: int
    position: int


def assign_shards(
    docs: DataFrame, n_shards: int, group: ColumnOrName | None = None, nearby: int = 128
) -> DataFrame:
    """Return a shard manifest with `doc_id`, `text_hash`, `size`, `text_crc32`, `shard` and `slot`.

    Rows with the same `group` share a shard, and shards are contiguous ranges ordered by `group`, then by id. The
    default group is the text digest, which colocates duplicates and shuffles everything else. Nulls form a regular
    group. Slots are consecutive from 0 within each shard, and each duplicate row gets its own slot.

    The largest shard is minimal over all contiguous partitions. An oversized group gets its own shard, and the
    remaining shards stay balanced. Shards are empty only if there are fewer groups than shards. Each search
    iteration collects at most `nearby` groups per shard to the driver.
    """
    if n_shards < 1 or nearby < 2:
        raise ValueError(
            "Sharding needs at least one shard, and two nearby groups per shard"
        )
    records = docs.select(
        "doc_id",
        text_hash(),
        (F.octet_length(text_bytes()).cast("long") + RECORD_OVERHEAD).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        (
            F.unhex(F.sha2(text_bytes(), 256)) if group is None else to_column(group)
        ).alias("group"),
        doc_rank(),
    )
    ordered = with_running_totals(materialize(records), ["group", *DOC_KEY], "size")
    group_ranges = ordered.groupBy("group").agg(
        F.min("offset"), F.expr("max(offset + size)"), F.min("position")
    )
    start_groups = _find_shard_start_groups(
        materialize(group_ranges.drop("group").toDF(*_GroupRange._fields)),
        n_shards,
        nearby,
    )

    start_positions = [start_group.position for start_group in start_groups]
    assigned = ordered.withColumn(
        "shard", _bisect_right(start_positions, F.col("position")) - 1
    )
    slot = F.col("position") - F.get(
        nested_literal(start_positions, "array<bigint>"), "shard"
    )
    return assigned.select(
        "doc_id", "text_hash", "size", "text_crc32", "shard", slot.alias("slot")
    )


def write_shards(docs: DataFrame, manifest: DataFrame, path: str) -> None:
    """Write the documents to a new directory as Parquet, partitioned by `shard` and sorted by `slot`."""
    assignments = manifest.groupBy(doc_rank(), "text_hash").agg(
        F.collect_list(F.struct("shard", "slot")).alias("places")
    )
    assigned = (
        join_decisions(docs.drop("shard", "slot"), assignments)
        .dropDuplicates(DOC_KEY)
        .select("doc.*", F.inline("places"))
    )
    assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _find_shard_start_groups(
    groups: DataFrame, n_shards: int, nearby: int
) -> list[_GroupRange]:
    """Return the first group of each shard.

    Each iteration solves a relaxed problem that allows boundaries anywhere except inside the groups fetched so far,
    giving a lower bound on the shard capacity. It then fetches the groups around those boundaries and repeats. Once
    every boundary is the start of an actual group, the lower bound is feasible and therefore optimal.
    """
    n_groups, total_bytes = groups.agg(F.count("*"), F.max("end")).first()
    if not n_groups:
        return []
    groups_by_start: dict[int, _GroupRange] = {}
    while True:
        sorted_groups = sorted(groups_by_start.values())
        boundaries = _find_optimal_boundaries(sorted_groups, total_bytes, n_shards)
        if groups_by_start.keys() >= set(boundaries):
            break
        for group in _fetch_boundary_groups(
            groups,
            boundaries,
            radius=nearby * total_bytes // n_groups,
            at_most=nearby * n_shards,
        ):
            groups_by_start[group.start] = group
    if len(boundaries) < min(n_shards, n_groups):
        # Extra boundaries cannot enlarge a shard. Add each at the fetched group farthest from any existing boundary.
        groups_by_start |= {
            row.start: _GroupRange(*row)
            for row in groups.orderBy("start").take(n_shards)
        }
        while len(boundaries) < min(n_shards, n_groups):
            bounds = [*boundaries, total_bytes]
            insort(
                boundaries,
                max(
                    sorted(groups_by_start),
                    key=lambda start: _distance_to_nearest_boundary(bounds, start),
                ),
            )
    return [groups_by_start[boundary] for boundary in boundaries]


def _find_optimal_boundaries(
    sorted_groups: list[_GroupRange], total_bytes: int, n_shards: int
) -> list[int]:
    """Binary-search the minimum capacity at which greedy packing fits in `n_shards`, and return the start offsets."""

    def pack_greedily(capacity: int) -> list[int]:
        boundaries = [0]
        while boundaries[-1] < total_bytes and len(boundaries) <= n_shards:
            boundary = min(boundaries[-1] + capacity, total_bytes)
            index = bisect_right(sorted_groups, boundary, key=lambda group: group.start)
            if index and boundary < (split_group := sorted_groups[index - 1]).end:
                boundary = (
                    split_group.start
                    if split_group.start > boundaries[-1]
                    else split_group.end
                )
            boundaries.append(boundary)
        return boundaries

    min_capacity = bisect_left(
        range(total_bytes),
        True,
        lo=1,
        key=lambda capacity: pack_greedily(capacity)[-1] == total_bytes,
    )
    return pack_greedily(min_capacity)[:-1]


def _fetch_boundary_groups(
    groups: DataFrame, boundaries: list[int], radius: int, at_most: int
) -> list[_GroupRange]:
    """Collect the groups that contain a boundary, followed by the nearest groups within `radius` bytes."""
    offsets = nested_literal(boundaries, "array<bigint>")
    next_index = _bisect_right(boundaries, F.col("end") - 1)
    distance = F.least(
        F.col("start") - F.get(offsets, next_index - 1),
        F.get(offsets, next_index) - F.col("end") + 1,
    )
    nearest = (
        groups.withColumn("distance", distance)
        .filter(F.col("distance") <= radius)
        .orderBy("distance", "start")
    )
    return [
        _GroupRange(row.start, row.end, row.position) for row in nearest.take(at_most)
    ]


def _distance_to_nearest_boundary(boundaries: list[int], offset: int) -> int:
    next_index = bisect_right(boundaries, offset)
    return min(offset - boundaries[next_index - 1], boundaries[next_index] - offset)


def _bisect_right(sorted_values: list[int], value: Column) -> Column:
    """Count the elements of `sorted_values` that are at most `value`, using binary search."""
    values_array = nested_literal(sorted_values, "array<bigint>")
    steps = nested_literal(
        [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))],
        "array<int>",
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(values_array, acc + step - 1) <= value, acc + step
        ).otherwise(acc),
    )
