"""Balance shards by byte size with Karmarkar-Karp differencing, co-locating identical texts.

Each group of identical texts starts as a partial partition with all its bytes in one shard. The two
partial partitions with the largest spread are merged, pairing the fullest shard of one with the
emptiest of the other, until only one remains.

To parallelize this, groups are processed in a few waves from largest to smallest. Each wave is
hashed into blocks of bounded size, and each block is differenced together with its share of the
shard loads from earlier waves. Smaller groups thus correct the imbalance left by larger ones.
"""

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    xxhash64,
)

from forecourt.llm.corpus import stored, text_digest, text_or_empty
from forecourt.operators.ranking import add_row_numbers

NUM_SHARDS = 24

# Per-document overhead on top of the text: the size of its id.
ROW_BYTES = 8

# Approximate size (groups times shards) of the differencing matrix in each task.
BLOCK_CELLS = 1 << 20


def assign_shards(
    docs: DataFrame, shards: int = NUM_SHARDS, block_cells: int = BLOCK_CELLS
) -> DataFrame:
    """Assign each row a ``shard`` and a zero-based ``slot`` within it, ordered by ``doc_id``.

    Returns doc_id, ``size`` in bytes, ``text_crc32``, shard and slot. Identical texts share a shard
    regardless of their count or length; null and empty texts are treated as identical. Duplicate
    rows and rows with a null id each get a slot. The result does not depend on input row order.
    """
    if shards < 1:
        raise ValueError(f"there must be at least one shard, not {shards}")
    doc_stats = stored(
        docs.select(
            "doc_id",
            (octet_length(text_or_empty()).cast("long") + ROW_BYTES).alias("size"),
            crc32(text_or_empty().cast("binary")).alias("text_crc32"),
            text_digest().alias("digest"),
        )
    )
    groups = doc_stats.groupBy("digest").agg(F.sum("size").alias("bytes"))
    assigned = doc_stats.join(
        _place(groups, shards, max(block_cells // shards, 2)), "digest"
    )
    order_by = [col("doc_id").asc_nulls_last(), "digest"]
    return add_row_numbers(assigned, ["shard"], order_by, "place").select(
        "doc_id", "size", "text_crc32", "shard", (col("place") - 1).alias("slot")
    )


def assign_by_differencing(sizes: np.ndarray, loads: np.ndarray) -> np.ndarray:
    """Assign each of ``sizes`` to a shard by differencing, on top of the existing ``loads``."""
    num_groups, shards = len(sizes), len(loads)
    sums = np.zeros((num_groups + 1, shards), np.int64)
    sums[:num_groups, 0], sums[num_groups] = sizes, loads
    spread_heap = list(zip((-np.ptp(sums, axis=1)).tolist(), range(num_groups + 1)))
    heapq.heapify(spread_heap)

    shard_map = np.tile(np.arange(shards), (num_groups + 1, 1))
    merges = []
    while len(spread_heap) > 1:
        (_, parent), (_, child) = heapq.heappop(spread_heap), heapq.heappop(spread_heap)
        fullest_first = (-sums[child]).argsort(kind="stable")
        shard_map[child, fullest_first] = sums[parent].argsort(kind="stable")
        sums[parent, shard_map[child]] += sums[child]
        merged_loads = sums[parent].tolist()
        heapq.heappush(spread_heap, (min(merged_loads) - max(merged_loads), parent))
        merges.append((child, parent))
    for child, parent in reversed(merges):
        shard_map[child] = shard_map[parent, shard_map[child]]
    return shard_map[num_groups].argsort()[shard_map[:num_groups, 0]]


def _place(groups: DataFrame, shards: int, block_size: int) -> DataFrame:
    """Assign each digest a shard. Only a size histogram and shard loads reach the driver."""
    groups = stored(groups.withColumn("grade", floor(8 * log2("bytes"))))
    histogram = sorted(groups.groupBy("grade").count().collect(), reverse=True)
    loads = np.zeros(shards, np.int64)
    assignments = [groups.limit(0).select("digest", "bytes", lit(0).alias("shard"))]
    for min_bin, max_bin, count in _plan_waves(
        histogram, block_size, max(block_size // shards, 4)
    ):
        for shard, load in assignments[-1].groupBy("shard").sum("bytes").collect():
            loads[shard] += load
        wave = groups.filter(col("grade").between(min_bin, max_bin))
        assignments.append(
            stored(_assign_wave(wave, math.ceil(count / block_size), loads))
        )
    return reduce(DataFrame.union, assignments).drop("bytes")


def _plan_waves(
    histogram: list[tuple[int, int]], capacity: int, growth_factor: int
) -> Iterator[tuple[int, ...]]:
    """Yield (min size bin, max size bin, group count) for each wave, largest sizes first.

    The capacity is multiplied by ``growth_factor`` after each wave.
    """
    bins, total = [], 0
    for size_bin, count in histogram:
        if bins and total + count > capacity:
            yield bins[-1], bins[0], total
            bins = []
            total = 0
            capacity = capacity * growth_factor
        bins.append(size_bin)
        total += count
    if bins:
        yield bins[-1], bins[0], total


def _assign_wave(groups: DataFrame, num_blocks: int, loads: np.ndarray) -> DataFrame:
    """Assign shards per block, rotating the shard order so ties don't favor the same shards."""
    block_loads = loads // num_blocks

    def assign_block(block: pa.Table) -> pa.Table:
        rotation = block["block"][0].as_py()
        block = block.select(["digest", "bytes"]).sort_by("digest")
        shard = (
            assign_by_differencing(
                block["bytes"].to_numpy(), np.roll(block_loads, -rotation)
            )
            + rotation
        ) % len(block_loads)
        return block.append_column("shard", pa.array(shard, pa.int32()))

    bucketed = groups.withColumn("block", pmod(xxhash64("digest"), lit(num_blocks)))
    return bucketed.groupBy("block").applyInArrow(
        assign_block, "digest binary, bytes long, shard int"
    )
