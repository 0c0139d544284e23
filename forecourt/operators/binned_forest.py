"""A histogram-based random forest regressor for tables with millions of rows.

MLlib stores a bootstrap count and a node ID per row and tree, which quickly exhausts executor
memory. Here each row stores only its label and the bin index of each feature. Trees are grown level
by level, with one Spark job over all rows per level:

1. Each task processes one slice of the rows. For each tree, it regenerates the bootstrap counts
   from the seed and builds histograms (count and label sum per feature and bin) for the smaller
   node of each sibling pair.
2. The histograms are grouped by tree and merged. The larger sibling's histogram is derived by
   subtracting the smaller one from the parent's, and the best split is chosen for each node.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from forecourt.sources.scratch import checkpoint_dataframe

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Blocks are sized for the CPU cache; the number of blocks per slice bounds task memory.
BLOCK_ROWS = 1 << 15
SLICE_BLOCKS = 64

# Levels traversed using bitsets. The cost doubles with each level, and a path must fit in one byte.
BITWISE_LEVELS = 8

# Lookup table from 16 random bits to a row's bootstrap count, distributed as Poisson(1).
_TIMES_DRAWN = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(k) for k in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)

_NO_CUT = np.iinfo(np.int32).max
_SPLIT = (
    "tree long, node long, input long, cut int, below double, above double, smaller_child long,"
    " totals binary"
)


@dataclass(frozen=True)
class ForestParams:
    """Random forest hyperparameters. Each feature is discretized into at most ``bins`` bins."""

    trees: int = 100
    depth: int = 10
    bins: int = 100
    min_rows_per_leaf: int = 5


class _Tree(NamedTuple):
    """A regression tree stored as parallel arrays indexed by node.

    A row goes to node ``left``, or to ``left + 1`` if its bin for feature ``input`` exceeds ``cut``.
    A leaf points to itself. Nodes from index ``first_open`` onward can still be split.
    """

    input: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    mean: np.ndarray
    depth: int = 0
    first_open: int = 0

    def top_levels(self) -> list[np.ndarray]:
        """Return a path-to-node lookup per top level. Path bit n is the branch taken at level n."""
        levels = [np.zeros(1, np.intp)]
        for _ in range(min(self.depth, BITWISE_LEVELS)):
            left = self.left[levels[-1]]
            is_split = self.cut[levels[-1]] != _NO_CUT
            levels.append(np.append(left, left + is_split))
        return levels

    def leaves(
        self,
        bins: np.ndarray,
        paths: np.ndarray,
        path_nodes: np.ndarray,
        row_indices: np.ndarray,
    ) -> np.ndarray:
        """Return each row's leaf, resuming from the node that its top-level path reaches."""
        feature_offsets = self.input * bins.shape[1]
        node = _fast_take(path_nodes, _fast_take(paths, row_indices))
        for _ in range(self.depth - BITWISE_LEVELS):
            flat_indices = _fast_take(feature_offsets, node)
            flat_indices += row_indices
            is_above = _fast_take(bins, flat_indices) > _fast_take(self.cut, node)
            node = _fast_take(self.left, node)
            node += is_above
        return node

    def grown(self, splits: pa.Table) -> "_Tree":
        """Return a copy of the tree with two new leaves for each of the ``splits``."""
        num_nodes = len(self.left)
        nodes = splits["node"].to_numpy()
        children = num_nodes + np.arange(2 * len(splits))
        tree = _Tree(
            np.append(self.input, np.zeros_like(children)),
            np.append(self.cut, np.full(len(children), _NO_CUT, np.int32)),
            np.append(self.left, children),
            np.append(self.mean, np.column_stack([splits["below"], splits["above"]])),
            self.depth + bool(len(splits)),
            num_nodes,
        )
        tree.input[nodes], tree.cut[nodes] = splits["input"], splits["cut"]
        tree.left[nodes] = children[::2]
        return tree


class _TreeTraversal:
    """Routes blocks of rows through multiple trees.

    Each distinct (feature, threshold) condition is evaluated once for all trees and stored as one
    bit per row. In the top levels, node membership is also a bitset, so a single operation splits
    64 rows.
    """

    def __init__(self, trees: Sequence[_Tree]) -> None:
        conditions = [tree.input << 32 | tree.cut for tree in trees]
        unique_conditions = np.unique(np.concatenate(conditions))
        self.tests = [
            divmod(condition, 1 << 32) for condition in unique_conditions.tolist()
        ]
        self.tops = []
        for tree, tree_conditions in zip(trees, conditions):
            *levels, path_nodes = tree.top_levels()
            self.tops.append(
                (
                    tree,
                    [
                        unique_conditions.searchsorted(tree_conditions[nodes])
                        for nodes in levels
                    ],
                    path_nodes,
                )
            )

    def through(self, bins: np.ndarray) -> Iterator[Callable[[np.ndarray], np.ndarray]]:
        """Yield a function per tree that maps row indices to leaves, given ``bins[feature, row]``."""
        padded = np.pad(bins, [(0, 0), (0, -bins.shape[1] % 64)])
        is_above = np.array(
            [np.packbits(padded[feature_idx] > cut) for feature_idx, cut in self.tests]
        )
        is_above = is_above.view(np.uint64)
        node_masks = np.empty((1 << BITWISE_LEVELS, is_above.shape[1]), np.uint64)
        for tree, levels, path_nodes in self.tops:
            node_masks[0], paths = ~np.uint64(0), np.zeros(padded.shape[1], np.uint8)
            for condition_ids in levels:
                left_masks = node_masks[: len(condition_ids)]
                right_masks = node_masks[len(condition_ids) : 2 * len(condition_ids)]
                is_above.take(condition_ids, 0, right_masks, "wrap")
                right_masks &= left_masks
                left_masks ^= right_masks
                paths += np.unpackbits(
                    np.bitwise_or.reduce(right_masks).view(np.uint8)
                ) * len(condition_ids)
            yield partial(tree.leaves, bins, paths, path_nodes)


@dataclass(frozen=True)
class BinnedForest:
    """A fitted random forest: its trees and the bin ``edges`` of each feature column."""

    edges: dict[str, list[float]]
    trees: list[_Tree]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str],
        label: str,
        shape: ForestParams,
        seed: int,
    ) -> "BinnedForest":
        """Fit a forest on all rows of ``df``. Features and label must be finite doubles.

        The remaining columns should uniquely identify each row. The result depends only on the row
        values and the seed, not on row order or cluster configuration.
        """
        if (
            min(shape.trees, shape.depth + 1, shape.bins - 1, shape.min_rows_per_leaf)
            < 1
        ):
            raise ValueError(f"no forest can have the shape {shape}")
        row_count = df.count()
        df = df.select(
            xxhash64(*df.columns, lit(seed)).alias("draw"), *feature_cols, label
        )
        edges = _compute_bin_edges(df, feature_cols, row_count, shape.bins)
        slices = _partition_into_slices(df, edges, label, row_count, shape.trees)
        mean = df.select(avg(label)).first()[0]
        root = _Tree(np.intp([0]), np.int32([_NO_CUT]), np.intp([0]), np.array([mean]))
        trees, smaller_nodes = [root] * shape.trees, [np.intp([0])] * shape.trees
        splits_df = df.sparkSession.createDataFrame([], _SPLIT).limit(0)
        for depth in range(1, shape.depth + 1):
            splits_df = _next_splits(
                slices, splits_df, trees, smaller_nodes, edges, shape, seed
            )
            splits_df = (
                checkpoint_dataframe(splits_df) if depth < shape.depth else splits_df
            )
            splits = splits_df.drop("totals").toArrow().sort_by("node")
            if not len(splits):
                break
            splits_by_tree = [
                splits.filter(splits["tree"].to_numpy() == tree_id)
                for tree_id in range(shape.trees)
            ]
            trees = [
                tree.grown(tree_splits)
                for tree, tree_splits in zip(trees, splits_by_tree)
            ]
            smaller_nodes = [
                2 * np.arange(len(tree_splits))
                + tree_splits["smaller_child"].to_numpy()
                for tree_splits in splits_by_tree
            ]
        return cls(edges, trees)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column with the mean prediction of all trees."""
        edges = self.edges
        trees = self.trees
        traversal = _TreeTraversal(self.trees)

        @arrow_udf("double")
        def predict(*columns: pa.Array) -> pa.Array:
            leaf_finders = traversal.through(_bin_features(columns, edges))
            row_indices = np.arange(len(columns[0]))
            total = sum(
                _fast_take(tree.mean, find_leaves(row_indices))
                for tree, find_leaves in zip(trees, leaf_finders)
            )
            return pa.array(total / len(trees))

        return df.withColumn("prediction", predict(*edges))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the forest as Parquet to a new directory."""
        edges = [
            {"input": name, "edges": feature_edges}
            for name, feature_edges in self.edges.items()
        ]
        trees = [tree._asdict() for tree in self.trees]
        schemas = {"edges": "number long, input string, edges array<double>"}
        for name, records in (("edges", edges), ("trees", trees)):
            table = pa.Table.from_pylist(
                [{"number": i} | record for i, record in enumerate(records)]
            )
            spark.createDataFrame(table, schemas.get(name)).write.parquet(
                f"{path}/{name}"
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BinnedForest":
        """Load a forest written by ``save``."""
        edges, trees = (
            sorted(spark.read.parquet(f"{path}/{name}").collect())
            for name in ("edges", "trees")
        )
        return cls(
            {row.input: row.edges for row in edges},
            [
                _Tree(
                    np.intp(features),
                    np.int32(cuts),
                    np.intp(left_children),
                    np.array(means),
                    *other_fields,
                )
                for _, features, cuts, left_children, means, *other_fields in trees
            ],
        )


def _fast_take(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values by index. Indices are always in range; "wrap" mode is just about 2x faster."""
    return values.take(indices, mode="wrap")


def _compute_bin_edges(
    df: DataFrame, feature_cols: Sequence[str], count: int, bins: int
) -> dict[str, list[float]]:
    """Compute equal-frequency bin edges, sampling about ``max(bins**2, 10_000)`` rows like MLlib."""
    sample_df = df.filter(pmod("draw", lit(count)) < max(bins**2, 10_000))
    sample_counts = sample_df.groupBy(*feature_cols).count().toArrow()
    edges = {}
    for name in feature_cols:
        values, inverse = np.unique(sample_counts[name], return_inverse=True)
        cumulative_counts = np.bincount(inverse, sample_counts["count"]).cumsum()
        edges[name] = feature_edges = []
        for (low, high), count_pair in zip(
            pairwise(values.tolist()), pairwise(cumulative_counts)
        ):
            if (
                len(values) <= bins
                or sum(count_pair) / 2
                > (len(feature_edges) + 1) * cumulative_counts[-1] / bins
            ):
                feature_edges.append(low / 2 + high / 2)
    return edges


def _bin_features(
    columns: Sequence[pa.Array], edges: dict[str, list[float]]
) -> np.ndarray:
    bins = [
        np.searchsorted(feature_edges, column)
        for feature_edges, column in zip(edges.values(), columns)
    ]
    return np.array(bins, _bin_dtype(edges))


def _bin_dtype(edges: dict[str, list[float]]) -> np.dtype:
    return np.min_scalar_type(max(map(len, edges.values())))


def _partition_into_slices(
    df: DataFrame, edges: dict[str, list[float]], label: str, count: int, trees: int
) -> DataFrame:
    """Pack rows into binary blocks, with one slice and its assigned ``trees`` per partition.

    If there are too few slices to saturate the cluster, each slice is replicated and its trees are
    divided among several tasks.
    """
    num_blocks = math.ceil(count / BLOCK_ROWS)
    num_slices = math.ceil(num_blocks / SLICE_BLOCKS)
    tasks_per_slice = min(
        max(3 * df.sparkSession.sparkContext.defaultParallelism // num_slices, 1), trees
    )

    def pack_block(block: pa.Table) -> pa.Table:
        bins = _bin_features(block.select([*edges]).columns, edges)
        labels = block[label].to_numpy()
        order = np.lexsort([labels, *bins[::-1]])
        packed = {
            "bins": [bins[:, order].tobytes()],
            "labels": [labels[order].tobytes()],
        }
        return pa.table({"block": block["block"][:1]} | packed)

    return checkpoint_dataframe(
        df.select(pmod("draw", lit(num_blocks)).alias("block"), *edges, label)
        .groupBy("block")
        .applyInArrow(pack_block, "block long, bins binary, labels binary")
        .withColumn("slice", col("block") % num_slices)
        .withColumn("share", explode(lit(list(range(tasks_per_slice)))))
        .withColumn("trees", sequence("share", lit(trees - 1), lit(tasks_per_slice)))
        .repartitionById(
            num_slices * tasks_per_slice,
            (col("slice") * tasks_per_slice + col("share")).cast("int"),
        )
    )


def _next_splits(
    slices: DataFrame,
    parents: DataFrame,
    trees: list[_Tree],
    counted: list[np.ndarray],
    edges: dict[str, list[float]],
    shape: ForestParams,
    seed: int,
) -> DataFrame:
    """Return the best splits of the open nodes, using the ``_SPLIT`` schema.

    Only the ``counted`` nodes' histograms are built from the data; their siblings' histograms are
    derived by subtraction from ``parents``.
    """
    offsets = np.cumsum(
        [0, *(len(feature_edges) + 1 for feature_edges in edges.values())]
    ).tolist()
    total_bins = offsets[-1]
    bin_dtype = _bin_dtype(edges)

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = [block for batch in batches for block in batch.to_pylist()]
        blocks.sort(key=lambda block: (block["slice"], block["share"], block["block"]))
        for (slice_id, tree_ids), slice_blocks in groupby(
            blocks, lambda block: (block["slice"], block["trees"])
        ):
            histograms = {
                tree_id: np.zeros(len(counted[tree_id]) * total_bins, complex)
                for tree_id in tree_ids
            }
            _accumulate_histograms(
                histograms, slice_blocks, trees, counted, offsets, bin_dtype, seed
            )
            for tree_id, sums in histograms.items():
                cells = np.flatnonzero(sums.real > 0).astype(np.uint32)
                packed = {"cells": [cells.tobytes()], "sums": [sums[cells].tobytes()]}
                yield pa.record_batch({"tree": [tree_id], "slice": [slice_id]} | packed)

    def compute_splits(partials: pa.Table, parent_splits: pa.Table) -> pa.Table:
        tree_id = partials["tree"][0].as_py()
        tree = trees[tree_id]
        smaller_nodes = counted[tree_id]
        sums = np.zeros(len(smaller_nodes) * total_bins, complex)
        for i in np.argsort(partials["slice"].to_numpy()):
            cells = np.frombuffer(partials["cells"][i].as_py(), np.uint32)
            sums[cells] += np.frombuffer(partials["sums"][i].as_py(), complex)
        histograms = np.zeros((len(tree.left) - tree.first_open, total_bins), complex)
        histograms[smaller_nodes] = sums.reshape(-1, total_bins)
        if len(parent_splits):
            parent_bytes = b"".join(parent_splits.sort_by("node")["totals"].to_pylist())
            sibling_sums = (np.frombuffer(parent_bytes, complex) - sums).reshape(
                -1, total_bins
            )
            # Zero out empty bins so they do not retain floating-point error from the subtraction.
            histograms[smaller_nodes ^ 1] = np.where(
                sibling_sums.real > 0, sibling_sums, 0
            )
        splits = _find_best_splits(histograms, offsets, shape.min_rows_per_leaf)
        splits["totals"] = pa.array(
            [histograms[node].tobytes() for node in splits["node"]], pa.binary()
        )
        splits["node"] += tree.first_open
        return pa.table({"tree": np.full(len(splits["node"]), tree_id)} | splits)

    slice_histograms = slices.mapInArrow(
        build_histograms, "tree long, slice long, cells binary, sums binary"
    )
    return (
        slice_histograms.groupBy("tree")
        .cogroup(parents.groupBy("tree"))
        .applyInArrow(compute_splits, _SPLIT)
    )


def _accumulate_histograms(
    histograms: dict[int, np.ndarray],
    blocks: Iterable[dict],
    trees: list[_Tree],
    counted: list[np.ndarray],
    offsets: list[int],
    kind: np.dtype,
    seed: int,
) -> None:
    """Update per-tree ``histograms`` in place. Cells are complex: real = count, imag = label sum."""
    traversal = _TreeTraversal([trees[tree_id] for tree_id in histograms])
    min_in_bag_draw = int(_TIMES_DRAWN.searchsorted(1))
    node_offsets = {
        tree_id: np.full(len(trees[tree_id].left), -1) for tree_id in histograms
    }
    for tree_id, tree_offsets in node_offsets.items():
        tree_offsets[trees[tree_id].first_open + counted[tree_id]] = (
            np.arange(len(counted[tree_id])) * offsets[-1]
        )

    for block in blocks:
        labels = np.frombuffer(block["labels"])
        bins = np.frombuffer(block["bins"], kind).reshape(-1, len(labels))
        for (tree_id, sums), find_leaves in zip(
            histograms.items(), traversal.through(bins)
        ):
            rng = np.random.PCG64([seed % 2**64, tree_id, block["block"]])
            draws = rng.random_raw(len(labels) // 4 + 1).view(np.uint16)[: len(labels)]
            row_indices = np.flatnonzero(draws >= min_in_bag_draw)
            cells = _fast_take(node_offsets[tree_id], find_leaves(row_indices))
            valid_indices = np.flatnonzero(cells >= 0)
            row_indices = _fast_take(row_indices, valid_indices)
            cells = _fast_take(cells, valid_indices)
            increments = np.empty(len(row_indices), complex)
            increments.real = _fast_take(_TIMES_DRAWN, _fast_take(draws, row_indices))
            increments.imag = _fast_take(labels, row_indices) * increments.real
            for offset, feature_bins in zip(offsets, bins):
                np.add.at(
                    sums[offset:],
                    cells + _fast_take(feature_bins, row_indices),
                    increments,
                )


def _find_best_splits(
    histograms: np.ndarray, offsets: list[int], min_rows: int
) -> dict[str, np.ndarray]:
    """Return the split that most reduces squared error for each node with a positive gain."""
    left = np.hstack(
        [histograms[:, start:end].cumsum(1) for start, end in pairwise(offsets)]
    )
    right = left[:, -1:] - left
    left_means, right_means = (
        side.imag / np.maximum(side.real, 1) for side in (left, right)
    )
    gains = np.abs(left_means - right_means) * np.sqrt(left.real * right.real)
    gains[np.minimum(left.real, right.real) < min_rows] = 0
    nodes = np.flatnonzero(gains.max(1) > 0)
    best_bins = gains[nodes].argmax(1)
    feature_indices = np.searchsorted(offsets, best_bins, "right") - 1
    return {
        "node": nodes,
        "input": feature_indices,
        "cut": (best_bins - np.take(offsets, feature_indices)).astype(np.int32),
        "below": left_means[nodes, best_bins],
        "above": right_means[nodes, best_bins],
        "smaller_child": (
            right.real[nodes, best_bins] < left.real[nodes, best_bins]
        ).astype(np.int64),
    }
