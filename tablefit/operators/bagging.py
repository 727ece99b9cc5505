"""Train bagged regression trees from pre-aggregated sums, for tables too large to route row by row.

Each row's count in each tree's bootstrap sample is drawn independently. Scoring a split needs only
the weight and target sum on each side, and rows with identical bins (a *cell*) always reach the same
node. Tasks therefore aggregate the sampled rows by tree and cell, and Spark finds all splits of a
level from those sums. The resulting trees match those trained on the individual rows.

For a small cell grid, rows are aggregated once within their partitions, so the cost per level is
independent of the row count. For a large grid, rows are range-partitioned by cell.
"""

import io
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number, xxhash64

from tablefit.operators.ranges import ValueRanges
from tablefit.operators.split_search import best_splits
from tablefit.operators.tree import NODE_TIE_TOLERANCE
from tablefit.sources.workspace import cached

ROWS_PER_TASK = 400_000
# Small-grid limit: the most (weight, total) pairs a task can hold, at one per tree and cell.
MAX_GRID_SUMS = 2**23
# Rows aggregated into one grid, and rows per slice (sized to stay in CPU cache while sampling all trees).
ROWS_PER_GRID, ROWS_PER_SLICE = 2_000_000, 32_000
DRAW_BITS = 16
MAX_LAYERS = 32
# Maximum bin combinations in a joint histogram: per node, and across all nodes of a level.
MAX_NODE_BINS, MAX_LEVEL_BINS = 2**10, 2**17

_SUMS = "node bigint, position bigint, value double, weight double, total double"
_TREE_SUMS = "tree bigint, cells array<bigint>, sums array<double>"
_LEAF = {"left": -1, "position": -1, "threshold": math.inf, "reduction": 0.0}


def grow_trees(
    train_df: DataFrame,
    bins: Sequence[str],
    n_rows: int,
    trees: int,
    max_depth: int,
    seed: int,
    shape: Sequence[int] = (),
) -> pd.DataFrame:
    """Train the trees on the ``draw``, ``label`` and `bins` columns and return all their nodes.

    `shape` is the bin count of each feature, if known. It affects only the execution plan.

    Each node has ``tree, depth, weight, mean``, its split's ``position, threshold, reduction`` and
    the row index of its ``left`` child (-1 for a leaf). The right child is at ``left + 1``.
    """
    keyed_df = _with_sampling_keys(train_df, bins)
    cores = train_df.sparkSession.sparkContext.defaultParallelism
    if shape and trees * math.prod(shape) <= MAX_GRID_SUMS:
        n_partitions = cores * math.ceil(n_rows / (cores * ROWS_PER_GRID))
        partials_df = keyed_df.coalesce(n_partitions).mapInArrow(
            partial(_aggregate_grid, shape, trees, seed), _TREE_SUMS
        )
        packed_df = partials_df.repartition(cores, "tree").mapInArrow(
            partial(_pack_trees, shape), "block binary"
        )
    else:
        n_partitions = cores * math.ceil(n_rows / (cores * ROWS_PER_TASK))
        # Range partitioning co-locates a cell's rows but still spreads a skewed cell across tasks.
        partitioned_df = keyed_df.repartitionByRange(n_partitions, *bins, "ticket")
        packed_df = partitioned_df.mapInArrow(
            partial(_pack_cells, trees, seed), "block binary"
        )
    nodes = pd.DataFrame({"tree": range(trees), "depth": 0, **_LEAF})
    with cached(packed_df) as blocks_df:
        for depth in range(max(max_depth, 1)):
            sums_df = blocks_df.mapInArrow(
                partial(_compute_level_histograms, nodes, seed), _SUMS
            ).repartition("node")
            candidates_df = best_splits(
                sums_df, ["node"], ValueRanges(), NODE_TIE_TOLERANCE
            )
            candidates = (
                candidates_df.toArrow().to_pandas().set_index("node").sort_index()
            )
            if depth == 0:
                nodes = _with_root_statistics(nodes, candidates)
            splits = candidates[candidates.reduction > 0]
            if splits.empty or depth == max_depth:
                break
            nodes = _apply_splits(nodes, splits)
    return nodes


def _with_sampling_keys(train_df: DataFrame, bins: Sequence[str]) -> DataFrame:
    """Select ``ticket, label`` and the bins. Rows with the same ``draw`` get distinct sampling keys."""
    duplicate_rank = row_number().over(
        Window.partitionBy("draw").orderBy("label", *bins)
    )
    return train_df.select(
        xxhash64("draw", duplicate_rank).alias("ticket"), "label", *bins
    )


def _bootstrap_counts(
    tickets: np.ndarray, trees: Iterable[int], seed: int
) -> Iterator[np.ndarray]:
    """Yield each tree's per-row bootstrap counts, drawn from Poisson(1) as in MLlib."""
    hashes = np.empty(len(tickets), np.uint64)
    for tree in trees:
        # Multiply-shift hashing: a random odd multiplier gives each tree its own hash function.
        np.multiply(
            tickets.view(np.uint64), _tree_hash_multiplier(seed, tree), out=hashes
        )
        hashes >>= 64 - DRAW_BITS
        yield _poisson_lookup_table().take(hashes.view(np.int64), mode="clip")


@lru_cache(maxsize=1)
def _poisson_lookup_table() -> np.ndarray:
    cdf = np.cumsum(
        [1 / (math.e * math.factorial(count)) for count in range(DRAW_BITS)]
    )
    return np.searchsorted(
        cdf, (np.arange(2**DRAW_BITS) + 0.5) / 2**DRAW_BITS
    ).astype(np.uint8)


@lru_cache(maxsize=2**14)
def _tree_hash_multiplier(seed: int, tree: int) -> np.uint64:
    return (
        np.random.SeedSequence([seed % 2**64, tree]).generate_state(1, np.uint64)[0] | 1
    )


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches into tables of about `ROWS_PER_TASK` rows to bound a task's memory use."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= ROWS_PER_TASK:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.Table.from_batches(buffer)


def _aggregate_grid(
    shape: Sequence[int], trees: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each tree's non-empty cells in this partition, with their weights and target sums."""
    sums = np.zeros((trees, 2, math.prod(shape)))
    for table in _rebatch(batches):
        sampling_keys, labels, *bins = (values.to_numpy() for values in table.columns)
        cell_ids = np.ravel_multi_index(bins, shape).astype(
            np.min_scalar_type(math.prod(shape))
        )
        for indices in np.array_split(
            np.argsort(cell_ids, kind="stable"), math.ceil(len(table) / ROWS_PER_SLICE)
        ):
            (cells, starts), targets = (
                np.unique(cell_ids[indices].astype(int), return_index=True),
                labels[indices],
            )
            counts_by_tree = _bootstrap_counts(
                sampling_keys[indices], range(trees), seed
            )
            for (weight, total), counts in zip(sums, counts_by_tree, strict=True):
                contributions = counts.astype(float)
                weight[cells] += np.add.reduceat(contributions, starts)
                contributions *= targets
                total[cells] += np.add.reduceat(contributions, starts)
    for tree, tree_sums in enumerate(sums):
        if len(cells := np.flatnonzero(tree_sums[0])):
            yield pa.record_batch(
                {
                    "tree": [tree],
                    "cells": [cells],
                    "sums": [tree_sums[:, cells].ravel()],
                }
            )


def _pack_trees(
    shape: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge the partial sums of a partition's ``trees`` and serialize them as one block."""
    sums = defaultdict(partial(np.zeros, (2, math.prod(shape))))
    for batch in batches:
        for tree, cells, partial_sums in zip(*batch.columns, strict=True):
            sums[tree.as_py()][
                :, cells.values.to_numpy()
            ] += partial_sums.values.to_numpy().reshape(2, -1)
    if trees := sorted(sums):
        grid = np.array([sums[tree] for tree in trees])
        occupied = np.flatnonzero(grid[:, 0].any(axis=0))
        yield _serialize_block(
            cells=np.array(np.unravel_index(occupied, shape)),
            trees=trees,
            sums=grid[..., occupied],
        )


def _serialize_block(**arrays: np.ndarray | list[int]) -> pa.RecordBatch:
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return pa.record_batch({"block": [buffer.getvalue()]})


def _cell_sums(
    block: dict[str, np.ndarray], trees: list[int], seed: int
) -> Iterable[Sequence[np.ndarray]]:
    """Return each tree's sample weight and target sum for every cell in a block."""
    if "trees" in block:
        return block["sums"][np.searchsorted(block["trees"], trees)]
    if "sums" in block:
        return block["sums"][trees]
    sum_by_cell = partial(_sum_by_cell, block["layers"], block["starts"])
    counts_by_tree = _bootstrap_counts(block["tickets"], trees, seed)
    return (
        (sum_by_cell(counts), sum_by_cell(counts * block["labels"]))
        for counts in counts_by_tree
    )


def _build_cell_layout(
    bins: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Return the distinct cells (largest first), a row order, and its ``layers`` and ``starts`` offsets.

    Summing small cells individually is slow, so their rows are summed in layers: the first row of
    every cell, then the second, and so on. Rows beyond `MAX_LAYERS` come last, grouped by cell.
    """
    # Bins fit in one or two bytes, so downcasting enables a linear-time radix sort.
    bins = bins.astype(np.min_scalar_type(bins.max()))
    order = np.lexsort(bins[::-1])
    offsets = np.flatnonzero(
        np.append(True, np.diff(bins.take(order, axis=1)).any(axis=0))
    )
    sizes = np.diff(offsets, append=len(order))
    size_order = np.argsort(-sizes, kind="stable")
    offsets, sizes = offsets[size_order], sizes[size_order]
    layers = [offsets[sizes > rank] + rank for rank in range(MAX_LAYERS)]
    tail_sizes = sizes[sizes > MAX_LAYERS] - MAX_LAYERS
    starts = np.cumsum(tail_sizes) - tail_sizes
    tail_indices = np.repeat(
        offsets[: len(tail_sizes)] + MAX_LAYERS - starts, tail_sizes
    ) + np.arange(tail_sizes.sum())
    layout = {"layers": np.cumsum(list(map(len, layers))), "starts": starts}
    return (
        bins.take(order[offsets], axis=1),
        order[np.concatenate([*layers, tail_indices])],
        layout,
    )


def _sum_by_cell(
    layers: np.ndarray, starts: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Sum `values` by cell. They must be in the row order returned by `_build_cell_layout`."""
    first_layer, *other_layers, tail = np.split(values, layers)
    sums = first_layer.astype(float)
    for layer in [*other_layers, np.add.reduceat(tail, starts, dtype=float)]:
        sums[: len(layer)] += layer
    return sums


def _pack_cells(
    trees: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize a partition's cells as one block of sums or raw rows, whichever is smaller."""
    batches = list(batches)
    if not batches:
        return
    sampling_keys, labels, *bins = (
        values.to_numpy() for values in pa.Table.from_batches(batches).columns
    )
    cells, order, layout = _build_cell_layout(np.array(bins))
    block = {"tickets": sampling_keys[order], "labels": labels[order], **layout}
    if trees * cells.shape[1] <= len(sampling_keys):
        block = {"sums": np.array(list(_cell_sums(block, list(range(trees)), seed)))}
    yield _serialize_block(cells=cells, **block)


def _compute_level_histograms(
    nodes: pd.DataFrame, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's partial histograms (weight and target sum per bin) for the deepest nodes."""
    rules = list(zip(nodes.left, nodes.position, nodes.threshold, strict=True))
    frontier = nodes[nodes.depth == nodes.depth.max()]
    trees = frontier.tree.unique().tolist()
    level_start = frontier.index[0]
    limit = min(MAX_NODE_BINS, MAX_LEVEL_BINS // frontier.tree.value_counts().max())
    for serialized in (value for batch in batches for value in batch["block"]):
        block = dict(np.load(io.BytesIO(serialized.as_py())))
        cells, joint_bins = block["cells"], _JointBins(block["cells"], limit)
        block_trees = np.intersect1d(trees, block.get("trees", trees)).tolist()
        for tree, sums in zip(
            block_trees, _cell_sums(block, block_trees, seed), strict=True
        ):
            if node_cells := {
                node: ids
                for node, ids in _route_to_leaves(cells, tree, rules)
                if node >= level_start
            }:
                yield joint_bins.add_up(node_cells, sums)


def _route_to_leaves(
    cells: np.ndarray, root: int, rules: Sequence[tuple[int, int, float]]
) -> Iterator[tuple[int, np.ndarray]]:
    """Route cells down a tree and yield each non-empty leaf with its cell indices."""
    stack = [(root, np.arange(cells.shape[1]))]
    while stack:
        node, cell_ids = stack.pop()
        left, position, threshold = rules[node]
        if left < 0:
            yield node, cell_ids
            continue
        right_mask = cells[position].take(cell_ids) > math.floor(threshold)
        if 0 < np.count_nonzero(right_mask) < len(cell_ids):
            stack += [
                (left, cell_ids.compress(~right_mask)),
                (left + 1, cell_ids.compress(right_mask)),
            ]
        else:
            stack.append((left + int(right_mask[0]), cell_ids))


class _JointBins:
    """A block's features in groups of at most `limit` bin combinations. Wider features get their own group.

    One pass over the cells builds a group's joint histogram, whose marginals are the per-feature sums.
    """

    def __init__(self, cells: np.ndarray, limit: int) -> None:
        self.lowest = cells.min(axis=1).astype(int)
        self.spans = cells.max(axis=1) - self.lowest + 1
        self.groups = [[0]]
        for position in range(1, len(cells)):
            if self.spans[[*self.groups[-1], position]].prod() > limit:
                self.groups.append([])
            self.groups[-1].append(position)
        bin_offsets = cells - self.lowest[:, None]
        self.codes = [
            np.ravel_multi_index(bin_offsets[group], self.spans[group])
            for group in self.groups
        ]

    def add_up(
        self, node_cells: dict[int, np.ndarray], sums: Sequence[np.ndarray]
    ) -> pa.RecordBatch:
        """Aggregate cell weights and target sums by node, feature and bin."""
        # Cells in shallower leaves go to an extra slot, which is dropped afterwards.
        node_slots = np.full(len(sums[0]), len(node_cells))
        n_slots = len(node_cells) + 1
        for slot, cell_ids in enumerate(node_cells.values()):
            node_slots[cell_ids] = slot
        marginals = np.zeros((2, len(self.spans), self.spans.max() + 1, n_slots))
        for group, codes in zip(self.groups, self.codes, strict=True):
            flat_indices, size = (
                codes * n_slots + node_slots,
                self.spans[group].prod() * n_slots,
            )
            joint = np.array(
                [np.bincount(flat_indices, values, size) for values in sums]
            )
            for position in group:
                joint = joint.reshape(2, self.spans[position], -1, n_slots)
                marginals[:, position, : self.spans[position]] = joint.sum(axis=2)
                joint = joint.sum(axis=1)
        weight, total = marginals[..., :-1]
        # Keep the empty bin above an occupied one so thresholds fall at the low end of a gap, as in MLlib.
        selected = position, bin_offset, slot = np.nonzero(
            weight + np.roll(weight, 1, axis=1)
        )
        value = (self.lowest[position] + bin_offset).astype(float)
        columns = [
            np.array(list(node_cells))[slot],
            position,
            value,
            weight[selected],
            total[selected],
        ]
        return pa.record_batch(
            columns, names=["node", "position", "value", "weight", "total"]
        )


def _with_root_statistics(roots: pd.DataFrame, splits: pd.DataFrame) -> pd.DataFrame:
    """Add each root's weight and mean from both sides of its best split. The right side may be empty."""
    weight = splits.left_weight + splits.right_weight
    mean_delta = (splits.right_mean - splits.left_mean).fillna(0) * (
        splits.right_weight / weight
    )
    return roots.assign(weight=weight, mean=splits.left_mean + mean_delta).fillna(0)


def _apply_splits(nodes: pd.DataFrame, splits: pd.DataFrame) -> pd.DataFrame:
    """Return the nodes with the splits applied and two child leaves appended per split."""
    parents = nodes.loc[splits.index.repeat(2)]
    child_stats = {
        name: np.ravel(splits[[f"left_{name}", f"right_{name}"]])
        for name in ("weight", "mean")
    }
    updated_nodes = pd.concat(
        [nodes, parents.assign(depth=nodes.depth.max() + 1, **child_stats)],
        ignore_index=True,
    )
    splits = splits.assign(left=np.arange(len(nodes), len(updated_nodes), 2))
    for name in _LEAF:
        updated_nodes.loc[splits.index, name] = splits[name]
    return updated_nodes
