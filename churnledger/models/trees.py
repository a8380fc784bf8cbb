"""Histogram-based gradient boosting on Spark, using Newton steps on the log loss from any initial log-odds.

MLlib's GBT cannot be initialised with a label's base rate, and stores a slot per category in every row.
Here each input is encoded as one integer code: its quantile bin or category. In each pass, tasks sum
the loss derivatives by tree node and code, the sums are shuffled by node, and one split is chosen per node.
Rows are packed into columnar blocks up front to avoid per-row conversion in every pass.

Tree growth is pipelined, with each tree one level behind the previous one, so a pass completes a whole
tree rather than a single level. Leaf values always account for the predictions of all earlier trees.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType

from churnledger.rules import INPUTS, NUMERIC_INPUTS, SEED
from churnledger.runtime import checkpoint
from churnledger.schemas import BIGINT, DOUBLE, schema

# Derivatives are summed in fixed point (multiples of 1 / _UNIT), so trees do not depend on partitioning or row order.
_UNIT = 1 << 24
_CODES_PER_SHARD = 1 << 14
_TREES_PER_CHECKPOINT = 20
_BATCHES_PER_BLOCK = 5
_MAX_DEPTH = 12
# At shallower levels, vectorised comparisons per node are faster than looking up each row's split.
_FIRST_WIDE_LEVEL = 5
_MAX_DENSE_CODES = 1024
_SUMS = ("rows", "residual", "curvature")
_BLOCKS = schema(**dict.fromkeys(("codes", "outcomes", "log_odds"), BinaryType()))
_NODE_SUMS = schema(
    node=BIGINT,
    shard=BIGINT,
    **dict.fromkeys(("totals", "codes", "sums"), ArrayType(BIGINT)),
)
_SPLITS = schema(
    node=BIGINT,
    gain=DOUBLE,
    low=BIGINT,
    high=BIGINT,
    outside_value=DOUBLE,
    inside_value=DOUBLE,
)


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. ``leaf_penalty`` (L2) shrinks low-support leaves, which imbalanced labels need."""

    trees: int = 100
    learning_rate: float = 0.1
    max_depth: int = 5
    min_leaf_rows: int = 20
    leaf_penalty: float = 20.0
    max_bins: int = 255
    seed: int = SEED

    def __post_init__(self) -> None:
        if (
            not 1 <= self.max_depth <= _MAX_DEPTH
            or self.trees < 1
            or self.leaf_penalty <= 0
        ):
            raise ValueError(
                f"a model needs a tree, a depth from 1 to {_MAX_DEPTH}, and a positive leaf penalty"
            )
        if not 0 < self.first_category_code <= _CODES_PER_SHARD:
            raise ValueError(
                f"an input can have 1 to {_CODES_PER_SHARD // len(NUMERIC_INPUTS)} bins"
            )

    @property
    def first_category_code(self) -> int:
        """Offset of the category codes, which follow the ``max_bins`` codes of each numeric input."""
        return len(NUMERIC_INPUTS) * self.max_bins


@dataclass(frozen=True)
class Tree:
    """A binary decision tree stored as arrays indexed by node, with the root at index 1.

    A row moves from node ``n`` to ``2n + 1`` if its code for ``inputs[n]`` is between ``lows[n]`` and
    ``highs[n]`` inclusive, and to ``2n`` otherwise. A leaf adds its entry in ``values`` to the log-odds.
    """

    inputs: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    values: np.ndarray

    @classmethod
    def unsplit(cls, depth: int) -> "Tree":
        inputs, lows = np.zeros((2, 1 << depth), np.int64)
        return cls(inputs, lows, lows - 1, np.zeros(2 << depth))

    def nodes(self, codes: np.ndarray, level: int) -> np.ndarray:
        """Return the node that each row of ``codes`` reaches at depth ``level``."""
        nodes = np.ones(len(codes), np.int16)
        for depth in range(level):
            nodes += nodes + self._go_inside(codes, nodes, depth)
        return nodes.astype(np.int64)

    def predict(self, codes: np.ndarray) -> np.ndarray:
        return self.values[self.nodes(codes, len(self.inputs).bit_length() - 1)]

    def _go_inside(
        self, codes: np.ndarray, nodes: np.ndarray, level: int
    ) -> np.ndarray:
        if level >= _FIRST_WIDE_LEVEL:
            code = codes[np.arange(len(codes)), self.inputs[nodes]]
            return (self.lows[nodes] <= code) & (code <= self.highs[nodes])
        in_range = np.zeros(len(codes), bool)
        for node in range(1 << level, 2 << level):
            code = codes[:, self.inputs[node]]
            low = self.lows.item(node)
            high = self.highs.item(node)
            if low <= high:
                in_range |= (nodes == node) & (low <= code) & (code <= high)
        return in_range


def add_tree_predictions(
    log_odds: np.ndarray | float, trees: Iterable[Tree], codes: np.ndarray
) -> np.ndarray:
    return sum((tree.predict(codes) for tree in trees), log_odds)


def as_matrix(columns: Iterable[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    return np.vstack([column.to_numpy() for column in columns]).T


def compact_codes(codes: np.ndarray) -> np.ndarray:
    """Convert codes to column-major order and the narrowest integer type for fast tree traversal."""
    return np.asfortranarray(codes, np.min_scalar_type(-1 - int(codes.max(initial=0))))


class _Block(NamedTuple):
    """A block of training rows, serialised as a single row with the ``_BLOCKS`` schema."""

    codes: np.ndarray
    outcomes: np.ndarray
    log_odds: np.ndarray

    def packed(self) -> pa.RecordBatch:
        arrays = (
            compact_codes(self.codes),
            self.outcomes.astype(np.int32),
            self.log_odds,
        )
        return pa.record_batch(
            [[array.tobytes("F")] for array in arrays], _BLOCKS.names
        )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while block_batches := list(islice(batches, _BATCHES_PER_BLOCK)):
        table = pa.Table.from_batches(block_batches)
        codes = as_matrix(table.select(INPUTS).columns)
        yield _Block(
            codes, table["outcome"].to_numpy(), table["log_odds"].to_numpy()
        ).packed()


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            codes, outcomes, log_odds = (value.as_py() for value in row)
            outcomes = np.frombuffer(outcomes, np.int32)
            bytes_per_code = len(codes) // (len(outcomes) * len(INPUTS))
            columns = np.frombuffer(codes, f"i{bytes_per_code}").reshape(
                len(INPUTS), -1
            )
            yield _Block(columns.T, outcomes, np.frombuffer(log_odds))


class _Split(NamedTuple):
    """A split of ``node`` on the inclusive code range ``low`` to ``high``. The range is empty if there is no gain."""

    node: int
    gain: float
    low: int
    high: int
    outside_value: float
    inside_value: float


# Runs one pass: takes the finished trees and the growing trees keyed by level, and returns splits for those levels.
_SplitFinder = Callable[[list[Tree], dict[int, Tree]], Iterable[_Split]]


def grow_trees(
    rows: DataFrame, code_ends: Sequence[int], config: BoostingConfig
) -> list[Tree]:
    """Train boosted trees on rows with a code for each of the ``INPUTS``, an ``outcome`` and initial ``log_odds``.

    Codes for input ``i`` are less than ``code_ends[i]`` and greater than the codes of all preceding inputs.
    """
    blocks = checkpoint(rows.mapInArrow(_pack_blocks, _BLOCKS))
    return _boost(
        _make_distributed_split_finder(blocks, code_ends[-1], config), code_ends, config
    )


def _boost(
    find_splits: _SplitFinder, code_ends: Sequence[int], config: BoostingConfig
) -> list[Tree]:
    finished: list[Tree] = []
    growing: dict[int, Tree] = {}
    while len(finished) < config.trees:
        growing = {level + 1: tree for level, tree in growing.items()}
        if len(finished) + len(growing) < config.trees:
            growing[0] = Tree.unsplit(config.max_depth)
        # Apply each shard's split by ascending gain so a node's best is written last. Ties go to the first shard.
        for split in sorted(
            find_splits(finished, growing), key=lambda split: (split.gain, -split.high)
        ):
            node = split.node
            tree = growing[node.bit_length() - 1]
            tree.inputs[node] = bisect_right(code_ends, split.low)
            tree.lows[node], tree.highs[node] = split.low, split.high
            tree.values[2 * node : 2 * node + 2] = (
                split.outside_value,
                split.inside_value,
            )
        if config.max_depth - 1 in growing:
            finished.append(growing.pop(config.max_depth - 1))
    return finished


def _make_distributed_split_finder(
    blocks: DataFrame, n_codes: int, config: BoostingConfig
) -> _SplitFinder:
    n_applied = 0

    def find_shard_split(partials: pa.Table) -> pa.Table:
        totals, codes, sums = (
            partials[name].combine_chunks().flatten().to_numpy()
            for name in _NODE_SUMS.names[2:]
        )
        totals = totals.reshape(-1, len(_SUMS)).sum(axis=0)
        sums = sums.reshape(-1, len(_SUMS))
        split = _find_best_split(
            partials["node"][0].as_py(), totals, *_sum_by_key(codes, sums), config
        )
        return pa.Table.from_pylist([split._asdict()])

    def find_splits(finished: list[Tree], growing: dict[int, Tree]) -> Iterable[_Split]:
        nonlocal blocks, n_applied
        if len(finished) - n_applied == _TREES_PER_CHECKPOINT:
            blocks, n_applied = _with_trees_applied(blocks, finished[n_applied:]), len(
                finished
            )
        sums_df = _node_sums(
            blocks, finished[n_applied:], growing, n_codes // _CODES_PER_SHARD + 1
        )
        return map(
            _Split._make,
            sums_df.groupBy("node", "shard")
            .applyInArrow(find_shard_split, _SPLITS)
            .collect(),
        )

    return find_splits


def _with_trees_applied(blocks: DataFrame, trees: Sequence[Tree]) -> DataFrame:
    def update_log_odds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _unpack_blocks(batches):
            yield block._replace(
                log_odds=add_tree_predictions(block.log_odds, trees, block.codes)
            ).packed()

    return checkpoint(blocks.mapInArrow(update_log_odds, _BLOCKS))


def _node_sums(
    blocks: DataFrame,
    unapplied: Sequence[Tree],
    growing: dict[int, Tree],
    n_shards: int,
) -> DataFrame:
    """Compute node ``totals`` and ``sums`` for the observed ``codes``, per partition, active node and code shard."""
    stride = n_shards * _CODES_PER_SHARD

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keys = np.empty(0, np.int64)
        sums = np.empty((0, len(_SUMS)), np.int64)
        for codes, outcomes, log_odds in _unpack_blocks(batches):
            nodes, observed_codes, block_sums = _build_histogram(
                codes,
                outcomes,
                add_tree_predictions(log_odds, unapplied, codes),
                growing,
            )
            keys, sums = _sum_by_key(
                np.append(keys, nodes * stride + observed_codes),
                np.vstack([sums, block_sums]),
            )

        nodes, totals = _sum_by_key(keys // stride, sums)
        shard_keys = (nodes[:, None] * n_shards + np.arange(n_shards)).ravel()
        offsets = np.append(
            np.searchsorted(keys, shard_keys * _CODES_PER_SHARD), len(keys)
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "node": shard_keys // n_shards,
                "shard": shard_keys % n_shards,
                "totals": pa.array(
                    (totals // len(INPUTS)).repeat(n_shards, axis=0).tolist(),
                    pa.list_(pa.int64()),
                ),
                "codes": pa.ListArray.from_arrays(offsets, keys % stride),
                "sums": pa.ListArray.from_arrays(offsets * len(_SUMS), sums.ravel()),
            }
        )

    return blocks.mapInArrow(aggregate_partition, _NODE_SUMS)


def _build_histogram(
    codes: np.ndarray,
    outcomes: np.ndarray,
    log_odds: np.ndarray,
    growing: dict[int, Tree],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the node, code and ``_SUMS`` of every non-empty histogram bin of the active nodes."""
    probability = (1 + np.tanh(log_odds / 2)) / 2
    weights = np.rint(
        _UNIT * np.array([outcomes - probability, probability * (1 - probability)])
    )
    factorized_inputs = [_factorize_codes(column) for column in codes.T]
    histograms = []
    for level, tree in sorted(growing.items()):
        n_nodes = 1 << level
        node_offsets = tree.nodes(codes, level) - n_nodes
        for unique_codes, code_indices in factorized_inputs:
            bins = node_offsets * len(unique_codes)
            bins += code_indices
            counts = np.bincount(bins)
            nonempty = np.flatnonzero(counts)
            sums = np.column_stack(
                [
                    counts[nonempty],
                    *(np.bincount(bins, weight)[nonempty] for weight in weights),
                ]
            )
            histograms.append(
                (
                    n_nodes + nonempty // len(unique_codes),
                    unique_codes[nonempty % len(unique_codes)],
                    sums,
                )
            )
    return tuple(
        np.concatenate(arrays).astype(np.int64)
        for arrays in zip(*histograms, strict=True)
    )


def _factorize_codes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a sorted superset of the distinct codes and each code's index in it. Narrow ranges skip the sort."""
    low, high = int(codes.min()), int(codes.max())
    if high - low < _MAX_DENSE_CODES:
        return np.arange(low, high + 1), codes.astype(np.int64) - low
    return np.unique(codes, return_inverse=True)


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[group_starts]], np.add.reduceat(values[order], group_starts)


def _find_best_split(
    node: int,
    totals: np.ndarray,
    codes: np.ndarray,
    sums: np.ndarray,
    config: BoostingConfig,
) -> _Split:
    """Return the highest-gain split: either a numeric bin threshold or a one-vs-rest categorical split."""

    def newton_step(stats: np.ndarray) -> np.ndarray:
        return stats[..., 1] / (stats[..., 2] + config.leaf_penalty * _UNIT)

    # Each input's bins sum to the node totals, so subtract the totals from the cumulative sum once per earlier input.
    is_numeric = codes < config.first_category_code
    input_indices = codes // config.max_bins
    inside_sums = np.where(
        is_numeric[:, None], sums.cumsum(axis=0) - input_indices[:, None] * totals, sums
    )
    child_sums = np.array([totals - inside_sums, inside_sums])
    gains = (newton_step(child_sums) * child_sums[..., 1]).sum(axis=0) - newton_step(
        totals
    ) * totals[1]
    gains[(child_sums[..., 0] < max(config.min_leaf_rows, 1)).any(axis=0)] = 0
    if gains.max(initial=0) <= 0:
        return _Split(node, 0.0, 0, -1, config.learning_rate * newton_step(totals), 0.0)
    best = gains.argmax()
    low = input_indices[best] * config.max_bins if is_numeric[best] else codes[best]
    return _Split(
        node,
        gains[best],
        low,
        codes[best],
        *(config.learning_rate * newton_step(child_sums[:, best])),
    )
