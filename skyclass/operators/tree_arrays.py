"""Executor-side training of per-group trees: build histograms over binned features and select splits.

``group_trees`` applies the functions at the end of this module to Arrow tables. The module imports nothing
from the package, so it can be serialized with the tasks and shipped to the executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LEAF = -1
MODEL_SCHEMA = (
    "classes array<string>, cuts array<double>, feature array<int>, cut_no array<int>, "
    "leaf_cells array<bigint>, leaf_shares array<double>"
)
COUNTS_SCHEMA = "tree int, cell bigint, weight double"

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])
_MIN_GAIN = 1e-12  # a per-row gain below this is floating-point noise
_MAX_VOTES_PER_BATCH = 2**21


@dataclass(frozen=True)
class TreeParams:
    """Training parameters. Tree 0 is the single decision tree; trees 1 to ``n_trees`` form the random forest."""

    by: tuple[str, ...]
    features: tuple[str, ...]
    target: str
    n_trees: int
    depth: int
    bins: int
    seed: int

    def columns(self, rows: pa.Table) -> list[np.ndarray]:
        """Return one array per feature. A column of equal-length lists expands to one feature per element."""
        flattened = (
            pc.list_flatten(col) if pa.types.is_list(col.type) else col
            for col in rows.select(self.features)
        )
        return [
            values
            for column in flattened
            for values in column.to_numpy().reshape(len(rows), -1).T
        ]


@dataclass
class TreeEnsemble:
    """The trees of one group. Node 1 is the root, and the children of node k are 2k and 2k + 1.

    Histograms and leaves are stored sparsely, so the cost of a rare class is bounded by its row count.
    """

    settings: TreeParams
    classes: pa.Array
    cuts: (
        np.ndarray
    )  # thresholds, shape (feature, cut), ascending and padded with infinity
    feature: np.ndarray  # shape (tree, node)
    cut_no: np.ndarray  # shape (tree, node)
    leaf_cells: np.ndarray  # flat indices into (tree, node, class)
    leaf_shares: np.ndarray

    @classmethod
    def start(
        cls,
        settings: TreeParams,
        classes: pa.Array,
        bin_ranges: Sequence[tuple[np.ndarray, np.ndarray]],
    ) -> TreeEnsemble:
        """Initialize root-only trees. ``bin_ranges`` holds the minimum and maximum of each bin, per feature."""
        cuts = np.full((len(bin_ranges), settings.bins - 1), np.inf)
        for feature_cuts, (bin_mins, bin_maxs) in zip(cuts, bin_ranges):
            feature_cuts[: len(bin_mins) - 1] = bin_maxs[:-1] / 2 + bin_mins[1:] / 2
        shape = (settings.n_trees + 1, 2 ** (settings.depth + 1))
        empty_splits = np.full(shape, LEAF, np.int32), np.zeros(shape, np.int32)
        return cls(
            settings, classes, cuts, *empty_splits, np.zeros(0, np.int64), np.zeros(0)
        )

    @classmethod
    def from_table(cls, settings: TreeParams, model: pa.Table) -> TreeEnsemble:
        def read_array(name: str, *leading_dims: int) -> np.ndarray:
            return model[name][0].values.to_numpy().reshape(*leading_dims, -1).copy()

        splits = read_array("feature", settings.n_trees + 1), read_array(
            "cut_no", settings.n_trees + 1
        )
        cuts = read_array("cuts").reshape(-1, settings.bins - 1)
        return cls(
            settings,
            model["classes"][0].values,
            cuts,
            *splits,
            read_array("leaf_cells"),
            read_array("leaf_shares"),
        )

    def to_table(self, group: pa.Table) -> pa.Table:
        field_names = "cuts", "feature", "cut_no", "leaf_cells", "leaf_shares"
        arrays = {
            "classes": self.classes,
            **{name: pa.array(getattr(self, name).ravel()) for name in field_names},
        }
        list_columns = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
        return pa.table(
            {name: group[name][:1] for name in self.settings.by} | list_columns
        )

    def bin(self, rows: pa.Table) -> np.ndarray:
        """Return the bin index of each value, with shape (feature, row)."""
        values = self.settings.columns(rows)
        bin_dtype = np.min_scalar_type(self.settings.bins)
        return np.stack(
            [
                np.searchsorted(cuts, column).astype(bin_dtype)
                for cuts, column in zip(self.cuts, values)
            ]
        )

    def descend(self, tree: int, node_ids: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Route each row to its child node. Rows already at a leaf keep their node ID."""
        is_leaf = self.feature[tree] == LEAF
        all_node_ids = np.arange(self.feature.shape[1])
        left_child = np.where(is_leaf, all_node_ids, 2 * all_node_ids)
        cut_idx = np.where(is_leaf, self.settings.bins, self.cut_no[tree]).astype(
            bins.dtype
        )
        offsets = self.feature[tree].clip(min=0).astype(np.int64) * len(node_ids)
        return left_child.take(node_ids) + (
            bins.take(offsets.take(node_ids) + np.arange(len(node_ids)))
            > cut_idx.take(node_ids)
        )

    def reach(self, tree: int, bins: np.ndarray, depth: int) -> np.ndarray:
        node_ids = np.ones(bins.shape[1], np.int64)
        for _ in range(depth):
            node_ids = self.descend(tree, node_ids, bins)
        return node_ids

    def samples(
        self, rows: pa.Table
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each tree's index with the bins, labels and weights of its training sample.

        Bootstrap weights are Poisson(1), derived from a hash of the row and the tree index, so they are
        deterministic across levels, shards and task retries.
        """
        bins = self.bin(rows)
        labels = pc.index_in(rows[self.settings.target], self.classes).to_numpy()
        yield 0, bins, labels, np.ones(len(labels))
        row_hashes = rows["_identity"].to_numpy().view(np.uint64)
        for tree in range(1, self.settings.n_trees + 1):
            weights = np.searchsorted(_POISSON_CDF, _seeded_uniform(row_hashes, tree))
            sample_idx = np.flatnonzero(weights)
            yield tree, bins.take(sample_idx, axis=1), labels.take(
                sample_idx
            ), weights.take(sample_idx).astype(float)

    def histogram_shape(self, level: int) -> tuple[int, ...]:
        return len(self.cuts), 2**level, len(self.classes), self.settings.bins

    def histogram(
        self,
        level: int,
        node_ids: np.ndarray,
        bins: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the level's sparse histogram: sorted flat (feature, node, class, bin) indices and their weights."""
        n_features, n_nodes, n_classes, n_bins = self.histogram_shape(level)
        cells_per_feature = n_nodes * n_classes * n_bins
        # Rows that reached a leaf at an earlier level map to the lower half of the cells, which is dropped.
        offsets = (node_ids * n_classes + labels) * n_bins
        all_cells, all_sums = [], []
        for feature in range(n_features):
            cells, sums = _sum_weights_by_cell(
                offsets + bins[feature], weights, 2 * cells_per_feature
            )
            start = np.searchsorted(cells, cells_per_feature)
            all_cells.append(cells[start:] + (feature - 1) * cells_per_feature)
            all_sums.append(sums[start:])
        return np.concatenate(all_cells), np.concatenate(all_sums)

    def split(
        self, tree: int, level: int, cells: np.ndarray, weights: np.ndarray
    ) -> None:
        """Assign each node at this level the split with the largest Gini impurity decrease, if there is one."""
        if not len(cells):
            return
        n_features, n_nodes, n_classes, n_bins = self.histogram_shape(level)
        segment_key, bin_idx = np.divmod(cells, n_bins)
        feature_node_idx, labels = np.divmod(segment_key, n_classes)

        def cumsum_by_bin(deltas: np.ndarray) -> np.ndarray:
            bin_sums = np.bincount(
                feature_node_idx * n_bins + bin_idx,
                deltas,
                n_features * n_nodes * n_bins,
            )
            return bin_sums.reshape(n_features, n_nodes, n_bins).cumsum(axis=2)

        # Purity is sum(class_count ** 2) / sum(class_count); each cell changes one squared term per side of the split.
        is_segment_start = np.diff(segment_key, prepend=-1) > 0
        starts = np.flatnonzero(is_segment_start)
        segment_idx = is_segment_start.cumsum() - 1
        cum_weights = weights.cumsum()
        weight_before = (
            cum_weights - weights - (cum_weights - weights)[starts][segment_idx]
        )
        weight_after = (
            np.add.reduceat(weights, starts)[segment_idx] - weight_before - weights
        )
        n_left = cumsum_by_bin(weights)
        left_sq = cumsum_by_bin(weights * (2 * weight_before + weights))
        n_rows = n_left[..., -1:]
        parent_sq = left_sq[..., -1:]
        right_sq = parent_sq - cumsum_by_bin(weights * (2 * weight_after + weights))
        gain = (
            left_sq / n_left.clip(min=1)
            + right_sq / (n_rows - n_left).clip(min=1)
            - parent_sq / n_rows.clip(min=1)
        )
        gain[(n_left == 0) | (n_left == n_rows)] = 0
        if tree > 0:
            random_keys = np.random.default_rng(
                [self.settings.seed, tree, level]
            ).random((n_features, n_nodes))
            gain[random_keys.argsort(axis=0) >= math.ceil(math.sqrt(n_features))] = 0
        nodes = np.arange(n_nodes)
        best_feature, best_cut = np.divmod(
            gain.transpose(1, 0, 2).reshape(n_nodes, -1).argmax(axis=1), n_bins
        )
        should_split = gain[best_feature, nodes, best_cut] > _MIN_GAIN * n_rows[0, :, 0]
        self.feature[tree, n_nodes + nodes] = np.where(should_split, best_feature, LEAF)
        self.cut_no[tree, n_nodes + nodes] = best_cut

        feature_idx, node_idx = np.divmod(feature_node_idx, n_nodes)
        is_terminal = (feature_idx == best_feature[node_idx]) & (
            ~should_split[node_idx] | (level + 1 == self.settings.depth)
        )
        leaf_ids = np.where(
            should_split[node_idx],
            2 * (n_nodes + node_idx) + (bin_idx > best_cut[node_idx]),
            n_nodes + node_idx,
        )
        self._add_leaves(
            tree, leaf_ids[is_terminal], labels[is_terminal], weights[is_terminal]
        )

    def _add_leaves(
        self, tree: int, leaf_ids: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> None:
        cells_per_tree = self.feature.shape[1] * len(self.classes)
        cells, probs = _sum_weights_by_cell(
            leaf_ids * len(self.classes) + labels, weights, cells_per_tree
        )
        probs = probs / np.bincount(leaf_ids, weights)[cells // len(self.classes)]
        self.leaf_cells = np.append(self.leaf_cells, tree * cells_per_tree + cells)
        self.leaf_shares = np.append(self.leaf_shares, probs)

    def vote(self, trees: range, bins: np.ndarray) -> pa.Array:
        """Predict the class with the highest summed leaf probability, the first on ties. Classes are scored in batches."""
        leaf_ids_by_tree = [
            self.reach(tree, bins, self.settings.depth) for tree in trees
        ]
        leaf_idx, labels = np.divmod(self.leaf_cells, len(self.classes))
        best_score = np.full(bins.shape[1], -1.0)
        best_class = np.zeros(bins.shape[1], np.int64)
        batch_size = min(
            len(self.classes),
            _MAX_VOTES_PER_BATCH // max(bins.shape[1], self.feature.size) + 1,
        )
        for start in range(0, len(self.classes), batch_size):
            probs, in_batch = (
                np.zeros((*self.feature.shape, batch_size)),
                labels // batch_size == start // batch_size,
            )
            probs.reshape(-1, batch_size)[
                leaf_idx[in_batch], labels[in_batch] - start
            ] = self.leaf_shares[in_batch]
            votes = sum(
                probs[tree][leaf_ids] for tree, leaf_ids in zip(trees, leaf_ids_by_tree)
            )
            best_class = np.where(
                votes.max(axis=1) > best_score, start + votes.argmax(axis=1), best_class
            )
            best_score = np.maximum(best_score, votes.max(axis=1))
        return self.classes.take(best_class)


def _sum_weights_by_cell(
    cells: np.ndarray, weights: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct cells and their summed weights, avoiding a sort when a dense array is small enough."""
    if n_cells <= 16 * len(cells):
        sums = np.bincount(cells, weights)
        return np.flatnonzero(sums), sums[sums > 0]
    unique_cells, inverse = np.unique(cells, return_inverse=True)
    return unique_cells, np.bincount(inverse, weights)


def _compute_bin_ranges(column: np.ndarray, bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum of each bin, using the same binning as ``group_trees.compute_bin_ranges``."""
    values, counts = np.unique(column, return_counts=True)
    bin_idx = (
        np.arange(len(values))
        if len(values) <= bins
        else (counts.cumsum() - counts) * bins // len(column)
    )
    return (
        values[np.diff(bin_idx, prepend=-1) > 0],
        values[np.diff(bin_idx, append=bins) > 0],
    )


def _seeded_uniform(seeds: np.ndarray, stream: int) -> np.ndarray:
    """Generate one uniform value in [0, 1) per seed using SplitMix64."""
    state = seeds + np.uint64(stream * 0x9E3779B97F4A7C15 % 2**64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state = (state ^ (state >> np.uint64(shift))) * np.uint64(multiplier)
    return (state >> np.uint64(11)) / 2**53


def grow_trees(settings: TreeParams, rows: pa.Table) -> pa.Table:
    """Train all trees for a group that fits in a single task."""
    bin_ranges = [
        _compute_bin_ranges(column, settings.bins) for column in settings.columns(rows)
    ]
    ensemble = TreeEnsemble.start(
        settings, rows[settings.target].unique().sort(), bin_ranges
    )
    for tree, bins, labels, weights in ensemble.samples(rows):
        node_ids = ensemble.reach(tree, bins, 0)
        for level in range(settings.depth):
            ensemble.split(
                tree, level, *ensemble.histogram(level, node_ids, bins, labels, weights)
            )
            node_ids = ensemble.descend(tree, node_ids, bins)
    return ensemble.to_table(rows)


def start_trees(settings: TreeParams, bins: pa.Table, classes: pa.Table) -> pa.Table:
    """Initialize root-only trees from the bins and classes of a group too large for a single task."""
    bins_by_feature = (
        bins.filter(pc.field("position") == i).sort_by("low")
        for i in bins["position"].unique().sort()
    )
    bin_ranges = [
        (feature_bins["low"].to_numpy(), feature_bins["high"].to_numpy())
        for feature_bins in bins_by_feature
    ]
    return TreeEnsemble.start(
        settings, classes[settings.target].combine_chunks().sort(), bin_ranges
    ).to_table(classes)


def count_level(
    settings: TreeParams, level: int, shard: pa.Table, model: pa.Table
) -> pa.Table:
    """Compute one shard's partial histograms for a level, returning only the non-empty cells."""
    ensemble = TreeEnsemble.from_table(settings, model)
    histograms = []
    for tree, bins, labels, weights in ensemble.samples(shard):
        cells, sums = ensemble.histogram(
            level, ensemble.reach(tree, bins, level), bins, labels, weights
        )
        histograms.append(
            pa.table(
                {
                    "tree": np.full(len(cells), tree, np.int32),
                    "cell": cells,
                    "weight": sums * 1.0,
                }
            )
        )
    counts = pa.concat_tables(histograms)
    key_columns = {name: pa.repeat(model[name][0], len(counts)) for name in settings.by}
    return pa.table(key_columns | {name: counts[name] for name in counts.column_names})


def split_level(
    settings: TreeParams, level: int, counts: pa.Table, model: pa.Table
) -> pa.Table:
    """Grow a group's trees by one level, using the histograms aggregated across its shards."""
    ensemble = TreeEnsemble.from_table(settings, model)
    sorted_counts = counts.sort_by("cell")
    tree_ids, cells, weights = (
        sorted_counts[name].to_numpy() for name in ("tree", "cell", "weight")
    )
    for tree in range(settings.n_trees + 1):
        ensemble.split(tree, level, cells[tree_ids == tree], weights[tree_ids == tree])
    return ensemble.to_table(model)


def classify(settings: TreeParams, shard: pa.Table, model: pa.Table) -> pa.Table:
    """Append the decision tree and random forest predictions; both are null if there is no model."""
    tree_preds = forest_preds = pa.nulls(len(shard), pa.string())
    if len(model) and len(shard):
        ensemble = TreeEnsemble.from_table(settings, model)
        bins = ensemble.bin(shard)
        tree_preds = ensemble.vote(range(1), bins)
        forest_preds = ensemble.vote(range(1, settings.n_trees + 1), bins)
    return shard.append_column("decision_tree", tree_preds).append_column(
        "random_forest", forest_preds
    )
