"""Boosted trees for many rows, with all settings and folds of a search trained in the same passes.

``SharedPassGBTClassifier`` grows the trees of MLlib's ``GBTClassifier``. Its rows are packed once: every feature becomes the
number of its bin, and several features share one small code. A pass over the rows counts them by code and adds up their
gradients, for all models at once; only these sums reach Spark's driver, which picks the splits. Models are MLlib's own.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.session import ensure_checkpoint_dir

CODE_BITS = 12       # features share a code up to this many bits, so that sums by code stay in a core's cache
BLOCK_ROWS = 1 << 18
QUANTILES = 10_000   # bins are cut from all values of a feature, or from so many quantiles if it has more than twice as many
UNIT = 2.0 ** 24     # gradients are whole numbers of 1/UNIT: their sums are exact in any order for up to 2**27 rows
CHECKPOINT_ROUNDS = 20
NO_FOLD = -1         # the fold that a model trained on all rows leaves out


@dataclass
class Bins:
    """Thresholds of every feature, and its place in the codes: ``(code, shift, bits)``."""
    thresholds: list[np.ndarray]
    places: list[tuple[int, int, int]] = field(default_factory=list)
    widths: list[int] = field(default_factory=list)  # bits of every code

    def __post_init__(self):
        for cuts in self.thresholds:
            bits = max(1, len(cuts).bit_length())
            if not self.widths or self.widths[-1] + bits > CODE_BITS:
                self.widths.append(0)
            self.places.append((len(self.widths) - 1, self.widths[-1], bits))
            self.widths[-1] += bits


@dataclass
class Tree:
    """A tree by levels. ``tests[level]`` holds ``(code, shift, mask, bin)`` per node: rows above the bin go right."""
    tests: list[list[tuple[int, int, int, int]]] = field(default_factory=list)
    splits: list[list[tuple[int, int, float] | None]] = field(default_factory=list)  # (feature, bin, gain)
    sums: list[np.ndarray] = field(default_factory=list)  # rows, gradients and their squares, per node
    values: np.ndarray | None = None

    def nodes(self, codes: np.ndarray) -> np.ndarray:
        """Each row's node at the level reached so far."""
        node = np.zeros(codes.shape[1], dtype=np.int32)
        for tests in self.tests:
            right = np.zeros(len(node), dtype=bool)
            for i, (code, shift, mask, cut) in enumerate(tests):
                if mask:
                    right |= (node == i) & (((codes[code] >> shift) & mask) > cut)
            node = 2 * node + right
        return node


def packed_objects(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator]) -> RDD:
    """What ``function`` makes of each partition's Arrow batches."""
    def pickled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for made in function(batches):
            yield pa.RecordBatch.from_pydict({"made": pa.array([pickle.dumps(made)], pa.binary())})

    return rows.mapInArrow(pickled, "made binary").rdd.map(lambda r: pickle.loads(r.made))


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The batch's ``x`` arrays, a row each."""
    x = batch.column("x").flatten().to_numpy(zero_copy_only=False)
    if batch.column("x").null_count or not np.isfinite(x).all():
        raise ValueError("features must be numbers, neither null nor infinite")
    return x.reshape(batch.num_rows, -1)


def merged_counts(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Different values of both and how often they occur; of very many values, evenly spaced quantiles with equal shares."""
    values, places = np.unique(np.concatenate([a[0], b[0]]), return_inverse=True)
    counts = np.bincount(places, np.concatenate([a[1], b[1]]))
    if len(values) > 2 * QUANTILES:
        upto = np.cumsum(counts)
        picked, shares = np.unique(np.searchsorted(upto, (np.arange(QUANTILES) + 0.5) * upto[-1] / QUANTILES), return_counts=True)
        values, counts = values[picked], shares * upto[-1] / QUANTILES
    return values, counts


def merged_features(a: list, b: list) -> list:
    return [merged_counts(x, y) for x, y in zip(a, b)]


def merged_folds(a: dict[int, list], b: dict[int, list]) -> dict[int, list]:
    return a | {fold: merged_features(a[fold], found) if fold in a else found for fold, found in b.items()}


def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[int, list]]:
    """Per fold and feature, the values of one partition with their counts."""
    def counted(waiting):
        x, folds = (np.concatenate(parts) for parts in zip(*waiting))
        return {int(fold): [np.unique(column, return_counts=True) for column in x[folds == fold].T] for fold in np.unique(folds)}

    found, waiting, rows = {}, [], 0
    for batch in batches:
        if batch.num_rows:
            waiting.append((matrix(batch), batch.column("fold").to_numpy()))
            rows += batch.num_rows
        if rows >= BLOCK_ROWS:
            found, waiting, rows = merged_folds(found, counted(waiting)), [], 0
    yield merged_folds(found, counted(waiting)) if waiting else found


def cut_points(values: np.ndarray, counts: np.ndarray, bins: int) -> np.ndarray:
    """At most ``bins - 1`` thresholds between different values, so that bins hold about equally many rows."""
    middles = (values[:-1] + values[1:]) / 2
    if len(middles) < bins:
        return middles
    upto = np.cumsum(counts)
    cuts, stride = [], upto[-1] / bins
    target = stride
    for i, middle in enumerate(middles):
        if abs(upto[i] - target) < abs(upto[i + 1] - target):
            cuts.append(middle)
            target += stride
    return np.array(cuts)


def fit_bins(rows: DataFrame, bins: int, left_out: set[int]) -> dict[int, Bins]:
    """Per fold left out, bins of the ``x`` arrays from the values of all other rows."""
    counts = packed_objects(rows, count_values).treeReduce(merged_folds)
    found = {}
    for fold in left_out:
        others = [features for f, features in sorted(counts.items()) if f != fold]
        if not others:
            raise ValueError("there are no rows to train on")
        found[fold] = Bins([cut_points(values, n, bins) for values, n in reduce(merged_features, others)])
    return found


def pack(batches: Iterator[pa.RecordBatch], bins: dict[int, Bins], models: int) -> Iterator[tuple]:
    """Blocks of rows: their number, codes per fold left out, labels as -1 and 1, folds, and a margin of 0 per model."""
    def block(i, waiting):
        labels, folds, *codes = (np.concatenate(parts, axis=-1) for parts in zip(*waiting))
        return (TaskContext.get().partitionId(), i), dict(zip(bins, codes)), labels, folds, np.zeros((models, len(labels)))

    waiting, rows, made = [], 0, 0
    for batch in batches:
        if batch.num_rows == 0:
            continue
        x, packed = matrix(batch), []
        for b in bins.values():
            codes = np.zeros((len(b.widths), batch.num_rows), dtype=np.uint16)
            for i, (cuts, (code, shift, _)) in enumerate(zip(b.thresholds, b.places)):
                codes[code] |= np.searchsorted(cuts, x[:, i]).astype(np.uint16) << shift
            packed.append(codes)
        waiting.append((2 * batch.column("y").to_numpy().astype(np.int8) - 1, batch.column("fold").to_numpy(), *packed))
        rows += batch.num_rows
        if rows >= BLOCK_ROWS:
            yield block(made, waiting)
            waiting, rows, made = [], 0, made + 1
    if rows:
        yield block(made, waiting)


def sums_by_bin(blocks: Iterator[tuple], bins: dict[int, Bins], growing: dict[int, Tree], left_out: list[int], rates: list[float],
                seed: int, round_no: int) -> Iterator[dict[int, np.ndarray]]:
    """Per growing tree: rows, gradients and squared gradients by node and bin, over one partition."""
    total: dict[int, np.ndarray] = {}
    for number, codes_by_fold, labels, folds, margins in blocks:
        for m, tree in growing.items():
            used = folds != left_out[m]
            if rates[m] < 1:
                used &= np.random.default_rng((seed, round_no, *number)).random(len(used)) < rates[m]
            kept, y = codes_by_fold[left_out[m]][:, used], labels[used].astype(float)
            gradients = y if round_no == 0 else 4 * y / (1 + np.exp(2 * y * margins[m, used]))
            places, widths = bins[left_out[m]].places, bins[left_out[m]].widths
            node, count = tree.nodes(kept), 2 ** len(tree.tests)
            weights = (None, np.rint(gradients * UNIT), gradients ** 2)
            by_code = []
            for code, bits in enumerate(widths):
                key = (node << bits) + kept[code]
                by_code.append(np.stack([np.bincount(key, w, count << bits) for w in weights]).astype(float))
            found = np.concatenate([by_code[code].reshape(3, count, -1, 1 << bits, 1 << shift).sum(axis=(2, 4))
                                    for code, shift, bits in places], axis=2)
            total[m] = total[m] + found if m in total else found
    yield total


def add_sums(a: dict[int, np.ndarray], b: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    return {m: a[m] + b[m] if m in a and m in b else a.get(m, b.get(m)) for m in a.keys() | b.keys()}


def grow(tree: Tree, sums: np.ndarray, bins: Bins, min_rows: int, min_gain: float, last: bool) -> None:
    """Add a level: per node the split that lowers the variance of the gradients most, the first of equal ones."""
    sizes = np.array([1 << bits for _, _, bits in bins.places])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    whole = sums[:, :, :sizes[0]].sum(axis=2)
    upto = np.cumsum(sums, axis=2)
    before = np.concatenate([np.zeros_like(whole)[:, :, None], upto], axis=2)[:, :, starts]
    left = upto - np.repeat(before, sizes, axis=2)
    right = whole[:, :, None] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - (whole[1] ** 2 / whole[0])[:, None]) / whole[0][:, None] / UNIT ** 2
    gain = np.where((left[0] >= min_rows) & (right[0] >= min_rows), gain, -np.inf)
    tests, splits, below = [], [], np.zeros((3, 2 * len(gain)))
    for node, best in enumerate(gain.argmax(axis=1)):
        if gain[node, best] > 0 and gain[node, best] >= min_gain:
            feature = int(np.searchsorted(starts, best, side="right")) - 1
            cut, (code, shift, bits) = int(best - starts[feature]), bins.places[feature]
            tests.append((code, shift, (1 << bits) - 1, cut))
            splits.append((feature, cut, float(gain[node, best])))
            below[:, 2 * node], below[:, 2 * node + 1] = left[:, node, best], right[:, node, best]
        else:
            tests.append((0, 0, 0, 0))
            splits.append(None)
            below[:, 2 * node] = whole[:, node]
    tree.sums.append(whole)
    tree.tests.append(tests)
    tree.splits.append(splits)
    if last:
        tree.sums.append(below)
        tree.values = below[1] / np.maximum(below[0], 1) / UNIT


def advance(block: tuple, trees: dict[int, Tree], steps: dict[int, float], left_out: list[int]) -> tuple:
    """The block with the trees' values added to its margins."""
    number, codes, labels, folds, margins = block
    margins = margins.copy()
    for m, tree in trees.items():
        margins[m] += steps[m] * tree.values[tree.nodes(codes[left_out[m]])]
    return number, codes, labels, folds, margins


def held_out_scores(block: tuple, left_out: list[int]) -> Iterator[tuple[int, float, int, int]]:
    """``(model, probability, rows, positives)`` of the rows that each model left out."""
    _, _, labels, folds, margins = block
    for m, fold in enumerate(left_out):
        held = folds == fold
        scores, places, counts = np.unique(1 / (1 + np.exp(-2 * margins[m, held])), return_inverse=True, return_counts=True)
        positives = np.bincount(places, labels[held] > 0, len(scores)).astype(int)
        yield from zip([m] * len(scores), scores.tolist(), counts.tolist(), positives.tolist())


def boost(dataset: DataFrame, settings: list[GBTClassifier], left_out: list[int], fold_col: str | None = None
          ) -> tuple[list[list[Tree]], dict[int, Bins], RDD]:
    """The trees of one model per setting, each trained without the rows of its fold; bins, and blocks with final margins."""
    ensure_checkpoint_dir(dataset.sparkSession)
    first = settings[0]
    rows = dataset.select(vector_to_array(first.getFeaturesCol()).alias("x"), F.col(first.getLabelCol()).cast("int").alias("y"),
                          (F.col(fold_col) if fold_col else F.lit(0)).cast("int").alias("fold"))
    bins, seed = fit_bins(rows, first.getMaxBins(), set(left_out)), first.getSeed() % 2 ** 63
    rates = [s.getSubsamplingRate() for s in settings]
    blocks = packed_objects(rows, partial(pack, bins=bins, models=len(settings))).persist(StorageLevel.MEMORY_AND_DISK)
    forests: list[list[Tree]] = [[] for _ in settings]
    for r in range(max(s.getMaxIter() for s in settings)):
        trees = {m: Tree() for m, s in enumerate(settings) if r < s.getMaxIter()}
        for level in range(max(settings[m].getMaxDepth() for m in trees)):
            growing = {m: t for m, t in trees.items() if level < settings[m].getMaxDepth()}
            sums = blocks.mapPartitions(partial(sums_by_bin, bins=bins, growing=growing, left_out=left_out, rates=rates, seed=seed,
                                                round_no=r)).reduce(add_sums)
            if level == 0 and r:
                previous.unpersist()
            for m, tree in growing.items():
                s = settings[m]
                grow(tree, sums[m], bins[left_out[m]], s.getMinInstancesPerNode(), s.getMinInfoGain(), level + 1 == s.getMaxDepth())
        for m, tree in trees.items():
            forests[m].append(tree)
        steps = {m: settings[m].getStepSize() if r else 1.0 for m in trees}
        previous = blocks
        blocks = previous.map(partial(advance, trees=trees, steps=steps, left_out=left_out)).persist(StorageLevel.MEMORY_AND_DISK)
        if r % CHECKPOINT_ROUNDS == CHECKPOINT_ROUNDS - 1:
            blocks.checkpoint()  # cuts the lineage that grows with every round
    return forests, bins, blocks


def saved_form(spark: SparkSession, setting: GBTClassifier, trees: list[Tree], bins: Bins) -> GBTClassificationModel:
    """MLlib's model of the trees."""
    uid, steps = setting.uid, [1.0] + [setting.getStepSize()] * (len(trees) - 1)
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    ml = jvm.org.apache.spark.ml

    def node(tree: Tree, level: int, i: int):
        rows, gradients, squares = (float(v) for v in tree.sums[level][:, i])
        gradients /= UNIT
        mean = gradients / max(rows, 1)
        variance = max(squares / max(rows, 1) - mean ** 2, 0.0)
        stats = gateway.new_array(gateway.jvm.double, 3)
        stats[0], stats[1], stats[2] = rows, gradients, squares
        held = jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator(stats, int(rows))
        split = tree.splits[level][i] if level < len(tree.splits) else None
        if split is None:
            return ml.tree.LeafNode(mean, variance, held)
        feature, cut, gain = split
        return ml.tree.InternalNode(mean, variance, gain, node(tree, level + 1, 2 * i), node(tree, level + 1, 2 * i + 1),
                                    ml.tree.ContinuousSplit(feature, float(bins.thresholds[feature][cut])), held)

    tree_class, features = ml.regression.DecisionTreeRegressionModel, len(bins.thresholds)
    tree_array, weights = gateway.new_array(tree_class, len(trees)), gateway.new_array(gateway.jvm.double, len(trees))
    for r, tree in enumerate(trees):
        tree_array[r], weights[r] = tree_class(f"{uid}_{r}", node(tree, 0, 0), features), float(steps[r])
    return setting._copyValues(GBTClassificationModel(ml.classification.GBTClassificationModel(uid, tree_array, weights, features)))


class SharedPassGBTClassifier(GBTClassifier):
    """MLlib's ``GBTClassifier``, trained on packed rows.

    Without row sampling its trees are MLlib's, up to rounding and to where bins are cut in tables of more than 10,000 rows: MLlib
    takes them from a sample, this class from all rows. Weights, validation rows, feature subsets and a minimum weight per node
    are left to MLlib.
    """

    def _fit(self, dataset: DataFrame) -> GBTClassificationModel:
        if not self.shares_passes():
            return super()._fit(dataset)
        (trees,), bins, blocks = boost(dataset, [self], [NO_FOLD])
        blocks.unpersist()
        return saved_form(dataset.sparkSession, self, trees, bins[NO_FOLD])

    def shares_passes(self) -> bool:
        return not (self.isSet("weightCol") or self.isSet("validationIndicatorCol") or self.getMinWeightFractionPerNode()
                    or self.getFeatureSubsetStrategy() != "all" or self.getMaxDepth() < 1 or self.getMaxBins() > 1 << CODE_BITS)


class SharedPassCrossValidator(CrossValidator):
    """MLlib's ``CrossValidator`` over a fold column, which trains the trees of all settings and folds in the same passes.

    The evaluator's ``evaluate_models`` scores all models at once, from ``(model, probability, rows, positives)``.
    """

    def _fit(self, dataset: DataFrame) -> CrossValidatorModel:
        estimator, folds = self.getEstimator(), self.getNumFolds()
        settings = [estimator.copy(params) for params in self.getEstimatorParamMaps()]
        if not self.getFoldCol() or self.getCollectSubModels() or not all(s.shares_passes() for s in settings) or len(
                {(s.getMaxBins(), s.getSeed(), s.getFeaturesCol(), s.getLabelCol()) for s in settings}) > 1:
            return super()._fit(dataset)
        # One model more per setting sees all rows, as the best of them is part of the result.
        runs = [(s, fold) for s in settings for fold in (*range(folds), NO_FOLD)]
        left_out = [fold for _, fold in runs]
        forests, bins, blocks = boost(dataset, [s for s, _ in runs], left_out, self.getFoldCol())
        scores = dataset.sparkSession.createDataFrame(blocks.flatMap(partial(held_out_scores, left_out=left_out)),
                                                      "model int, probability double, rows long, positives long", verifySchema=False)
        found = self.getEvaluator().evaluate_models(scores)
        blocks.unpersist()
        metrics = np.array([found.get(m, 0.0) for m, fold in enumerate(left_out) if fold != NO_FOLD]).reshape(-1, folds)
        means = metrics.mean(axis=1)
        best = int(means.argmax() if self.getEvaluator().isLargerBetter() else means.argmin())
        model = saved_form(dataset.sparkSession, settings[best], forests[best * (folds + 1) + folds], bins[NO_FOLD])
        return self._copyValues(CrossValidatorModel(model, means.tolist(), None, metrics.std(axis=1).tolist()))
