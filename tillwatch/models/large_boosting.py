"""Gradient-boosted trees for datasets that are too large for MLlib.

MLlib caches every row as objects, once per model, and scans them all for each level of each tree. This module caches
the rows once, using one byte per feature, and a single job aggregates one tree level for every model trained on them.
The algorithm matches MLlib's: 32 quantile bins, a random feature subset at each node, a first tree fitted on the labels
and later trees on the gradient of the log loss. The random draws differ from MLlib's.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import count, islice
from threading import Lock

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import RDD, StorageLevel
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillwatch.models.large_forest import (
    compute_bin_edges,
    compute_class_weights,
    load_trees,
    save_trees,
)
from tillwatch.models.learners import WEIGHT, BoostedLearner, PlattCalibrator
from tillwatch.models.residuals import (
    FRAUD_UNIT,
    RegressionTreeBuilder,
    added_up,
    for_sending,
    summed,
    with_trees_added,
)
from tillwatch.models.splitting import Splitter
from tillwatch.models.trees import (
    LEAF,
    Ensemble,
    FlatTree,
    as_matrix,
    bin_rows,
    routes_of,
)
from tillwatch.models.vectors import NUMERIC_FEATURES
from tillwatch.operators.enrichment import LABEL
from tillwatch.operators.sampling import ClassCounts, class_weight
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.storage import materialize

logger = logging.getLogger(__name__)

# The driver holds the histograms of an entire level, so deeper trees use MLlib, which processes a level in batches.
MAX_DEPTH = 15
# After finishing a tree, a model pauses until the cached margins include it. Margins are updated when the model with
# the most remaining work finishes its tree, or after PASSES_PER_UPDATE passes. They are checkpointed every
# UPDATES_PER_CHECKPOINT updates.
PASSES_PER_UPDATE = 16
UPDATES_PER_CHECKPOINT = 32
# Above this many node histograms across all tasks, merge them in a shuffle before collecting them to the driver.
MAX_COLLECTED_NODES = 10_000

_BATCHES_PER_BLOCK = 6
_MIN_ROWS_PER_TASK = 150_000
_MAX_ROWS_PER_TASK = FRAUD_UNIT // 8
_CALIBRATION_SCHEMA = "slope double, intercept double"


@dataclass(frozen=True, eq=False)
class LargeBoostedModel:
    """Fitted boosted trees and their calibrator. ``gains`` holds each tree's split gains by feature."""

    ensemble: Ensemble
    gains: Sequence[np.ndarray]
    scaling: PlattCalibrator

    def probability(self, features: Column) -> Column:
        """Return the fraud probability for a feature array column."""
        return self.scaling.probability(self.ensemble.total(features))

    def feature_shares(self) -> np.ndarray:
        """Return feature importances as fractions of the total gain across all trees."""
        gains = np.sum(self.gains, axis=0)
        return gains / (gains.sum() or 1)

    def save(self, location: str) -> None:
        """Save the model to a new directory."""
        save_trees(self.ensemble, self.gains, location)
        create_literal_df(
            SparkSession.active(), [tuple(self.scaling)], _CALIBRATION_SCHEMA
        ).write.parquet(f"{location}/scaling")

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> LargeBoostedModel:
        """Load a saved model."""
        return cls(
            *load_trees(spark, location),
            PlattCalibrator(*spark.read.parquet(f"{location}/scaling").first()),
        )


@dataclass(frozen=True)
class WarmStartLearner(BoostedLearner):
    """Warm-starts from ``grown``, a model trained with the same rows and parameters but a different tree count."""

    grown: LargeBoostedModel = field(kw_only=True)


class _BoostingState:
    """Training state of one model. ``lacking`` holds the finished trees not yet included in the cached margins.

    Residuals change little between trees, so one root's histograms usually predict the next root's split. While hits
    outnumber misses, a tree's first pass speculatively aggregates both sides of the predicted split. Their total
    determines the actual split, and on a hit they also provide the second level. The resulting tree is unaffected.
    """

    def __init__(
        self, learner: BoostedLearner, num_features: int, weights: tuple[float, float]
    ) -> None:
        subset_size = math.ceil(learner.feature_share * num_features)
        self._learner = learner
        self._rules = Splitter(
            num_features, subset_size, learner.depth, learner.min_leaf_rows, weights
        )
        self.trees, self.gains = [], []
        if isinstance(learner, WarmStartLearner):
            self.trees += learner.grown.ensemble.trees[: learner.trees]
            self.gains += learner.grown.gains[: learner.trees]
        self.lacking, self.growing = list(self.trees), RegressionTreeBuilder(
            self._rules, len(self.trees)
        )
        self._expected_split = None
        self._hits_less_misses = 0

    def is_done(self) -> bool:
        return len(self.trees) == self._learner.trees

    def levels_left(self) -> int:
        return (self._learner.trees - len(self.trees)) * self._learner.depth

    def request(self) -> tuple[FlatTree, tuple]:
        """Return the tree that routes rows to the next nodes to aggregate, and this model's settings for ``summed``."""
        tree = self.growing.places()
        num_nodes = len(self.growing.waiting)
        if (
            not tree.depth
            and self._hits_less_misses > 0
            and self._expected_split[1] != LEAF
        ):
            feature, last_bin = self._expected_split
            tree = FlatTree.of(
                *np.array(
                    [[feature, 0, 0], [last_bin, LEAF, LEAF], [-1, 0, 1]], np.int32
                )
            )
            num_nodes = 2
        return tree, (num_nodes, not tree.depth, not self.trees, self._rules.weights)

    def _split_root(self, histograms: np.ndarray) -> None:
        root_histograms = histograms.sum(axis=1, keepdims=True)
        self.growing.deepen(root_histograms)
        if self._expected_split is not None:
            is_hit = self.growing.root_split() == self._expected_split
            self._hits_less_misses += 1 if is_hit else -1
            if is_hit and histograms.shape[1] == 2 and len(self.growing.waiting):
                self.growing.deepen(histograms[:, self.growing.waiting])
        # The first tree is fitted on the labels, so it is a poor predictor of splits on the residuals.
        if self.trees:
            next_builder = RegressionTreeBuilder(self._rules, len(self.trees) + 1)
            next_builder.deepen(root_histograms)
            self._expected_split = next_builder.root_split()

    def advance(self, histograms: np.ndarray) -> None:
        if self.growing.root_split()[1] == LEAF:
            self._split_root(histograms)
        else:
            self.growing.deepen(histograms)
        if not len(self.growing.waiting):
            self.trees.append(
                self.growing.scaled(self._learner.learning_rate if self.trees else 1)
            )
            self.lacking.append(self.trees[-1])
            self.gains.append(self.growing.gains)
            self.growing = RegressionTreeBuilder(self._rules, len(self.trees))


def _build_blocks(
    df: DataFrame, bin_edges: Sequence[np.ndarray], models: int, row_count: int
) -> RDD:
    """Pack rows into blocks of feature-major bins, labels and per-model margins, with non-fraud rows first."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = bin_rows(as_matrix(batch[0]), bin_edges), batch[1].to_numpy()
            yield pa.record_batch(
                [[column.tobytes()] for column in columns], ["bins", "labels"]
            )

    def merge_batches(batches: Iterator[Row]) -> Iterator[tuple]:
        while block_batches := list(islice(batches, _BATCHES_PER_BLOCK)):
            bins, labels = (
                np.frombuffer(b"".join(column), np.uint8)
                for column in zip(*block_batches)
            )
            label_order = labels.argsort(kind="stable")
            columns = bins.reshape(len(labels), -1).take(label_order, axis=0).T.copy()
            yield columns, labels[label_order], dict.fromkeys(
                range(models), np.zeros(len(labels))
            )

    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        row_count * models / _MIN_ROWS_PER_TASK,
    )
    serialized_df = df.select("numbers", F.col(LABEL).cast("tinyint")).mapInArrow(
        serialize_batches, "bins binary, labels binary"
    )
    return serialized_df.repartition(
        math.ceil(max(num_partitions, row_count / _MAX_ROWS_PER_TASK))
    ).rdd.mapPartitions(merge_batches)


def _deepen(blocks: RDD, boosters: dict[int, _BoostingState]) -> None:
    """Add one or two levels to each model's current tree in a single pass. The margins must be up to date."""
    trees, requests = [], {}
    for model_id, booster in boosters.items():
        tree, requests[model_id] = booster.request()
        trees.append(tree)
    histograms_rdd = blocks.mapPartitions(
        partial(summed, routes_of(trees), requests)
    ).mapPartitions(for_sending)
    if (
        sum(num_nodes for num_nodes, *_ in requests.values())
        * blocks.getNumPartitions()
        > MAX_COLLECTED_NODES
    ):
        partitioned_rdd = histograms_rdd.partitionBy(
            min(len(boosters), blocks.getNumPartitions())
        )
        histograms_rdd = partitioned_rdd.mapPartitions(added_up).mapPartitions(
            for_sending
        )
    histograms_by_model = dict(added_up(histograms_rdd.collect()))
    for model_id, booster in boosters.items():
        booster.advance(histograms_by_model.pop(model_id))


def _update_margins(blocks: RDD, boosters: dict[int, _BoostingState]) -> RDD:
    """Return the blocks with margins that include every finished tree of the given models."""
    routes = routes_of(
        [tree for booster in boosters.values() for tree in booster.lacking]
    )
    new_tree_counts = {
        model_id: len(booster.lacking) for model_id, booster in boosters.items()
    }
    for booster in boosters.values():
        booster.lacking = []
    return blocks.map(partial(with_trees_added, routes, new_tree_counts))


def _get_cached_margins(blocks: RDD, model_id: int) -> DataFrame:
    """Materialize each row's label and ``margin`` for the given model."""

    def deserialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for labels, margins in zip(*batch.to_pydict().values()):
                yield pa.record_batch(
                    [np.frombuffer(labels, np.int8), np.frombuffer(margins)],
                    [LABEL, "margin"],
                )

    serialized_rdd = blocks.map(
        lambda block: (block[1].tobytes(), block[2][model_id].tobytes())
    )
    margins_df = serialized_rdd.toDF("labels binary, margins binary").mapInArrow(
        deserialize_batches, f"{LABEL} tinyint, margin double"
    )
    return materialize(margins_df, "margins")


def _grow(blocks: RDD, boosters: dict[int, _BoostingState]) -> dict[int, DataFrame]:
    """Train all models to completion and return each model's margins on the training rows."""
    cached_rdds, margins_by_model = [], {}
    try:
        for update_count in count(1):
            for model_id in [
                model_id for model_id, booster in boosters.items() if booster.is_done()
            ]:
                margins_by_model[model_id] = _get_cached_margins(
                    _update_margins(blocks, {model_id: boosters.pop(model_id)}),
                    model_id,
                )
            if not boosters:
                return margins_by_model
            blocks = _update_margins(blocks, boosters).persist(
                StorageLevel.MEMORY_AND_DISK_DESER
            )
            cached_rdds.append(blocks)
            if update_count % UPDATES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            slowest_booster = max(boosters.values(), key=_BoostingState.levels_left)
            for _ in range(PASSES_PER_UPDATE):
                _deepen(
                    blocks,
                    {
                        model_id: booster
                        for model_id, booster in boosters.items()
                        if not booster.lacking
                    },
                )
                if slowest_booster.lacking:
                    break
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


class BoostedGroupTrainer:
    """Fits boosted models in shared passes over one DataFrame with ``id``, label and ``feature_numbers`` columns."""

    def __init__(
        self,
        vectors_df: DataFrame,
        learners: Sequence[BoostedLearner],
        class_counts: ClassCounts,
    ) -> None:
        self._vectors = vectors_df
        self._sizes = class_counts
        self._waiting = list(dict.fromkeys(learners))
        self._grown = {}
        self._lock = Lock()

    def _grow(self, learners: Sequence[BoostedLearner]) -> None:
        spark = self._vectors.sparkSession
        row_count = self._sizes.innocents + self._sizes.frauds
        train_df = self._vectors.select(
            "id", LABEL, F.col(NUMERIC_FEATURES).alias("numbers")
        )
        bin_edges = compute_bin_edges(train_df, row_count)
        class_weights = {
            weighting: compute_class_weights(spark, weighting, self._sizes)
            for weighting in {learner.weighting for learner in learners}
        }
        boosters = [
            _BoostingState(learner, len(bin_edges), class_weights[learner.weighting])
            for learner in learners
        ]
        margins_by_model = _grow(
            _build_blocks(train_df, bin_edges, len(boosters), row_count),
            dict(enumerate(boosters)),
        )
        for model_id, booster in enumerate(boosters):
            self._grown[learners[model_id]] = (
                Ensemble(bin_edges, booster.trees),
                booster.gains,
                margins_by_model[model_id],
            )

    def fit(self, learner: BoostedLearner) -> LargeBoostedModel:
        """Return the fitted model for ``learner``. Thread-safe. If joint training fails, models are retried individually."""
        with self._lock:
            pending_learners, self._waiting = self._waiting, []
            if len(pending_learners) > 1:
                try:
                    self._grow(pending_learners)
                except (PySparkException, Py4JJavaError) as error:
                    logger.warning(
                        "Growing the models together failed, so each is tried alone: %s",
                        error,
                    )
            if learner not in self._grown:
                self._grow([learner])
        ensemble, gains, margins_df = self._grown[learner]
        weighted_df = margins_df.withColumn(
            WEIGHT, class_weight(learner.weighting, self._sizes)
        )
        return LargeBoostedModel(
            ensemble, gains, PlattCalibrator.fit(weighted_df, F.col("margin"))
        )
