"""Gradient-boosted tree classifier for candidate PII spans, with per-kind score thresholds."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    get,
    inline,
    isnotnull,
    lit,
    xxhash64,
)

from lapsewatch.llm.frames import hash_bucket, checkpoint_and_release
from lapsewatch.llm.pii_candidates import KINDS, Span, find_candidate_spans, features
from lapsewatch.session import new_work_dir_path, configure_worker_pythonpath

_CANDIDATES_SCHEMA = (
    "array<struct<kind: string, label: double, features: array<double>>>"
)


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted MLlib model flattened into node arrays, so it can run inside a Python UDF.

    Both child pointers of a leaf point to the leaf itself, and its value is already multiplied
    by the tree weight.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of the feature matrix."""
        nodes = np.tile(self.roots, (len(feature_matrix), 1))
        while (self.left[nodes] != nodes).any():
            goes_left = (
                np.take_along_axis(feature_matrix, self.feature[nodes], 1)
                <= self.threshold[nodes]
            )
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return 1 / (1 + np.exp(-2 * self.value[nodes].sum(axis=1)))


@dataclass(frozen=True)
class PiiDetector:
    """A tree ensemble and, for each kind, the minimum score to classify a candidate as PII."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]

    def accepted(self, text: str, spans: Sequence[Span]) -> dict[Span, float]:
        """Return the spans that meet the threshold for their kind, mapped to their scores."""
        scores = self.trees.probabilities(
            np.array([features(text, s) for s in spans], float)
        )
        scored_spans = zip(spans, scores.tolist(), strict=True)
        return {
            span: score
            for span, score in scored_spans
            if score >= self.thresholds[span.kind]
        }


def fit_detector(
    examples: DataFrame,
    min_precision: float = 0.98,
    max_examples: int = 50_000,
    n_trees: int = 20,
) -> PiiDetector:
    """Train a detector on sentences (``text``) with all PII annotated (``spans``).

    At most ``max_examples`` sentences are sampled by hash. A candidate is labeled positive if it
    exactly matches an annotated span. A quarter of the sentences is held out to calibrate the
    thresholds: each is the lowest score, at least 0.5, at which its kind achieves
    ``min_precision`` on the holdout set. A kind that never achieves it is detected only by the
    strict patterns.
    """
    spark = examples.sparkSession
    configure_worker_pythonpath(spark)
    candidates = checkpoint_and_release(
        examples.where(isnotnull("text"))
        .orderBy(xxhash64("text"))
        .limit(max_examples)
        .repartition(min(spark.sparkContext.defaultParallelism, 4))
        .select(
            (hash_bucket(4, "text") == 0).alias("held_out"),
            inline(arrow_udf(_label_candidates, _CANDIDATES_SCHEMA)("text", "spans")),
        )
    )
    train_df = candidates.where(~col("held_out")).withColumn(
        "features", array_to_vector("features")
    )
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=6, stepSize=0.3, minInstancesPerNode=3, seed=42
    )
    trees = flatten_trees(spark, classifier.fit(train_df))

    holdout = candidates.where("held_out").toArrow().to_pandas()
    holdout["score"] = trees.probabilities(np.stack(holdout["features"]))
    thresholds = dict.fromkeys(KINDS, float("inf"))
    for kind, predictions in holdout[holdout["score"] >= 0.5].groupby("kind"):
        cumulative = (
            predictions.groupby("score")["label"]
            .agg(["sum", "count"])
            .iloc[::-1]
            .cumsum()
        )
        valid_cutoffs = cumulative.index[
            cumulative["sum"] >= min_precision * cumulative["count"]
        ]
        if len(valid_cutoffs):
            # Use the midpoint to the next lower score, so the lowest accepted score has a margin.
            next_lower = max(
                cumulative.index[cumulative.index < valid_cutoffs.min()], default=0.5
            )
            thresholds[kind] = (valid_cutoffs.min() + next_lower) / 2
    return PiiDetector(trees, thresholds)


def flatten_trees(spark: SparkSession, model: GBTClassificationModel) -> BoostedTrees:
    """Convert a model to flat arrays by saving it and reading MLlib's Parquet node table."""
    model_path = new_work_dir_path(spark, "pii-model")
    model.save(model_path)
    nodes_df = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    threshold = coalesce(get("split.leftCategoriesOrThreshold", 0), lit(0.0))
    nodes = nodes_df.select(
        "treeID",
        "id",
        "split.featureIndex",
        threshold,
        "leftChild",
        "rightChild",
        "prediction",
    ).toArrow()
    sorted_nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
    tree_id, node_id, feature, threshold, left, right, value = (
        c.to_numpy() for c in sorted_nodes.columns
    )
    roots = np.flatnonzero(node_id == 0)
    return BoostedTrees(
        roots,
        np.maximum(feature, 0),
        threshold,
        roots[tree_id] + np.where(left < 0, node_id, left),
        roots[tree_id] + np.where(right < 0, node_id, right),
        value * np.array(model.treeWeights)[tree_id],
    )


def _label_candidates(texts: pa.Array, marked: pa.Array) -> pa.Array:
    def label_text(text: str, spans: list[dict] | None) -> list[tuple]:
        ground_truth = {Span(**span) for span in spans or ()}
        return [
            (
                span.kind,
                float(span in ground_truth),
                list(map(float, features(text, span))),
            )
            for span in sorted(set(find_candidate_spans(text)))
        ]

    fields = {
        "kind": pa.string(),
        "label": pa.float64(),
        "features": pa.list_(pa.float64()),
    }
    return pa.array(
        map(label_text, texts.to_pylist(), marked.to_pylist()),
        pa.list_(pa.struct(fields)),
    )
