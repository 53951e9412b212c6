"""Connected components, ignoring the direction of the edges."""

import sys
from collections.abc import Iterator, Sequence
from itertools import count, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedeps.graph.edges import both_directions
from lakedeps.operators.skew import join_skewed
from lakedeps.scratch import materialize, materialize_with_metric

# Tasks carry this module's functions with them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task holds this many Arrow batches of edges at a time: a million edges by default.
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``group_name`` and ``group_size`` for each end of an edge."""
    return name_groups(component_labels(edges))


def component_labels(edges: DataFrame) -> DataFrame:
    """Each end of an edge as ``node``, with some node of its component as ``label``. Nodes are names or numbers.

    Each task collapses the edges that it holds, and nodes that different tasks gave different labels
    link those labels in a smaller graph. That shrinks by a constant factor or better each time, so the
    number of steps is logarithmic however long the chains are.
    """
    levels, kind = [], dict(edges.dtypes)["source"]
    for step in count(1):
        neighbourhoods = (
            both_directions(edges).drop("forward").hint("rebalance", "source")
        )
        local = materialize(
            neighbourhoods.mapInArrow(_contract, f"node {kind}, local_label {kind}")
        )
        labels = local.groupBy("node").agg(F.min("local_label").alias("label"))
        levels.append(labels)
        disputed = join_skewed(local, labels, "node").where("local_label != label")
        edges, size = materialize_with_metric(
            disputed.selectExpr("local_label AS source", "label AS target").distinct(),
            F.count(F.lit(1)),
            step,
        )
        if not size:
            return resolve_labels(levels)


def resolve_labels(levels: Sequence[DataFrame]) -> DataFrame:
    """Follow each ``node`` of the first level through the ``label`` that each later level gives its label."""
    labels = levels[-1]
    for level in reversed(levels[:-1]):
        relabelled = join_skewed(
            level, labels.selectExpr("node AS label", "label AS later"), "label", "left"
        )
        labels = relabelled.selectExpr("node", "coalesce(later, label) AS label")
    return labels


def name_groups(labels: DataFrame) -> DataFrame:
    """Replace each ``node``'s ``label`` by ``group_name``, the smallest node that shares it, and ``group_size``."""
    labels = materialize(labels)
    groups = labels.groupBy("label").agg(
        F.min("node").alias("group_name"), F.count("node").alias("group_size")
    )
    return join_skewed(labels, groups, "label").drop("label")


def min_component_labels(
    sources: np.ndarray, targets: np.ndarray, nodes: int
) -> np.ndarray:
    """For each of the nodes numbered from 0, the smallest that these edges connect it to. For use inside a task."""
    root = np.arange(nodes)
    while (root[sources] != root[targets]).any():
        np.minimum.at(
            root,
            np.maximum(root[sources], root[targets]),
            np.minimum(root[sources], root[targets]),
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node of a chunk of edges with the node of smallest hash that it is connected to there."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        ends = pa.concat_arrays(
            [batch[end] for end in ("source", "target") for batch in chunk]
        ).dictionary_encode()
        by_hash = np.argsort(
            pd.util.hash_array(
                ends.dictionary.to_numpy(zero_copy_only=False), categorize=False
            )
        )
        nodes = ends.dictionary.take(by_hash)
        sources, targets = np.argsort(by_hash)[ends.indices.to_numpy()].reshape(2, -1)
        root = min_component_labels(sources, targets, len(nodes))
        yield pa.RecordBatch.from_arrays(
            [nodes, nodes.take(root)], ["node", "local_label"]
        )
