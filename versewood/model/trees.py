"""Plain Python representation of a forest's trees, with conversion to and from MLlib.

MLlib has no public API to build a forest from nodes or to list a forest's nodes. Both conversions
therefore use its persistence format, which remains readable by later Spark versions.
Trees are only inspected here; scoring runs on the executors.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, greatest, lit

from versewood.model.forest import read_forest
from versewood.sources import files
from versewood.sources.small import to_arrow_table, collect_at_most

# Default node limit for a forest imported from a table.
MAX_NODES = 1_000_000

_MLLIB_PACKAGE = "org.apache.spark.ml.classification"
_MLLIB_TREES_SCHEMA = "treeID int, metadata string, weights double"
_MLLIB_NODES_SCHEMA = """
    treeID int,
    nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>,
        rawCount: bigint, gain: double, leftChild: int, rightChild: int,
        split: struct<
            featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>
"""


class Node(NamedTuple):
    """A decision tree node. Values <= the threshold go left; a leaf's child IDs are -1."""

    node_no: int
    split_bucket: int
    threshold: float
    left_no: int
    right_no: int
    gain: float
    class_counts: Sequence[float]

    @property
    def is_leaf(self) -> bool:
        return self.left_no < 0

    @property
    def weight(self) -> float:
        """Total weight of the training samples at this node."""
        return sum(self.class_counts)

    @property
    def shares(self) -> list[float]:
        """Fraction of the node's weight in each class."""
        weight = self.weight
        return [count / weight if weight else 0.0 for count in self.class_counts]

    @property
    def impurity(self) -> float:
        """Gini impurity."""
        return sum(fraction * (1 - fraction) for fraction in self.shares)

    @property
    def commonest_class(self) -> int:
        return self.class_counts.index(max(self.class_counts))


# A tree's nodes, keyed by node number. The root is node 0.
Tree = dict[int, Node]


def paths(tree: Tree) -> Iterator[tuple[Node, ...]]:
    """Yield the path from the root to each node, in preorder (parent, left, right)."""
    unvisited = dict(tree)
    stack = [((), 0)]
    while stack:
        ancestors, node_no = stack.pop()
        if node_no not in unvisited:
            raise ValueError(f"node {node_no} is missing or has two parents")
        node = unvisited.pop(node_no)
        path = (*ancestors, node)
        yield path
        if not node.is_leaf:
            stack += [(path, node.right_no), (path, node.left_no)]


def get_leaf_paths(tree: Tree) -> list[tuple[Node, ...]]:
    """Return the root-to-leaf paths, indexed by MLlib leaf index."""
    return [path for path in paths(tree) if path[-1].is_leaf]


def collect_trees(nodes_df: DataFrame, max_nodes: int = MAX_NODES) -> list[Tree]:
    """Collect rows of ``tree_no`` and the :class:`Node` fields into trees, ordered by number."""
    trees: dict[int, Tree] = defaultdict(dict)
    rows = collect_at_most(
        nodes_df.select("tree_no", *Node._fields), max_nodes, "nodes in the forest"
    )
    for tree_no, *fields in rows:
        node = Node(*fields)
        trees[tree_no][node.node_no] = node
    return [trees[tree_no] for tree_no in sorted(trees)]


def read_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``tree_no`` and the :class:`Node` fields from the forest saved in ``folder``."""
    split = col("nodeData.split")
    return spark.read.parquet(f"{folder}/data").select(
        col("treeID").alias("tree_no"),
        col("nodeData.id").alias("node_no"),
        split["featureIndex"].alias("split_bucket"),
        coalesce(get(split["leftCategoriesOrThreshold"], 0), lit(0.0)).alias(
            "threshold"
        ),
        col("nodeData.leftChild").alias("left_no"),
        col("nodeData.rightChild").alias("right_no"),
        greatest("nodeData.gain", lit(0.0)).alias("gain"),
        col("nodeData.impurityStats").alias("class_counts"),
    )


def from_mllib(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> list[Tree]:
    """Extract the trees of a fitted forest that is already in driver memory."""
    with files.temporary_folder(spark, "forest") as folder:
        forest.save(folder)
        return collect_trees(read_nodes(spark, folder), forest.totalNumNodes)


def to_mllib(
    spark: SparkSession,
    trees: Sequence[Tree],
    num_buckets: int,
    params: dict | None = None,
) -> RandomForestClassificationModel:
    """Build an MLlib forest from ``trees``. It scores in the JVM like any fitted forest.

    ``params`` holds the training hyperparameters, keyed by MLlib parameter name.
    """
    forest_metadata = _build_metadata(
        spark,
        "RandomForestClassificationModel",
        {**(params or {}), "impurity": "gini", "numTrees": len(trees)},
        numFeatures=num_buckets,
        numClasses=len(trees[0][0].class_counts),
        numTrees=len(trees),
    )
    tree_metadata = _build_metadata(
        spark, "DecisionTreeClassificationModel", {"impurity": "gini"}
    )
    tree_rows = [(tree_no, tree_metadata, 1.0) for tree_no in range(len(trees))]
    node_rows = [
        (tree_no, node)
        for tree_no, tree in enumerate(trees)
        for node in _to_mllib_nodes(tree)
    ]

    with files.temporary_folder(spark, "forest") as folder:
        files.create_file(spark, f"{folder}/metadata/part-0", forest_metadata.encode())
        _create_parquet(
            spark,
            f"{folder}/treesMetadata/part-0.parquet",
            tree_rows,
            _MLLIB_TREES_SCHEMA,
        )
        _create_parquet(
            spark, f"{folder}/data/part-0.parquet", node_rows, _MLLIB_NODES_SCHEMA
        )
        return read_forest(spark, folder)


def _to_mllib_nodes(tree: Tree) -> Iterator[tuple]:
    """Yield a tree's ``nodeData`` records, renumbered in preorder as MLlib requires."""
    nodes = [path[-1] for path in paths(tree)]
    preorder_ids = {node.node_no: index for index, node in enumerate(nodes)}
    for node in nodes:
        yield (
            preorder_ids[node.node_no],
            float(node.commonest_class),
            node.impurity,
            node.class_counts,
            int(node.weight),
            node.gain,
            preorder_ids.get(node.left_no, -1),
            preorder_ids.get(node.right_no, -1),
            (node.split_bucket, [] if node.is_leaf else [node.threshold], -1),
        )


def _build_metadata(
    spark: SparkSession, class_name: str, params: dict, **extra_metadata: int
) -> str:
    return json.dumps(
        {
            "class": f"{_MLLIB_PACKAGE}.{class_name}",
            "uid": f"{class_name}_{uuid.uuid4().hex[:12]}",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "paramMap": params,
            "defaultParamMap": {},
            **extra_metadata,
        }
    )


def _create_parquet(
    spark: SparkSession, path: str, rows: Iterable[tuple], schema: str
) -> None:
    buffer = pa.BufferOutputStream()
    pq.write_table(to_arrow_table(rows, schema), buffer)
    files.create_file(spark, path, buffer.getvalue().to_pybytes())
