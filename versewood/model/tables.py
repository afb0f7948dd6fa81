"""Import and export classifiers as two tables, ``saved_models`` and ``model_nodes``."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    count_distinct,
    format_string,
    lit,
    size,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from versewood.concurrency import map_concurrently
from versewood.errors import ModelLoadError, SizeLimitError
from versewood.model import stages
from versewood.model.classifier import Classifier
from versewood.model.trees import (
    MAX_NODES,
    Tree,
    collect_trees,
    paths,
    read_nodes,
    to_mllib,
)
from versewood.settings import LABEL_COLUMN, TEXT_COLUMN, Settings
from versewood.sources.files import new_work_dir
from versewood.sources.small import create_small_dataframe
from versewood.sources.tables import SCHEMAS, read_table

logger = logging.getLogger(__name__)

CURRENT = "current"
PREVIOUS = "previous"

NOT_SAVED = "it is not among the saved models"
_NO_GENRES = "it has no genres"
_MISSING_WEIGHTS = "it has %d of %d weights"
_MISSING_TREES = "it has %d of %d trees"


@dataclass(frozen=True)
class ModelTables:
    """Named classifiers, stored as one row of genres and IDF weights each and one row per node.

    A loaded model is collected to the driver and shipped with every scoring task. Models with
    more than ``max_nodes`` nodes fail to load.
    """

    saved_models: DataFrame
    model_nodes: DataFrame
    max_nodes: int = MAX_NODES

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, max_nodes: int = MAX_NODES
    ) -> ModelTables:
        """Read both tables from ``data_dir``."""
        tables = (
            read_table(spark, data_dir, name)
            for name in ("saved_models", "model_nodes")
        )
        return cls(*tables, max_nodes)

    def write(self, data_dir: str) -> None:
        """Write both tables to ``data_dir``. They must not already exist."""
        self.saved_models.write.parquet(f"{data_dir}/saved_models.parquet")
        self.model_nodes.write.parquet(f"{data_dir}/model_nodes.parquet")

    @classmethod
    def export(
        cls,
        spark: SparkSession,
        model: Classifier,
        name: str,
        saved_at: datetime,
        folder: str | None = None,
    ) -> ModelTables:
        """Export ``model`` as table rows. The format assumes default tokenization and stop words.

        Nodes are read, with no size limit, from a copy of the forest saved to a new ``folder``.
        """
        idf = model.idf()
        metadata = (name, saved_at, len(idf), model.num_trees, model.labels, idf)
        folder = folder or new_work_dir(spark, "forest")
        model.forest.save(folder)
        nodes_df = read_nodes(spark, folder).withColumn("model_name", lit(name))
        return cls(
            create_small_dataframe(spark, [metadata], SCHEMAS["saved_models"]),
            nodes_df.to(StructType.fromDDL(SCHEMAS["model_nodes"])),
        )

    def flaws(self) -> DataFrame:
        """Return each saved ``model_name`` with the reason it is incomplete (``flaw``), or null."""
        tree_counts = self.model_nodes.groupBy("model_name").agg(
            count_distinct("tree_no").alias("n")
        )
        num_weights = size("idf")
        num_trees = zeroifnull("n")
        validation_error = (
            when(size("genres") == 0, _NO_GENRES)
            .when(
                num_weights != col("num_features"),
                format_string(_MISSING_WEIGHTS, num_weights, "num_features"),
            )
            .when(
                ~col("n").eqNullSafe(col("num_trees")),
                format_string(_MISSING_TREES, num_trees, "num_trees"),
            )
        )
        joined_df = self.saved_models.join(tree_counts, "model_name", "left")
        return joined_df.select("model_name", validation_error.alias("flaw"))

    def nodes(self, name: str) -> DataFrame:
        """Return the node rows of one model."""
        return self.model_nodes.filter(col("model_name") == name)

    def saved_at(self, name: str) -> Column:
        """Return the model's save timestamp as a literal column."""
        return lit(self._header(name).saved_at.isoformat()).cast("timestamp_ntz")

    def idf(self, name: str) -> list[float]:
        """Return the model's IDF weight for each hash bucket."""
        return self._header(name).idf

    def load(self, name: str) -> Classifier:
        """Build a classifier from the rows of one model.

        Raises:
            ModelLoadError: The model does not exist, or is missing genres, weights, trees or nodes.
        """
        metadata, trees = self._parts(name)
        pipeline = PipelineModel(
            [
                *stages.build_term_count_stages(
                    TEXT_COLUMN, Settings(num_buckets=metadata.num_features)
                ),
                stages.build_idf_transformer(metadata.idf),
                stages.build_label_indexer(LABEL_COLUMN, metadata.genres),
                to_mllib(self.saved_models.sparkSession, trees, metadata.num_features),
            ]
        )
        return Classifier(pipeline, trees)

    def load_each(self, names: Sequence[str]) -> dict[str, Classifier]:
        """Load the named models concurrently. All of them must be complete."""
        spark = self.saved_models.sparkSession
        return dict(zip(names, map_concurrently(spark, self.load, names)))

    def load_complete(
        self, requested_df: DataFrame | None = None
    ) -> dict[str, Classifier]:
        """Load all valid models, optionally filtered by ``model_name`` in ``requested_df``."""
        complete_df = self.flaws().filter(col("flaw").isNull())
        if requested_df is not None:
            complete_df = complete_df.join(
                requested_df.select("model_name").distinct(), "model_name", "semi"
            )
        spark = self.saved_models.sparkSession
        names = sorted(dict(complete_df.collect()))
        models = map_concurrently(spark, self._try_load, names)
        return {name: model for name, model in zip(names, models) if model}

    def _try_load(self, name: str) -> Classifier | None:
        try:
            return self.load(name)
        except ModelLoadError as exc:
            logger.warning("%s", exc)
            return None

    def _parts(self, name: str) -> tuple[Row, list[Tree]]:
        metadata = self._header(name)
        try:
            trees = collect_trees(self.nodes(name), self.max_nodes)
            _validate_forest(metadata, trees)
        except (SizeLimitError, ValueError) as exc:
            raise ModelLoadError(name, str(exc)) from exc
        return metadata, trees

    def _header(self, name: str) -> Row:
        metadata = self.saved_models.filter(col("model_name") == name).first()
        if metadata is None:
            raise ModelLoadError(name, NOT_SAVED)
        if not metadata.genres:
            raise ModelLoadError(name, _NO_GENRES)
        if len(metadata.idf) != metadata.num_features:
            raise ModelLoadError(
                name, _MISSING_WEIGHTS % (len(metadata.idf), metadata.num_features)
            )
        return metadata


def _validate_forest(metadata: Row, trees: Sequence[Tree]) -> None:
    if not trees or len(trees) != metadata.num_trees:
        raise ValueError(_MISSING_TREES % (len(trees), metadata.num_trees))
    num_classes = len(metadata.genres) + 1
    num_buckets = metadata.num_features
    for tree in trees:
        for *_, node in paths(tree):
            if len(node.class_counts) != num_classes:
                raise ValueError(
                    f"node {node.node_no} does not count {num_classes} classes"
                )
            if not node.is_leaf and not 0 <= node.split_bucket < num_buckets:
                raise ValueError(
                    f"node {node.node_no} tests a bucket that does not exist"
                )
