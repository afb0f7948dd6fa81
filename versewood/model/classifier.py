"""A trained classifier that scores batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import (
    ElementwiseProduct,
    HashingTF,
    IDFModel,
    RegexTokenizer,
    StopWordsRemover,
    StringIndexerModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit, map_from_arrays

from versewood.functions.text import null_to_empty
from versewood.functions.vectors import array_argmax
from versewood.model.batch_counts import count_in_batches
from versewood.model.batch_votes import vote_in_batches
from versewood.model.stages import TERM_COUNTS, TERMS, apply_stages
from versewood.model.trees import Tree, from_mllib, to_mllib
from versewood.settings import TEXT_COLUMN

_FEATURES = "_features"
_VOTES = "_votes"
_LEAVES = "_leaves"


class Classifier:
    """A fitted pipeline of tokenizer, stop word remover, hashing, IDF, label indexer and forest.

    Scoring is a projection in the JVM and needs no shuffle, Python worker or label column.
    With ``in_batches``, Python workers count the terms, which is faster on large tables and gives
    identical results.

    Attributes:
        pipeline: The stages as persisted. Their configured column names are ignored.
        labels: The K labels known to the forest, ordered by class index.
            Class K is reserved for unknown labels.
        num_trees: The number of trees in the forest.
        num_votes: The number of voting trees. Excludes trees with an empty bootstrap sample,
            which can occur with very few training rows.
    """

    def __init__(self, pipeline: PipelineModel, trees: Sequence[Tree] | None = None):
        self.pipeline = pipeline
        self.tokenizer = self._stage(RegexTokenizer)
        self.stop_word_remover = self._stage(StopWordsRemover)
        self.term_hasher = self._stage(HashingTF)
        self.weighting = self._stage(IDFModel, ElementwiseProduct)
        self.forest = self._stage(RandomForestClassificationModel)
        self.labels: list[str] = list(self._stage(StringIndexerModel).labels)
        self.num_trees: int = self.forest.getNumTrees
        zero_vector = Vectors.sparse(self.forest.numFeatures, [], [])
        self.num_votes: int = round(sum(self.forest.predictRaw(zero_vector)))
        self._counting = [self.tokenizer, self.stop_word_remover, self.term_hasher]
        self._trees = trees

    def _stage(self, *stage_types: type) -> Transformer:
        for stage in self.pipeline.stages:
            if isinstance(stage, stage_types):
                return stage
        raise ValueError(f"it has no {stage_types[0].__name__} stage")

    def idf(self) -> list[float]:
        """Return the IDF weight of each bucket."""
        is_idf_model = isinstance(self.weighting, IDFModel)
        weights = self.weighting.idf if is_idf_model else self.weighting.getScalingVec()
        return weights.toArray().tolist()

    def trees(self, spark: SparkSession) -> Sequence[Tree]:
        """Return the forest's trees for inspection."""
        if self._trees is None:
            self._trees = from_mllib(spark, self.forest)
        return self._trees

    def with_trees(self, spark: SparkSession, trees: Sequence[Tree]) -> Classifier:
        """Return a copy of this classifier that uses ``trees``, such as its own first N trees."""
        forest = to_mllib(spark, trees, self.forest.numFeatures)
        stages = [
            forest if stage is self.forest else stage for stage in self.pipeline.stages
        ]
        return Classifier(PipelineModel(stages), trees)

    def counts_like(self, other: Classifier) -> bool:
        """Return whether both classifiers produce the same term counts and can share them."""
        return self._counting_rules() == other._counting_rules()

    def _counting_rules(self) -> list[dict]:
        return [
            {
                param.name: value
                for param, value in stage.extractParamMap().items()
                if not param.name.endswith("Col")
            }
            for stage in self._counting
        ]

    def with_terms(self, df: DataFrame, text: str = TEXT_COLUMN) -> DataFrame:
        """Add ``terms`` using this model's tokenizer and stop word remover."""
        return apply_stages(
            df, [self.tokenizer, self.stop_word_remover], null_to_empty(text), TERMS
        )

    def with_term_counts(
        self, df: DataFrame, text: str = TEXT_COLUMN, in_batches: bool = False
    ) -> DataFrame:
        """Add ``term_counts`` using this model's stages. Null text is treated as empty."""
        count_terms = count_in_batches if in_batches else apply_stages
        return count_terms(df, self._counting, null_to_empty(text), TERM_COUNTS)

    def score(
        self, df: DataFrame, text: str = TEXT_COLUMN, in_batches: bool = False
    ) -> DataFrame:
        """Add ``term_counts`` and the columns of :meth:`score_counts` to every row."""
        return self.score_counts(self.with_term_counts(df, text, in_batches))

    def score_counts(self, df: DataFrame, in_batches: bool = False) -> DataFrame:
        """Score rows that have ``term_counts``. Spark prunes any added columns that are unused.

        * ``votes``: the sum of leaf probabilities per class, including the unknown class.
        * ``distribution``: a map from label to probability, its fraction of the total votes.
        * ``predicted``: the label with the most votes; ties go to the lowest class index.
        * ``leaves``: per tree, the left-to-right index of the leaf that the row reaches.

        With ``in_batches``, Python workers compute the same votes. The trees must first be
        extracted from MLlib, so this is worthwhile for shallow trees and far more rows than nodes.
        """
        votes = col(_VOTES)
        output_cols = {
            "votes": votes,
            "distribution": self._distribution(votes),
            "predicted": self.winner(votes),
            "leaves": vector_to_array(_LEAVES).cast("array<int>"),
        }
        features_df = apply_stages(df, [self.weighting], col(TERM_COUNTS), _FEATURES)
        votes_df = self._vote(features_df)
        if in_batches:
            trees = self.trees(df.sparkSession)
            votes_df = votes_df.withColumn(
                _VOTES, vote_in_batches(trees, self.idf(), TERM_COUNTS)
            )
        return votes_df.withColumns(output_cols).drop(_FEATURES, _VOTES, _LEAVES)

    def with_distribution(
        self,
        df: DataFrame,
        text: str = TEXT_COLUMN,
        output: str = "distribution",
        in_batches: bool = False,
    ) -> DataFrame:
        """Add only the label-to-probability map, as column ``output``."""
        count_terms = count_in_batches if in_batches else apply_stages
        counts_df = count_terms(df, self._counting, null_to_empty(text), _FEATURES)
        features_df = apply_stages(
            counts_df, [self.weighting], col(_FEATURES), _FEATURES
        )
        votes_df = self._vote(features_df).withColumn(
            output, self._distribution(col(_VOTES))
        )
        return votes_df.drop(_FEATURES, _VOTES, _LEAVES)

    def _vote(self, features_df: DataFrame) -> DataFrame:
        forest = self.forest
        param_map = {
            forest.featuresCol: _FEATURES,
            forest.rawPredictionCol: _VOTES,
            forest.leafCol: _LEAVES,
            forest.probabilityCol: "",
            forest.predictionCol: "",
        }
        return forest.transform(features_df, param_map).withColumn(
            _VOTES, vector_to_array(_VOTES)
        )

    def _distribution(self, votes: Column) -> Column:
        # Unrolled because `transform` would disable whole-stage code generation for scoring.
        probabilities = [
            votes[index] / self.num_votes for index in range(len(self.labels))
        ]
        return map_from_arrays(lit(self.labels), array(probabilities))

    def winner(self, votes: Column) -> Column:
        """Return the label with the most ``votes``, breaking ties by lowest class index."""
        return get(lit(self.labels), array_argmax(F.slice(votes, 1, len(self.labels))))

    def knows(self, label: str) -> Column:
        """Return whether the value in column ``label`` is one the model can predict."""
        return col(label).cast("string").isin(self.labels)
