"""MLlib pipeline stages for the classifier.

Only built-in stages are used, so a saved model is a plain ``PipelineModel`` that any Spark
application can load without this library.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, Transformer
from pyspark.ml.feature import (
    IDF,
    ElementwiseProduct,
    HashingTF,
    RegexTokenizer,
    StopWordsRemover,
    StringIndexer,
    StringIndexerModel,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from versewood.model.forest import ForestEstimator
from versewood.settings import Settings

TOKENS = "tokens"
TERMS = "terms"
TERM_COUNTS = "term_counts"
FEATURES = "features"
LABEL_INDEX = "label_index"
ROW_WEIGHT = "row_weight"


def tokenizer(text: str, settings: Settings) -> RegexTokenizer:
    """Build the stage that splits text into lowercase tokens."""
    return RegexTokenizer(
        inputCol=text, outputCol=TOKENS, pattern=settings.token_pattern, gaps=False
    )


def stop_word_remover(settings: Settings) -> StopWordsRemover:
    """Build the stop word filter. It is case-sensitive because tokens are already lowercase."""
    remover = StopWordsRemover(
        inputCol=TOKENS, outputCol=TERMS, caseSensitive=True, locale="en_US"
    )
    if settings.stop_words is not None:
        remover.setStopWords([word.lower() for word in settings.stop_words])
    return remover


def term_hasher(settings: Settings) -> HashingTF:
    """Build the stage that hashes terms into a sparse vector of counts per bucket."""
    return HashingTF(
        inputCol=TERMS, outputCol=TERM_COUNTS, numFeatures=settings.num_buckets
    )


def build_term_count_stages(text: str, settings: Settings) -> list[Transformer]:
    """Build the stages that convert text to term counts. None of them requires fitting."""
    return [
        tokenizer(text, settings),
        stop_word_remover(settings),
        term_hasher(settings),
    ]


def build_idf_estimator(settings: Settings) -> IDF:
    """Build the estimator that fits the weights for converting term counts to TF-IDF features."""
    return IDF(
        inputCol=TERM_COUNTS, outputCol=FEATURES, minDocFreq=settings.min_doc_freq
    )


def build_idf_transformer(weights: Sequence[float]) -> ElementwiseProduct:
    """Build the stage that converts term counts to TF-IDF features using precomputed weights."""
    return ElementwiseProduct(
        inputCol=TERM_COUNTS, outputCol=FEATURES, scalingVec=Vectors.dense(weights)
    )


def build_label_indexer(label: str, labels: Sequence[str]) -> StringIndexerModel:
    """Build an indexer that follows the order of ``labels``. Unseen labels get ``len(labels)``."""
    return StringIndexerModel.from_labels(
        list(labels), inputCol=label, outputCol=LABEL_INDEX, handleInvalid="keep"
    )


def build_forest_estimator(settings: Settings) -> ForestEstimator:
    """Build the random forest estimator (Gini impurity) for features and label indices."""
    forest = ForestEstimator(
        featuresCol=FEATURES,
        labelCol=LABEL_INDEX,
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        featureSubsetStrategy=settings.feature_subset,
        subsamplingRate=settings.subsampling_rate,
        minInstancesPerNode=settings.min_rows_per_node,
        minInfoGain=settings.min_gain,
        seed=settings.seed,
    )
    return forest.setWeightCol(ROW_WEIGHT) if settings.balance_labels else forest


def build_pipeline(text: str, label: str, settings: Settings) -> Pipeline:
    """Combine all stages into one estimator for MLlib tools such as ``CrossValidator``.

    Otherwise prefer ``operators.training.fit``, which tokenizes once and is reproducible.
    """
    indexer = StringIndexer(inputCol=label, outputCol=LABEL_INDEX, handleInvalid="keep")
    estimators = [
        build_idf_estimator(settings),
        indexer,
        build_forest_estimator(settings),
    ]
    return Pipeline(stages=[*build_term_count_stages(text, settings), *estimators])


def apply_stages(
    df: DataFrame, stages: Sequence[Transformer], source: Column, output: str
) -> DataFrame:
    """Apply the stages to ``source`` in order and add the final result as ``output``.

    The stages use temporary column names to avoid collisions with the columns of ``df``.
    """
    temp_cols = [f"_stage_{index}" for index in range(len(stages) + 1)]
    df = df.withColumn(temp_cols[0], source)
    for stage, input_col, output_col in zip(stages, temp_cols, temp_cols[1:]):
        df = stage.transform(
            df, {stage.inputCol: input_col, stage.outputCol: output_col}
        )
    return df.withColumn(output, col(temp_cols[-1])).drop(*temp_cols)
