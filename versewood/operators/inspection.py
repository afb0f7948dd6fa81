"""Random forest inspection: node statistics, feature importance and prediction explanations.

The lookup arrays are built from a loaded forest, so their size is independent of the song count.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    array_prepend,
    array_repeat,
    col,
    collect_list,
    count_distinct,
    count_if,
    element_at,
    explode,
    explode_outer,
    flatten,
    get,
    inline_outer,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from versewood.functions.distribution import top_prediction
from versewood.functions.text import is_present
from versewood.functions.vectors import array_literal, sparse_indices, array_argmax
from versewood.model.classifier import Classifier
from versewood.model.stages import TERM_COUNTS, TERMS, apply_stages
from versewood.model.trees import Tree, get_leaf_paths
from versewood.operators.answers import KEY
from versewood.operators.evaluation import is_correct
from versewood.operators.features import with_bucket
from versewood.operators.profiles import RANK_DECIMALS
from versewood.settings import LABEL_COLUMN, TEXT_COLUMN, Settings

# A bucket must raise the probability by more than this to appear in an explanation.
MIN_CONTRIBUTION = 1e-6

# Maximum tree depth supported by MLlib.
_MAX_DEPTH = 30


def _array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def build_node_table(nodes: DataFrame, labels: list[str]) -> DataFrame:
    """Return the depth, weight, majority genre, Gini impurity and split of each ``read_nodes`` row."""
    class_probs = transform(
        "class_counts", lambda count: zeroifnull(try_divide(count, "weight"))
    )
    split_cols = ("split_bucket", "threshold", "left_no", "right_no")
    return (
        nodes.join(_compute_node_depths(nodes), ["tree_no", "node_no"], "left")
        .withColumn("weight", _array_sum("class_counts"))
        .select(
            "tree_no",
            "node_no",
            zeroifnull("depth").alias("depth"),
            "weight",
            lit(labels)[array_argmax(col("class_counts"))].alias("genre"),
            _array_sum(transform(class_probs, lambda p: p * (1 - p))).alias("impurity"),
            *(when(col("left_no") >= 0, col(name)).alias(name) for name in split_cols),
        )
    )


def _compute_node_depths(nodes: DataFrame) -> DataFrame:
    """Compute the ``depth`` of each non-root node. Assumes contiguous node numbers per tree."""
    parents = col("parents")

    def prepend_parent(ancestors: Column, _: Column) -> Column:
        top_ancestor = ancestors[0]
        return when(top_ancestor == 0, ancestors).otherwise(
            array_prepend(ancestors, parents[top_ancestor - 1])
        )

    def compute_depth(parent: Column) -> Column:
        levels = sequence(lit(2), lit(_MAX_DEPTH))
        return size(aggregate(levels, array(parent).cast("array<int>"), prepend_parent))

    return (
        nodes.filter(col("left_no") >= 0)
        .withColumn("child", explode(array("left_no", "right_no")))
        .groupBy("tree_no")
        .agg(
            sort_array(collect_list(struct("child", "node_no")))["node_no"].alias(
                "parents"
            )
        )
        .select(
            "tree_no",
            posexplode(transform(parents, compute_depth)).alias("node_no", "depth"),
        )
        .withColumn("node_no", col("node_no") + 1)
    )


def build_vote_table(
    model: Classifier, df: DataFrame, key: str, text: str = TEXT_COLUMN
) -> DataFrame:
    """Return votes, probability and a ``predicted`` flag per row and class. Index K has no genre."""
    class_index = col("class_index")
    return (
        model.score(df, text)
        .select(
            key, col("votes").alias("tally"), array_argmax(col("votes")).alias("winner")
        )
        .select(key, "winner", posexplode_outer("tally").alias("class_index", "votes"))
        .select(
            key,
            class_index,
            get(lit(model.labels), class_index).alias("genre"),
            "votes",
            (col("votes") / model.num_votes).alias("probability"),
            (class_index == col("winner")).alias("predicted"),
        )
    )


def get_split_buckets(nodes: DataFrame) -> set[int]:
    """Return the buckets used as split features in a model's ``model_nodes`` rows."""
    buckets_df = nodes.filter(col("left_no") >= 0).select("split_bucket").distinct()
    return {bucket for (bucket,) in buckets_df.collect()}


def bucket_importance(nodes: DataFrame) -> DataFrame:
    """Compute the split count and importance per split bucket from a model's ``model_nodes`` rows.

    Each split's gain is multiplied by its node's weight. Weighted gains are normalized to sum to
    one within each tree, then averaged across trees.
    """
    weighted_gain = col("gain") * _array_sum("class_counts")
    num_trees = nodes.agg(count_distinct("tree_no")).scalar()
    return (
        nodes.filter(col("left_no") >= 0)
        .withColumn(
            "worth",
            try_divide(
                weighted_gain, F.sum(weighted_gain).over(Window.partitionBy("tree_no"))
            ),
        )
        .groupBy(col("split_bucket").cast("int").alias("bucket"))
        .agg(F.count("*").alias("splits"), F.sum("worth").alias("worth"))
        .select("bucket", "splits", (col("worth") / num_trees).alias("importance"))
    )


def explain(
    model: Classifier,
    requests: DataFrame,
    how_many: int = 3,
    key: str = KEY,
    text: str = TEXT_COLUMN,
) -> DataFrame:
    """Return the buckets of each request's terms that contributed most to its top genre.

    Each edge on a decision path changes the genre's probability, and the change is attributed to
    the split bucket. Contributions are summed and ranked within each request's row. The only
    shuffle collects the terms of each top bucket, and is keyed on the unique ``key``.
    """
    tokenized_df = model.with_terms(
        requests.filter(is_present(text)).select(key, text), text
    )
    counts_df = apply_stages(tokenized_df, [model.term_hasher], col(TERMS), TERM_COUNTS)
    top_class = (
        array_position(lit(model.labels), top_prediction(col("distribution"))["label"])
        - 1
    )
    terms_df = (
        model.score_counts(counts_df)
        .withColumns(
            {"top_class": top_class.cast("int"), "buckets": sparse_indices(TERM_COUNTS)}
        )
        .withColumn("credits", _path_contributions(model.trees(requests.sparkSession)))
        .select(
            key,
            TERMS,
            "top_class",
            _top_contributions(model.num_votes, how_many).alias("reasons"),
        )
        .withColumn("term", explode_outer(array_distinct(TERMS)))
    )
    # Keep the rank non-nullable, or the optimizer rescores every text just to filter out nulls.
    rank = zeroifnull(array_position("reasons.bucket", col("bucket"))).cast("int")
    reason = element_at("reasons", col("reason_rank"))
    genre = lit(model.labels)[col("top_class")].alias("genre")
    return (
        with_bucket(terms_df, Settings(num_buckets=model.term_hasher.getNumFeatures()))
        .withColumn("reason_rank", rank)
        .filter(col("reason_rank") > 0)
        .groupBy(key, "reason_rank", genre, "bucket")
        .agg(
            F.max(reason["contribution"]).alias("contribution"),
            array_join(sort_array(collect_list("term")), ", ").alias("terms"),
        )
    )


def _path_contributions(trees: Sequence[Tree]) -> Column:
    """Return ``(bucket, credit)`` for each traversed edge whose split bucket occurs in the row."""
    edges, leaf_edge_ids = {}, []
    for tree_no, tree in enumerate(trees):
        edge_paths = [list(pairwise(path)) for path in get_leaf_paths(tree)]
        for parent, child in (edge for path in edge_paths for edge in path):
            deltas = [
                after - before for before, after in zip(parent.shares, child.shares)
            ]
            edges.setdefault(
                (tree_no, child.node_no), (len(edges), parent.split_bucket, deltas)
            )
        leaf_edge_ids.append(
            [
                [edges[tree_no, child.node_no][0] for _, child in path]
                for path in edge_paths
            ]
        )
    edges_by_leaf = array_literal(leaf_edge_ids, "array<array<array<int>>>")
    split_buckets = array_literal(
        [bucket for _, bucket, _ in edges.values()], "array<int>"
    )
    edge_deltas = array_literal(
        [deltas for _, _, deltas in edges.values()], "array<array<double>>"
    )

    def get_row_contributions(row: Column) -> Column:
        def get_edge_contribution(edge_id: Column) -> Column:
            delta = edge_deltas[edge_id][row["top_class"]]
            return struct(split_buckets[edge_id].alias("bucket"), delta.alias("credit"))

        traversed = flatten(
            transform(row["leaves"], lambda leaf, tree: edges_by_leaf[tree][leaf])
        )
        matching = F.filter(
            traversed,
            lambda edge_id: array_contains(row["buckets"], split_buckets[edge_id]),
        )
        return transform(matching, get_edge_contribution)

    # Bind the row's scores to a lambda argument so they are evaluated once, not once per edge.
    return transform(
        array(struct("leaves", "buckets", "top_class")), get_row_contributions
    )[0]


def _top_contributions(num_votes: int, how_many: int) -> Column:
    """Return the top buckets in a row's ``credits``, each with its total ``contribution``."""

    def sum_contributions(bucket: Column) -> Column:
        deltas = F.filter("credits", lambda entry: entry["bucket"] == bucket)["credit"]
        return struct(
            bucket.alias("bucket"),
            (_array_sum(deltas) / num_votes).alias("contribution"),
        )

    def with_sort_key(reason: Column) -> Column:
        sort_key = -F.round(reason["contribution"], RANK_DECIMALS)
        return struct(sort_key.alias("order"), reason.alias("reason"))

    reasons = transform(array_distinct("credits.bucket"), sum_contributions)
    above_threshold = F.filter(
        reasons, lambda reason: reason["contribution"] > MIN_CONTRIBUTION
    )
    return F.slice(
        sort_array(transform(above_threshold, with_sort_key))["reason"], 1, how_many
    )


def accuracy_by_tree_count(
    model: Classifier,
    songs: DataFrame,
    tree_counts: Sequence[int],
    text: str = TEXT_COLUMN,
    label: str = LABEL_COLUMN,
) -> DataFrame:
    """For each count N, compute the first N trees' accuracy and agreement with the full forest.

    Each song traverses each tree only once; leaf probabilities are accumulated tree by tree.
    """
    if not all(0 < count <= model.num_trees for count in tree_counts):
        raise ValueError(f"Tree counts must lie between 1 and {model.num_trees}")
    cutoffs = sorted({*tree_counts, model.num_trees})
    zero_votes = array_repeat(lit(0.0), model.forest.numClasses)
    trees = model.trees(songs.sparkSession)
    votes_df = model.score(songs.select(text, label), text).withColumn(
        "so_far", zero_votes
    )
    for start, stop in pairwise([0, *cutoffs]):
        votes_df = votes_df.withColumn("so_far", _add_votes(trees, start, stop))
        votes_df = votes_df.withColumn(f"by_{stop}", model.winner(col("so_far")))

    def build_metrics(count: int) -> Column:
        correct = count_if(is_correct(label, f"by_{count}"))
        agreements = count_if(col(f"by_{count}") == col(f"by_{model.num_trees}"))
        return struct(
            lit(count).alias("n_trees"),
            F.count("*").alias("songs"),
            correct.alias("correct"),
            try_divide(correct, F.count("*")).alias("accuracy"),
            try_divide(agreements, F.count("*")).alias("agreement"),
        )

    metrics_df = votes_df.agg(array(*map(build_metrics, tree_counts)).alias("results"))
    return metrics_df.select(inline_outer("results"))


def _add_votes(trees: Sequence[Tree], start: int, stop: int) -> Column:
    """Add the class probabilities of a row's ``leaves`` in ``trees[start:stop]`` to ``so_far``."""
    leaf_probs = [
        [path[-1].shares for path in get_leaf_paths(tree)] for tree in trees[start:stop]
    ]
    tree_votes = zip_with(
        array_literal(leaf_probs, "array<array<array<double>>>"),
        F.slice("leaves", start + 1, stop - start),
        lambda probs_by_leaf, leaf: probs_by_leaf[leaf],
    )
    return aggregate(
        tree_votes,
        col("so_far").cast("array<double>"),
        lambda acc, votes: zip_with(acc, votes, lambda total, vote: total + vote),
    )
