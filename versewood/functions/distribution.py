"""Rank and format probability distributions, stored as maps from label to probability.

All operations are row-wise, so none needs a window or a shuffle. Ties are broken by label in
ascending code point order.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_max,
    concat,
    format_string,
    get,
    lit,
    map_entries,
    map_from_entries,
    map_values,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

# Caption shown above a result, formatted with the genre and its percentage.
CAPTION_FORMAT = "Predicted Genre: %s (%s)"


def _sort_keys(distribution: Column) -> Column:
    return transform(
        map_entries(distribution),
        lambda entry: struct(
            (-entry["value"]).alias("negated"), entry["key"].alias("label")
        ),
    )


def _from_sort_key(key: Column) -> Column:
    return struct(key["label"].alias("label"), (-key["negated"]).alias("probability"))


def rank_labels(distribution: Column) -> Column:
    """Return all ``(label, probability)`` structs, sorted by descending probability."""
    return transform(sort_array(_sort_keys(distribution)), _from_sort_key)


def top_prediction(distribution: Column) -> Column:
    """Return the top ``(label, probability)``, or null if no probability is above zero."""
    return when(
        array_max(map_values(distribution)) > 0, get(rank_labels(distribution), 0)
    )


def format_ranking(distribution: Column) -> Column:
    """Format the labels as a comma-separated string, sorted by descending probability."""
    return array_join(rank_labels(distribution)["label"], ", ")


def format_percent(probability: Column) -> Column:
    """Format a probability as a percentage, rounded half up to two decimals: 0.03125 gives '3.13%'.

    Rounding happens before scaling so that floating-point error cannot make a tie round down.
    """
    percent = (probability.try_cast("decimal(18, 4)") * 100).cast("decimal(18, 2)")
    return concat(percent.cast("string"), lit("%"))


def format_caption(label: Column, probability: Column) -> Column:
    """Format the caption for a prediction, or return null if the label is null."""
    return when(
        label.isNotNull(),
        format_string(CAPTION_FORMAT, label, format_percent(probability)),
    )


def response_json(distribution: Column, error: Column) -> Column:
    """Build the JSON response body: the error if set, else the distribution sorted by label."""
    sorted_distribution = map_from_entries(sort_array(map_entries(distribution)))
    return when(error.isNull(), to_json(sorted_distribution)).otherwise(
        to_json(struct(error.alias("error")))
    )
