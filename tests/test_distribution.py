import json
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import col, lit, map_from_arrays

from tests.awkward_tables import EDGE_CASE_RESPONSE_BODIES
from tests.comparison import assert_rows_equal
from versewood.functions import distribution
from versewood.operators.replies import parse_replies
from versewood.sources.small import create_small_dataframe


def test_top_prediction_breaks_ties_alphabetically_and_is_null_for_all_zeros(spark):
    cases = [
        ([0.25, 0.625, 0.125], "Predicted Genre: pop (62.50%)", "pop, rock, jazz"),
        ([0.5, 0.5, 0.0], "Predicted Genre: pop (50.00%)", "pop, rock, jazz"),
        ([0.0, 0.0, 0.0], None, "jazz, pop, rock"),
        (None, None, None),
    ]
    df = create_small_dataframe(
        spark, [case[:1] for case in cases], "probabilities array<double>"
    )
    probability_map = map_from_arrays(lit(["rock", "pop", "jazz"]), "probabilities")
    top = distribution.top_prediction(probability_map)
    caption = distribution.format_caption(top["label"], top["probability"])
    assert_rows_equal(
        df.select("*", caption, distribution.format_ranking(probability_map)), cases
    )


def test_format_percent_rounds_half_up(spark):
    decimal_strings = [
        "0",
        "1",
        "1e-9",
        "0.00004999",
        *(f"0.{n:04d}5" for n in range(10_000)),
    ]
    df = create_small_dataframe(
        spark,
        [(text, float(text)) for text in decimal_strings],
        "text string, p double",
    )
    assert_rows_equal(
        df.select("text", distribution.format_percent(col("p"))),
        [
            (p, f"{(Decimal(p) * 100).quantize(Decimal('0.01'), ROUND_HALF_UP)}%")
            for p in decimal_strings
        ],
    )


def _parse_response_in_python(body):
    try:
        payload = json.loads(body or "")
    except ValueError:
        payload = None
    if isinstance(payload, dict):
        if all(type(value) in (int, float) for value in payload.values()):
            return "result", payload, None
        if isinstance(payload.get("error"), str):
            return "error", None, payload["error"]
    return "unreadable", None, None


def test_parse_replies_matches_strict_json_parser(spark):
    for body, *parsed in parse_replies(
        create_small_dataframe(spark, zip(EDGE_CASE_RESPONSE_BODIES), "body string")
    ).collect():
        assert tuple(parsed) == _parse_response_in_python(body), body
