import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows_equal
from tests.toy_songs import write_csv_file
from versewood.errors import SourceError
from versewood.sources import csv_files
from versewood.sources.small import create_small_dataframe

# Synthetic values built from characters that CSV dialects handle differently.
_SPECIAL_CHAR_TEXT = st.text(
    alphabet="\",\\\r\n\t #';a0é🎸\0" + chr(0xFEFF), max_size=6
)
_VALUES = (
    st.none()
    | _SPECIAL_CHAR_TEXT
    | st.sampled_from(["NA", "null", "NaN", "0047", '""', "\\N"])
)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(st.lists(st.tuples(_VALUES, _VALUES, _VALUES), min_size=60, max_size=120))
def test_round_trip_preserves_values_except_empty_strings(
    spark, tmp_path_factory, rows
):
    path = str(tmp_path_factory.mktemp("csv") / "out")
    csv_files.write_csv(
        create_small_dataframe(spark, rows, "a string, b string, c string"), path
    )
    assert_rows_equal(
        csv_files.read_csv(spark, path),
        [[value or None for value in row] for row in rows],
    )


def test_round_trip_preserves_very_long_text(spark, tmp_path):
    rows = [("id", 'la "la",\r\n' * 100_000)]
    csv_files.write_csv(
        create_small_dataframe(spark, rows, "a string, b string"), f"{tmp_path}/out"
    )
    assert_rows_equal(csv_files.read_csv(spark, f"{tmp_path}/out"), rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_externally_written_csv_without_data_loss(spark, tmp_path, line_end):
    rows = [
        ("NA", "0047", "1999", "pop", 'a\n"b",\r\n\\c '),
        ("B", "T", "x", "rock", "la"),
    ]
    path = write_csv_file(tmp_path / "songs.csv", rows, line_end=line_end)
    assert_rows_equal(csv_files.read_corpus(spark, path), rows)


def test_schema_inference_is_opt_in(spark, tmp_path):
    path = write_csv_file(tmp_path / "songs.csv", [("A", "T", "1999", "pop", "la")])
    assert dict(csv_files.read_corpus(spark, path).dtypes)["release_date"] == "string"
    inferred_df = csv_files.read_corpus(spark, path, infer_types=True)
    assert dict(inferred_df.dtypes)["release_date"] == "int"


def test_reads_required_columns_despite_blank_and_duplicate_headers(spark, tmp_path):
    header = [chr(0xFEFF) + "lyrics", "", "Genre", "genre", "genre"]
    for filename in ("one.csv", "two.csv"):
        write_csv_file(
            tmp_path / filename, [("la", "0", "other", "pop", "second")], header
        )
    assert_rows_equal(
        csv_files.read_csv(spark, str(tmp_path))["genre", "lyrics"], [("pop", "la")] * 2
    )


@pytest.mark.parametrize("extra", ["id", ""])
def test_mismatched_column_order_across_files_raises(spark, tmp_path, extra):
    write_csv_file(
        tmp_path / "one.csv", [(1, "pop", "la")], header=[extra, "genre", "lyrics"]
    )
    write_csv_file(
        tmp_path / "two.csv", [(2, "la", "pop")], header=[extra, "lyrics", "genre"]
    )
    with pytest.raises(Exception, match="header does not conform"):
        csv_files.read_csv(spark, str(tmp_path)).collect()


def test_corpus_directory_requires_success_marker(spark, tmp_path):
    write_csv_file(tmp_path / "part-0.csv", [("A", "T", "1999", "pop", "la")])
    with pytest.raises(SourceError, match="no finished corpus"):
        csv_files.read_corpus(spark, str(tmp_path))
    (tmp_path / "_SUCCESS").touch()
    assert csv_files.read_corpus(spark, str(tmp_path)).count() == 1
