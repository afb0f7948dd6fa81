"""Tests for reading CSV files written outside this library. The malformed inputs are synthetic."""

import csv
import io
import random
from contextlib import contextmanager

import pytest

from tests.comparison import assert_rows_equal
from versewood.errors import SourceError
from versewood.jobs.corpus import build_corpus, merge_files
from versewood.sources.csv_files import find_corpus, read_csv, read_source
from versewood.sources.csv_records import ParsedFiles, RawFiles, file_name
from versewood.sources.small import create_small_dataframe

HEADER = "artist_name,track_name,release_date,genre,lyrics"
SONG = ("A", "T", "1", "pop", "la")

VALID_FILES = {
    "mixed ends.csv": (
        f"{HEADER}\r\nA,T,1,pop,la\nA,T,1,pop,la\r\nA,T,1,pop,la",
        [SONG] * 3,
    ),
    "last+%.csv": (
        "lyrics,artist_name,track_name,release_date,genre\nla,A,T,1,pop\r\n",
        [SONG],
    ),
    "blank_lines.csv": (f"\ufeff\r\n\n{HEADER}\n\r\nA,T,1,pop,la\n\n", [SONG]),
    "quoted.csv": (
        f'{HEADER}\n" A ","""T"",",NA,"","a\r\n\r\nb\n\r"\r\nA,T,1,pop,"la\r"\n',
        [(" A ", '"T",', "NA", None, "a\r\n\r\nb\n\r"), (*SONG[:4], "la\r")],
    ),
    "short.csv": (
        f"id,{HEADER},genre\n7,A,T\n8,A,T,1,pop,la,rock\n",
        [("A", "T", None, None, None), SONG],
    ),
    "no_songs.csv": (HEADER, []),
}
MALFORMED_FILES = {
    "comma.csv": (
        f"{HEADER}\nA,T,1,pop,la\nA,Hello, Goodbye,1967,pop,yes\n",
        "overlong_record",
    ),
    "open.csv": (
        f'{HEADER}\nA,T,1,pop,la,more\nA,T,1,pop,"la\nA,T,1,pop,la\n',
        "unclosed_quote",
    ),
    "inches.csv": (f'{HEADER}\nA,7" mix,1,pop,la\nA,12" mix,1,pop,la\n', "stray_quote"),
    "semicolons.csv": (HEADER.replace(",", ";") + '\nA;T;1;pop;"la', "missing_column"),
    "empty.csv": ("", "missing_column"),
}


def write_files(directory, files) -> str:
    directory.mkdir()
    for name, (content, _) in files.items():
        (directory / name).write_bytes(content.encode())
    return str(directory)


@contextmanager
def splits_of(spark, max_partition_bytes: int):
    spark.conf.set("spark.sql.files.maxPartitionBytes", max_partition_bytes)
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_source_supports_mixed_line_endings_and_column_orders(spark, tmp_path):
    corpus = build_corpus(
        spark, {"all": write_files(tmp_path / "in", VALID_FILES)}, f"{tmp_path}/out"
    )
    assert_rows_equal(
        corpus.songs, [song for _, songs in VALID_FILES.values() for song in songs]
    )


@pytest.mark.parametrize("name", ["comma.csv", "open.csv", "inches.csv"])
def test_malformed_record_raises_error_with_source_name(spark, tmp_path, name):
    path = f"{write_files(tmp_path / 'in', MALFORMED_FILES)}/{name}"
    with pytest.raises(
        SourceError, match=f"'mine' .*{MALFORMED_FILES[name][1]} in .*{name}"
    ):
        build_corpus(spark, {"mine": path}, f"{tmp_path}/out")
    assert find_corpus(spark, f"{tmp_path}/out") is None
    with pytest.raises(SourceError, match=f"'mine'.*{MALFORMED_FILES[name][1]}"):
        read_source(spark, "mine", path)


def test_merge_quarantines_entire_invalid_files_unless_strict(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", VALID_FILES | MALFORMED_FILES)
    sources_df = create_small_dataframe(
        spark, zip([*VALID_FILES, *MALFORMED_FILES, "gone.csv"]), "source string"
    )
    with pytest.raises(SourceError, match="'comma.csv'"):
        merge_files(sources_df, input_dir, f"{tmp_path}/out", strict=True)
    assert not (tmp_path / "out").exists()

    result = merge_files(sources_df, input_dir, f"{tmp_path}/out")
    expected_songs = [
        (name, *song) for name, (_, songs) in VALID_FILES.items() for song in songs
    ]
    assert_rows_equal(result.songs_by_source, expected_songs)
    assert_rows_equal(result.corpus.songs, [song[1:] for song in expected_songs])
    expected_errors = [(name, error) for name, (_, error) in MALFORMED_FILES.items()]
    assert_rows_equal(result.quarantine, [*expected_errors, ("gone.csv", "not_found")])


def test_reads_file_in_multiple_splits_when_fields_cross_split_boundaries(
    spark, tmp_path
):
    rng, buffer = random.Random(0), io.StringIO()
    sizes = [rng.choice([1, 5, 40, 900]) for _ in range(80)]
    rows = [
        (str(i), "".join(rng.choices('ab,"\r\n\n', k=size)))
        for i, size in enumerate(sizes)
    ]
    for row in [("id", "text"), *rows]:
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n", "\n\n"])).writerow(
            row
        )
    (tmp_path / "large.csv").write_bytes(buffer.getvalue().encode())

    with splits_of(spark, 400):
        df = read_csv(spark, f"{tmp_path}/large.csv", folder=f"{tmp_path}/parsed")
    assert_rows_equal(df, rows)
    assert (
        spark.read.parquet(f"{tmp_path}/parsed/records")
        .select("split")
        .distinct()
        .count()
        > 20
    )


def test_whole_file_and_line_based_reads_give_same_records_and_errors(spark, tmp_path):
    rng = random.Random(1)
    fragments = ["a", "é", ",", "\n", "\r\n", "\r", '"', ',"x\n""y",', "\ufeff"]
    fuzzed_files = {
        f"{n}.csv": ("".join(rng.choices(fragments, k=n)), None) for n in range(18)
    }
    input_dir = write_files(
        tmp_path / "in", VALID_FILES | MALFORMED_FILES | fuzzed_files
    )

    def parse_files(split_bytes: int) -> tuple[int, list, list]:
        with splits_of(spark, split_bytes):
            raw = RawFiles.read(spark, input_dir, file_name())
        with splits_of(spark, max(split_bytes, 400)):
            parsed = ParsedFiles.parse(raw, f"{tmp_path}/parsed-{split_bytes}")
        records = parsed.records_of(parsed.files).select("source", "fields").collect()
        file_metadata = parsed.files.select("source", "header", "flaw").collect()
        assert len(raw.paths()) == len(VALID_FILES | MALFORMED_FILES | fuzzed_files)
        return raw.lines.count(), sorted(file_metadata), sorted(records)

    (unsplit_line_count, *unsplit_result), (split_line_count, *split_result) = (
        parse_files(1 << 20),
        parse_files(1),
    )
    assert unsplit_line_count == 0 and split_line_count > 50
    assert unsplit_result == split_result
