"""Test upload parsing against Python's CSV writer. All files, valid or malformed, are synthetic."""

import csv
import io
import random

from tests.comparison import assert_rows_equal
from versewood.jobs.corpus import build_corpus_from_uploads, read_intake
from versewood.operators import uploads
from versewood.settings import CORPUS_COLUMNS
from versewood.sources.small import create_small_dataframe

HEADER = ",".join(CORPUS_COLUMNS)
_CHARACTERS = 'ab ,"\n\\é🎸'


def create_uploads_df(spark, texts):
    return create_small_dataframe(
        spark, enumerate(texts), "upload_id bigint, csv_text string"
    )


def _generate_random_csv(rng: random.Random) -> tuple[str, list[tuple]]:
    """Return random well-formed CSV text and the song rows expected from parsing it."""
    header = [
        *CORPUS_COLUMNS,
        *rng.choices(["notes", "", "genre", 'a,"b'], k=rng.randrange(3)),
    ]
    rng.shuffle(header)
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=rng.choice(["\n", "\r\n"]),
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerow(header)
    songs = []
    for record_no in range(1, rng.randrange(12)):
        num_fields = len(header) + rng.choice([0, 0, 0, -1, -4, 1])
        fields = [
            "".join(rng.choices(_CHARACTERS, k=rng.randrange(5)))
            for _ in range(num_fields)
        ]
        writer.writerows([fields] + [[]] * rng.randrange(2))
        if num_fields <= len(header):
            padded = fields + [""] * len(header)
            songs.append(
                (record_no, *(padded[header.index(c)] or None for c in CORPUS_COLUMNS))
            )
    return buffer.getvalue(), songs


def test_well_formed_csv_round_trips(spark):
    rng = random.Random(7)
    texts, songs = zip(*(_generate_random_csv(rng) for _ in range(300)))
    expected = [
        (upload_id, *song) for upload_id, rows in enumerate(songs) for song in rows
    ]
    assert_rows_equal(
        uploads.get_accepted_songs(uploads.take_in(create_uploads_df(spark, texts))),
        expected,
    )


def test_large_field_with_escaped_quotes_is_not_truncated(spark):
    lyrics = 'say "hey",\n' * 200_000
    escaped = lyrics.replace('"', '""')
    ingested_df = uploads.take_in(
        create_uploads_df(spark, [f'{HEADER}\nA,T,1999,pop,"{escaped}"'])
    )
    assert_rows_equal(
        uploads.get_accepted_songs(ingested_df),
        [(0, 1, "A", "T", "1999", "pop", lyrics)],
    )


def test_invalid_files_and_records_are_quarantined_with_reason(spark, tmp_path):
    texts = [
        None,
        f'{HEADER}\nA,"cut',
        "genre\npop",
        f"{HEADER}\n1,2,3,4,5,6\nA,T,1999,pop,la",
    ]
    build_corpus_from_uploads(
        create_uploads_df(spark, [f"{HEADER}\nearlier"]), str(tmp_path)
    )
    result = build_corpus_from_uploads(create_uploads_df(spark, texts), str(tmp_path))

    assert result.rows == 1
    assert_rows_equal(result.songs, [(3, 2, "A", "T", "1999", "pop", "la")])
    assert_rows_equal(
        uploads.get_quarantined_records(read_intake(spark, str(tmp_path))),
        [
            (0, None, "empty", None),
            (1, None, "cut_off", texts[1]),
            (2, None, "missing_columns", texts[2]),
            (3, 1, "too_many_fields", "1,2,3,4,5,6"),
        ],
    )


def test_header_validation_requires_exact_names_on_first_line(spark):
    texts = [
        None,
        f"\n{HEADER}",
        'lyrics,"genre",Genre, track_name,,genre\r\nx',
        f"{HEADER},x",
    ]
    all_columns = ", ".join(CORPUS_COLUMNS)
    assert_rows_equal(
        uploads.check_headers(create_uploads_df(spark, texts)),
        [
            (0, 0, all_columns, 0, False),
            (1, 0, all_columns, 0, False),
            (2, 6, "artist_name, track_name, release_date", 3, False),
            (3, 6, None, 1, True),
        ],
    )


def test_infers_first_type_compatible_with_all_column_values(spark):
    text = f"{HEADER}\n-1,1,2004-02-29,2001-02-30,\n007,2.50,1999-12-31,2001-02-28,\nx,x,x,x,x,x"
    assert_rows_equal(
        uploads.infer_column_types(uploads.take_in(create_uploads_df(spark, [text]))),
        [
            (0, "artist_name", 2, "integer"),
            (0, "track_name", 2, "decimal"),
            (0, "release_date", 2, "date"),
            (0, "genre", 2, "string"),
            (0, "lyrics", 0, "string"),
        ],
    )
