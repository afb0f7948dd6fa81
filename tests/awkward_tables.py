"""Small edge-case tables. All songs, files and responses, valid or malformed, are synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import cycle
from pathlib import Path

import pyarrow.parquet as pq

from versewood.sources.small import to_arrow_table
from versewood.sources.tables import SCHEMAS

EDGE_CASE_LYRICS = [
    None,
    "",
    "   ",
    "\n",
    "the and of",
    "夜に駆ける",
    "N/A",
    "null",
    "I'll never stop, DON'T stop!",
    "Café niño über 🎸 rock_n_roll 24/7",
    "İSTANBUL KING ΟΔΟΣ Straße",
    ' "Love", she said,\r\n\tC:\\night\\\n',
    '""',
    "\\",
    "#1 whiskey truck barn ranch pickup\rhighway",
    "love love rain",
    "RAIN love LOVE",
    "glitter party selfie neon candy " * 3000 + "saxophone",
    "love love rain",
]
EDGE_CASE_GENRES = [
    "pop",
    "country",
    None,
    "Soul",
    "soul ",
    "soul",
    "",
    "r&b/soul",
    "forró",
    "error",
    "007",
]
EDGE_CASE_ARTISTS = [
    "Various Artists",
    None,
    "NA",
    "Various Artists",
    "",
    'The "Quotes", Inc.',
    " na",
]

_START_TIME = datetime(2025, 3, 7, 23, 30)
_MODEL_SWAP_TIME = datetime(2025, 3, 8, 9, 0)
_HEADER = "artist_name,track_name,release_date,genre,lyrics"

EDGE_CASE_UPLOADS = [
    None,
    "",
    "\ufeff",
    f"\n{_HEADER}\na,b,1999,pop,after a blank first line\n",
    _HEADER,
    f"\ufeff{_HEADER}\r\nNA,0047,1999,pop, la la \r\n\r\n\r\nB,-12,1999.0,,\r\n",
    f'{_HEADER}\nA,"T, the ""one""",2001-05-03,rock,"two\n\nlines"\nB,"",2004-02-29,"""",""""""',
    f"{_HEADER}\nshort,1\n1,2,3,4,5,6\n \n,,,,\n,,,,,\nlast,2,2001-02-30,jazz,end",
    f'{_HEADER}\nA,T,1999,pop,"cut off in the mid',
    _HEADER.replace(",", ";") + "\nA;T;1999;pop;la\n",
    "artist_name,track_name,release_date,Genre, lyrics,\nA,T,1999,pop,la,\n",
    '\ufeff"lyrics",genre,"no, tes",,genre,release_date,track_name,artist_name\n'
    'back\\slash\\,first,x,y,second,"1999\n",🎸,١٢\n""\n',
]

EDGE_CASE_RESPONSE_BODIES = [
    None,
    "",
    "{}",
    "null",
    "0.5",
    '"error"',
    "[]",
    '[{"pop": 1}]',
    "<html><body>Bad gateway</body></html>",
    '{"pop":0.5,"ro',
    '{"pop":0.5',
    '{"pop":0.5} and more',
    '{"pop":0.5},{"rock":0.5}',
    "{'pop':0.5}",
    '{"pop":.5}',
    '{"pop":00.5}',
    '{"po\\p":0.5}',
    '{"error":"cut"} off',
    '{"error":"one"},{"error":"two"}',
    '[{"error":"listed"}]',
    '{"error":"No lyrics provided"}\n',
    '{"error":""}',
    '{"pop":0.5,"error":"Said \\"no\\" \\u00e9"}',
    '{"error":0.75,"pop":0.25}',
    '{"error":null}',
    '{"error":{"code":"x"}}',
    '{"Error":"capitalised"}',
    '{"pop":"0.5"}',
    '{"pop":true}',
    '{"pop":0.5,"rock":null}',
    '{"rock":0.5,"pop":5E-1,"Pop":0}',
    '{"pop":0,"rock":0.0}',
    ' {\n  "forr\\u00f3": 1,\n  "r\\u0026b\\/soul": 3.125e-2,\n  "": 1e-9\n}',
    '{"\\ud83c\\udfb8":0.28745,"\\uff21":0.28745,"100%":0.01005,"a.b":0.00005}',
]


def _build_rows_by_table() -> dict[str, list[tuple]]:
    songs = list(
        zip(
            range(3 * len(EDGE_CASE_LYRICS)),
            cycle(EDGE_CASE_ARTISTS),
            cycle(EDGE_CASE_GENRES),
            cycle(EDGE_CASE_LYRICS),
        )
    )
    years = cycle([1950, 1999, 0, None, -5, 2000])
    moods = cycle([1, 2, None, 4])
    dates = cycle(["1999.0", None, "", "03/05/2001"])
    models = cycle(
        [None, "previous", "interrupted", "current", "metadata_only", "Current", ""]
    )
    timestamps = [
        _START_TIME + timedelta(minutes=47 * n % 2000) for n in range(len(songs))
    ]
    responses = [
        (n, timestamps[n], body) for n, body in enumerate(EDGE_CASE_RESPONSE_BODIES)
    ]
    contributed_songs = [
        (
            f"{n:04d}",
            artist,
            genre,
            lyrics,
            next(dates),
            timestamps[n] if n % 5 else None,
        )
        for n, artist, genre, lyrics in songs[7:]
    ]
    return {
        "catalog_songs": [
            (
                3_000_000_000 - n,
                artist,
                "None",
                next(years),
                genre,
                lyrics,
                next(moods),
                None,
            )
            for n, artist, genre, lyrics in songs
            if genre != "soul"
        ],
        "contributed_songs": [
            *contributed_songs,
            *contributed_songs[:4],
            (None,) * 6,
            (None,) * 6,
        ],
        "csv_uploads": [
            (n, timestamps[n], "songs.csv", text)
            for n, text in enumerate(EDGE_CASE_UPLOADS * 2)
        ],
        "lyric_requests": [
            *((n, timestamps[n], lyrics, next(models)) for n, _, _, lyrics in songs),
            (1000, _MODEL_SWAP_TIME, "at the very moment of the swap", None),
            (1001, _START_TIME - timedelta(days=3), "", None),
        ],
        "reply_log": responses + responses[::3],
    }


def write(folder: Path, models_dir: str, empty: bool = False) -> str:
    """Write the edge-case tables to ``folder`` and copy in the model tables from ``models_dir``."""
    for name, rows in _build_rows_by_table().items():
        table = to_arrow_table([] if empty else rows, SCHEMAS[name])
        pq.write_table(table, folder / f"{name}.parquet")
    for name in ("saved_models", "model_nodes"):
        pq.write_table(
            pq.read_table(f"{models_dir}/{name}.parquet"), folder / f"{name}.parquet"
        )
    return str(folder)
