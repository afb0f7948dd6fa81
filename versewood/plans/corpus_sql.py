"""DuckDB SQL reference implementations of the exact queries in ``plans.corpus``."""

from versewood.plans.shared_sql import (
    CORPUS_CTE,
    REQUIRED_COLUMNS,
    SONGS_CTE,
    UPLOAD_RECORDS_CTE,
    lower,
    side,
)

UPLOADED_SONGS = f"""
WITH {UPLOAD_RECORDS_CTE}
SELECT * EXCLUDE (overlong) FROM records WHERE NOT overlong
"""

UPLOAD_HEADERS = f"""
WITH {UPLOAD_RECORDS_CTE}
SELECT upload_id, len(header)::INTEGER AS header_fields,
       nullif(array_to_string(checked.missing, ', '), '') AS missing,
       len(list_filter(header, lambda n: NOT list_contains({REQUIRED_COLUMNS}, n)))::INTEGER
           AS extra_fields,
       len(checked.missing) = 0 AS passed
FROM checked
"""

UPLOAD_COLUMN_TYPES = rf"""
WITH {UPLOAD_RECORDS_CTE},
cells AS (
    SELECT upload_id, unnest({REQUIRED_COLUMNS}) AS column_name,
           unnest([{", ".join(REQUIRED_COLUMNS)}]) AS cell
    FROM checked LEFT JOIN (SELECT * FROM records WHERE NOT overlong) USING (upload_id)
    WHERE outcome = 'accepted')
SELECT upload_id, column_name, count(cell) AS filled,
       CASE WHEN bool_and(regexp_full_match(cell, '-?\d+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, '-?\d+(\.\d+)?')) THEN 'decimal'
            WHEN bool_and(regexp_full_match(cell, '\d\d\d\d-\d\d-\d\d'))
                 AND count(try_cast(cell AS DATE)) = count(cell) THEN 'date'
            ELSE 'string' END AS inferred_type
FROM cells GROUP BY upload_id, column_name
"""

CORPUS_SUMMARY = f"""
WITH {CORPUS_CTE},
genres AS (SELECT DISTINCT nullif(genre, '') AS genre FROM corpus)
SELECT (SELECT count(*) FROM corpus) AS corpus_rows, count(*) AS genre_values,
       coalesce(string_agg(genre, ', ' ORDER BY genre), '') AS genres
FROM genres
"""

GENRE_DISTRIBUTION = f"""
WITH {CORPUS_CTE}
SELECT genre,
       count(*) FILTER (source = 'catalog_songs') AS catalog_rows,
       count(*) FILTER (source = 'contributed_songs') AS contributed_rows,
       count(*) AS songs,
       count(*) / sum(count(*)) OVER () AS song_share,
       row_number() OVER (ORDER BY count(*) DESC, genre)::INTEGER AS genre_rank
FROM corpus WHERE genre <> '' GROUP BY genre
"""

TRAINING_READINESS = f"""
WITH {CORPUS_CTE}
SELECT source, count(id) AS total_rows,
       count(id) FILTER (coalesce(genre, '') = '') AS missing_genre,
       count(id) FILTER (coalesce(lyrics, '') = '') AS missing_lyrics,
       count(id) FILTER (coalesce(genre, '') = '' OR coalesce(lyrics, '') = '') AS unusable_rows,
       unusable_rows = 0 AND total_rows > 0 AS ready
FROM (VALUES ('catalog_songs'), ('contributed_songs')) AS sources(source)
LEFT JOIN corpus USING (source) GROUP BY source
"""

USABLE_TRAINING_ROWS = f"""
WITH {SONGS_CTE}
SELECT artist_name, track_name, release_date, genre, {lower("lyrics")} AS lyrics FROM songs
"""

HASH_SPLIT_ASSIGNMENTS = f"""
SELECT song_id, {side("lyrics")} AS side_by_lyrics, {side("artist_name")} AS side_by_artist
FROM catalog_songs
"""

SPLIT_SIZES_BY_GENRE = f"""
WITH {SONGS_CTE}
SELECT genre, count(*) FILTER (side = 'train') AS train_rows,
       count(*) FILTER (side = 'test') AS test_rows, test_rows / count(*) AS test_share
FROM (SELECT genre, {side("lyrics")} AS side FROM songs) GROUP BY genre
"""

CONTENTS_BY_GENRE = f"""
WITH {CORPUS_CTE}
SELECT nullif(genre, '') AS genre, count(*) AS songs,
       count(DISTINCT nullif(artist_name, '')) AS artists, count(nullif(lyrics, '')) AS with_lyrics,
       coalesce(sum(length(lyrics)), 0)::BIGINT AS lyric_chars
FROM corpus GROUP BY 1
"""
