"""DuckDB SQL for the final stored output of the streaming queries in ``plans.streams``."""

from versewood.plans.shared_sql import (
    NO_LYRICS_ERROR,
    RANKED_CTE,
    REPLIES_CTE,
    REQUEST_TEXTS_CTE,
    SCORED_CTE,
    TERM_COUNTS_CTE,
    UPLOAD_RECORDS_CTE,
    USABLE_ROW_FILTER,
)

# Excludes the JSON response column because number formatting differs between engines.
RESPONSE_METRICS = f"""
WITH RECURSIVE {REQUEST_TEXTS_CTE}, {RANKED_CTE},
results AS (
    SELECT id AS request_id, count(*)::INTEGER AS n_genres, arg_min(genre, genre_rank) AS genre,
           max(probability) AS probability
    FROM ranked GROUP BY id)
SELECT request_id, coalesce(length(lyrics), 0)::INTEGER AS n_chars, n_genres, genre, probability,
       {NO_LYRICS_ERROR} AS error
FROM lyric_requests LEFT JOIN results USING (request_id)
"""

UPLOAD_LEDGER = f"""
WITH {UPLOAD_RECORDS_CTE}
SELECT upload_id, outcome, count(*) FILTER (NOT overlong) AS stored_rows,
       coalesce(sum(length(lyrics)) FILTER (NOT overlong), 0)::BIGINT AS lyric_chars,
       count(*) FILTER (overlong) AS quarantined_rows
FROM checked LEFT JOIN records USING (upload_id) GROUP BY upload_id, outcome
"""

GENRE_COUNTS = """
SELECT genre, count(*) AS songs, count(*) FILTER (streamed) AS streamed_songs,
       max(added_at)::DATE AS last_added
FROM (SELECT genre, true AS streamed, added_at FROM contributed_songs
      UNION ALL SELECT genre, false, NULL FROM catalog_songs)
WHERE genre <> '' GROUP BY genre
"""

CATALOG_IDF_WEIGHTS = f"""
WITH texts AS (SELECT song_id AS id, lyrics FROM catalog_songs WHERE {USABLE_ROW_FILTER}), {TERM_COUNTS_CTE},
frequencies AS (
    SELECT bucket, count(*) AS doc_freq, (SELECT count(*) FROM texts) AS songs
    FROM term_counts GROUP BY bucket)
SELECT *, ln((songs + 1) / (doc_freq + 1)) AS idf FROM frequencies
"""

HOURLY_GENRE_MIX = f"""
WITH RECURSIVE {REQUEST_TEXTS_CTE}, {RANKED_CTE}
SELECT received_at::DATE AS day, hour(received_at)::INTEGER AS hour_of_day, genre,
       count(*) AS requests, coalesce(sum(length(lyrics)), 0)::BIGINT AS total_chars,
       avg(probability) AS mean_probability
FROM lyric_requests LEFT JOIN ranked ON id = request_id AND genre_rank = 1 GROUP BY 1, 2, 3
"""

DAILY_ACCURACY = f"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS id, added_at, genre, lyrics, 'current' AS model_name
    FROM contributed_songs WHERE {USABLE_ROW_FILTER}),
{SCORED_CTE}
SELECT added_at::DATE AS day, count(*) AS songs, count(*) FILTER (hit) AS correct,
       count(*) FILTER (is_unknown) AS unknown_songs, avg(hit::INTEGER) AS accuracy
FROM scored GROUP BY day
"""

DAILY_REPLY_OUTCOMES = f"""
WITH {REPLIES_CTE}
SELECT answered_at::DATE AS day, outcome, coalesce(error, '') AS message, count(*) AS replies
FROM replies GROUP BY 1, 2, 3
"""
