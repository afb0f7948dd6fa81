"""DuckDB SQL for the exact queries in ``plans.traffic``."""

from versewood.plans.shared_sql import (
    NO_LYRICS_ERROR,
    REPLIES_CTE,
    REQUEST_TEXTS_CTE,
    SONGS_CTE,
    TERM_COUNTS_CTE,
    TERMS_CTE,
    format_caption,
    format_percent,
)

REQUEST_SIZES = f"""
WITH {REQUEST_TEXTS_CTE}, {TERMS_CTE}
SELECT request_id, coalesce(length(lyrics), 0)::INTEGER AS n_chars,
       coalesce(n, 0)::INTEGER AS n_terms, {NO_LYRICS_ERROR} AS error
FROM lyric_requests LEFT JOIN (SELECT id, count(*) AS n FROM terms GROUP BY id) ON id = request_id
"""

DAILY_FEATURE_DRIFT = f"""
WITH {SONGS_CTE},
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS id, * FROM (
        SELECT NULL::DATE AS day, lyrics FROM songs
        UNION ALL SELECT received_at::DATE, lyrics FROM lyric_requests)),
{TERM_COUNTS_CTE},
shares AS (
    SELECT day, bucket, sum(term_count) AS n, n / sum(n) OVER (PARTITION BY day) AS share
    FROM texts JOIN term_counts USING (id) GROUP BY day, bucket),
usual AS (SELECT bucket, share AS usual_share FROM shares WHERE day IS NULL),
compared AS (
    SELECT day, sum(n) AS n, 1 - sum(least(share, coalesce(usual_share, 0))) AS distance
    FROM shares LEFT JOIN usual USING (bucket) GROUP BY day)
SELECT day, requests, coalesce(n, 0)::BIGINT AS terms,
       CASE WHEN EXISTS (FROM usual) THEN distance END AS distance
FROM (SELECT received_at::DATE AS day, count(*) AS requests FROM lyric_requests GROUP BY day)
LEFT JOIN compared USING (day)
"""

MODEL_AVAILABILITY = """
WITH demand AS (
    SELECT coalesce(model_name, 'current') AS model_name, count(*) AS n
    FROM lyric_requests GROUP BY 1),
forests AS (SELECT model_name, count(DISTINCT tree_no) AS trees FROM model_nodes GROUP BY 1),
checked AS (
    SELECT model_name, coalesce(n, 0) AS requests,
           CASE WHEN genres IS NULL THEN 'it is not among the saved models'
                WHEN len(genres) = 0 THEN 'it has no genres'
                WHEN len(idf) <> num_features
                    THEN format('it has {} of {} weights', len(idf), num_features)
                WHEN trees IS DISTINCT FROM num_trees
                    THEN format('it has {} of {} trees', coalesce(trees, 0), num_trees) END AS flaw
    FROM saved_models LEFT JOIN forests USING (model_name) FULL JOIN demand USING (model_name))
SELECT model_name, flaw IS NULL AS loads, flaw, requests FROM checked
"""

_RANKED_MEMBERS_CTE = f"""{REPLIES_CTE},
ranked AS (
    SELECT reply_id, key AS genre, try_cast(content AS DOUBLE) AS probability,
           row_number() OVER (PARTITION BY reply_id ORDER BY probability DESC, key)::INTEGER
               AS genre_rank
    FROM replies JOIN members USING (reply_id) WHERE outcome = 'result')"""

REPLY_TOP_GENRES = f"""
WITH {_RANKED_MEMBERS_CTE}
SELECT reply_id, outcome, CASE WHEN outcome = 'result' THEN n_members END::INTEGER AS n_genres,
       genre, probability, {format_caption("genre", "probability")} AS caption, error
FROM replies LEFT JOIN (SELECT * FROM ranked WHERE genre_rank = 1 AND probability > 0)
    USING (reply_id)
"""

REPLY_RANKINGS = f"""
WITH {_RANKED_MEMBERS_CTE}
SELECT *, {format_percent("probability")} AS percent_text FROM ranked
"""
