"""DuckDB SQL for the queries in ``plans.scoring``."""

from versewood.plans.shared_sql import (
    NO_LYRICS_ERROR,
    RANKED_CTE,
    REQUEST_TEXTS_CTE,
    VOTES_CTE,
    format_caption,
)


def _catalog_texts_cte(condition: str) -> str:
    return f"""texts AS (
        SELECT song_id AS id, artist_name, genre AS own_genre, lyrics, 'current' AS model_name
        FROM catalog_songs WHERE {condition})"""


CLASSIFIED_REQUESTS = f"""
WITH RECURSIVE {REQUEST_TEXTS_CTE}, {RANKED_CTE},
results AS (
    SELECT id AS request_id, arg_min(genre, genre_rank) AS genre, max(probability) AS probability,
           string_agg(genre, ', ' ORDER BY genre_rank) AS ranking
    FROM ranked GROUP BY id)
SELECT request_id, genre, probability, {format_caption("genre", "probability")} AS caption, ranking,
       {NO_LYRICS_ERROR} AS error
FROM lyric_requests LEFT JOIN results USING (request_id)
"""

DISTRIBUTIONS_BY_REQUESTED_MODEL = f"""
WITH RECURSIVE loadable AS (
    SELECT model_name FROM saved_models
    JOIN (SELECT model_name, count(DISTINCT tree_no) AS trees FROM model_nodes GROUP BY ALL)
        USING (model_name)
    WHERE len(genres) > 0 AND len(idf) = num_features AND trees = num_trees),
asked AS (
    SELECT request_id AS id, lyrics, coalesce(model_name, 'current') AS model_name
    FROM lyric_requests),
texts AS (SELECT * FROM asked JOIN loadable USING (model_name) WHERE lyrics <> ''),
{RANKED_CTE}
SELECT id AS request_id, model_name, genre, probability,
       coalesce({NO_LYRICS_ERROR}, CASE WHEN genre IS NULL THEN 'Failed to load model' END) AS error
FROM asked LEFT JOIN ranked USING (id, model_name)
"""

TOP_GENRES = f"""
WITH RECURSIVE {REQUEST_TEXTS_CTE}, {RANKED_CTE}
SELECT id AS request_id, genre_rank::INTEGER AS genre_rank, genre, probability,
       sum(probability) OVER (PARTITION BY id ORDER BY genre_rank) AS cumulative
FROM ranked WHERE genre_rank <= 3
"""

FOREST_VOTES = f"""
WITH RECURSIVE {_catalog_texts_cte("true")}, {VOTES_CTE}
SELECT id AS song_id, class_index::INTEGER AS class_index, genre, votes.votes, probability,
       row_number() OVER (PARTITION BY id ORDER BY votes.votes DESC, class_index) = 1 AS predicted
FROM votes LEFT JOIN model_genres USING (model_name, class_index)
"""

PREDICTION_EXPLANATIONS = f"""
WITH RECURSIVE {REQUEST_TEXTS_CTE}, {RANKED_CTE},
parents AS (
    SELECT model_name, tree_no, node_no AS parent_no, class_index, split_bucket AS bucket,
           share AS parent_share
    FROM node_shares),
contributions AS (
    SELECT id, genre, bucket, fsum(share - parent_share) / any_value(num_trees) AS contribution
    FROM ranked JOIN walk USING (id, model_name) JOIN saved_models USING (model_name)
    JOIN node_shares USING (model_name, tree_no, node_no, class_index)
    JOIN parents USING (model_name, tree_no, parent_no, class_index)
    WHERE genre_rank = 1 GROUP BY id, genre, bucket),
words AS (
    SELECT id, bucket, string_agg(DISTINCT term, ', ' ORDER BY term) AS terms
    FROM terms JOIN term_buckets USING (term) GROUP BY id, bucket)
SELECT id AS request_id,
       row_number() OVER (PARTITION BY id ORDER BY round(contribution, 9) DESC, bucket)::INTEGER
           AS reason_rank,
       genre, bucket::INTEGER AS bucket, contribution, terms
FROM contributions JOIN words USING (id, bucket)
WHERE contribution > 0.000001 QUALIFY reason_rank <= 3
"""

CATALOG_WITH_FILLED_GENRES = f"""
WITH RECURSIVE {_catalog_texts_cte("coalesce(genre, '') = '' AND lyrics <> ''")}, {RANKED_CTE}
SELECT song_id, coalesce(nullif(song.genre, ''), tag.genre) AS genre,
       CASE WHEN song.genre <> '' THEN 'given' WHEN tag.id IS NOT NULL THEN 'predicted'
            ELSE 'none' END AS origin,
       probability
FROM catalog_songs AS song LEFT JOIN ranked AS tag ON tag.id = song_id AND genre_rank = 1
"""

RESCORED_REQUESTS = f"""
WITH RECURSIVE texts AS (
    SELECT request_id AS id, lyrics, 'current' AS model_name FROM lyric_requests WHERE lyrics <> ''
    UNION ALL
    SELECT request_id, lyrics, 'previous' FROM lyric_requests
    WHERE lyrics <> ''
      AND received_at < (SELECT saved_at FROM saved_models WHERE model_name = 'current')),
{RANKED_CTE},
earlier AS (
    SELECT id, genre AS earlier_genre, probability AS earlier_probability
    FROM ranked WHERE genre_rank = 1 AND model_name = 'previous')
SELECT id AS request_id, genre, probability, earlier_genre, earlier_probability,
       CASE WHEN earlier_genre IS NULL THEN 'inserted' WHEN earlier_genre = genre THEN 'same'
            ELSE 'changed' END AS outcome
FROM ranked LEFT JOIN earlier USING (id) WHERE genre_rank = 1 AND model_name = 'current'
"""

ARTIST_GENRE_PROFILES = f"""
WITH RECURSIVE {_catalog_texts_cte("artist_name <> '' AND lyrics <> ''")}, {RANKED_CTE}
SELECT artist_name, genre, count(*) AS songs, avg(probability) AS mean_probability,
       count(*) FILTER (genre_rank = 1) AS top_songs
FROM texts JOIN ranked USING (id) GROUP BY artist_name, genre
"""

MOST_TYPICAL_SONGS = f"""
WITH RECURSIVE {_catalog_texts_cte("lyrics <> ''")}, {RANKED_CTE}
SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY round(probability, 9) DESC, id)::INTEGER
           AS song_rank,
       id AS song_id, own_genre, probability
FROM texts JOIN ranked USING (id) QUALIFY song_rank <= 25
"""

PUBLISHED_MODEL_AFTER_EACH_ATTEMPT = f"""
WITH RECURSIVE offers AS (
    SELECT model_name AS offered,
           len(genres) > 0 AND len(idf) = num_features AND coalesce(trees = num_trees, false)
               AS published,
           last_value(CASE WHEN published THEN model_name END IGNORE NULLS)
               OVER (ORDER BY saved_at, model_name) AS loaded
    FROM saved_models
    LEFT JOIN (SELECT model_name, count(DISTINCT tree_no) AS trees FROM model_nodes GROUP BY ALL)
        USING (model_name)),
texts AS (
    SELECT request_id || offered AS id, lyrics, offered AS model_name
    FROM lyric_requests, offers WHERE lyrics <> '' AND published),
{RANKED_CTE},
figures AS (
    SELECT model_name AS loaded, genre, class_index, favg(probability) AS mean_probability,
           count(*) FILTER (index_rank = 1) AS top_requests
    FROM model_genres LEFT JOIN ranked USING (model_name, genre, class_index) GROUP BY ALL)
SELECT offered AS model_name, genre, published, class_index::INTEGER AS class_index,
       mean_probability, top_requests
FROM offers LEFT JOIN figures USING (loaded)
"""
