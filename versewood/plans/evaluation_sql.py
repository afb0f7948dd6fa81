"""DuckDB SQL reference implementations of the exact queries in ``plans.evaluation``."""

from versewood.plans.shared_sql import (
    CORPUS_CTE,
    LEAF_PROBABILITIES_CTE,
    SCORED_CTE,
    SONGS_CTE,
    TERM_COUNTS_CTE,
    USABLE_ROW_FILTER,
)

_SONG_TEXTS_CTE = (
    f"{SONGS_CTE}, texts AS (SELECT *, 'current' AS model_name FROM songs)"
)

SAVED_MODEL_ACCURACY = f"""
WITH RECURSIVE {SONGS_CTE},
names AS (SELECT unnest(['current', 'previous']) AS model_name),
texts AS (SELECT *, unnest(['current', 'previous']) AS model_name FROM songs),
{SCORED_CTE}
SELECT model_name, count(id) AS songs, count(id) FILTER (hit) AS correct,
       count(id) FILTER (is_unknown) AS unknown_songs, avg(hit::INTEGER) AS accuracy,
       (SELECT max(n) / sum(n) FROM (SELECT count(*) AS n FROM songs GROUP BY genre))
           AS majority_share
FROM names LEFT JOIN scored USING (model_name) GROUP BY model_name
"""

CONFUSION_MATRIX = f"""
WITH RECURSIVE {_SONG_TEXTS_CTE}, {SCORED_CTE}
SELECT genre, predicted, count(*) AS songs,
       count(*) / sum(count(*)) OVER (PARTITION BY genre) AS genre_share
FROM scored GROUP BY genre, predicted
"""

GENRE_PRECISION_RECALL = f"""
WITH RECURSIVE {_SONG_TEXTS_CTE}, {SCORED_CTE},
counts AS (
    SELECT genre,
           (SELECT count(*) FROM scored WHERE scored.genre = known.genre) AS songs,
           (SELECT count(*) FROM scored WHERE predicted = known.genre) AS predicted_songs,
           (SELECT count(*) FROM scored WHERE predicted = known.genre AND hit) AS correct
    FROM (SELECT genre FROM songs
          UNION SELECT genre FROM model_genres WHERE model_name = 'current') AS known)
SELECT *, correct / nullif(predicted_songs, 0) AS precision_score,
       correct / nullif(songs, 0) AS recall_score,
       2 * correct / nullif(songs + predicted_songs, 0) AS f1_score
FROM counts
"""

TOP_K_ACCURACY = f"""
WITH RECURSIVE {_SONG_TEXTS_CTE}, {SCORED_CTE},
own_ranks AS (SELECT genre_rank FROM texts JOIN ranked USING (id, genre)),
counts AS (
    SELECT (class_index + 1)::INTEGER AS k, (SELECT count(*) FROM songs) AS songs,
           (SELECT count(*) FROM own_ranks WHERE genre_rank <= class_index + 1) AS hits
    FROM model_genres WHERE model_name = 'current')
SELECT *, hits / nullif(songs, 0) AS accuracy FROM counts
"""

CONFIDENCE_CALIBRATION = f"""
WITH RECURSIVE {_SONG_TEXTS_CTE}, {SCORED_CTE},
bands AS (
    SELECT least(floor(20 * probability), 19)::INTEGER AS band, count(*) AS n,
           avg(probability) AS mean_confidence, count(*) FILTER (hit) AS hits
    FROM scored GROUP BY band)
SELECT band, n AS songs, mean_confidence, hits / n AS accuracy,
       sum(n) OVER from_here / sum(n) OVER () AS coverage_from_here,
       sum(hits) OVER from_here / sum(n) OVER from_here AS accuracy_from_here
FROM bands WINDOW from_here AS (ORDER BY band DESC)
"""

ACCURACY_BY_DECADE = f"""
WITH RECURSIVE texts AS (
    SELECT song_id AS id, release_date, genre, lyrics, 'current' AS model_name
    FROM catalog_songs WHERE {USABLE_ROW_FILTER}),
{SCORED_CTE}
SELECT CASE WHEN release_date > 0 THEN release_date // 10 * 10 END AS decade, genre,
       count(*) AS songs, count(*) FILTER (hit) AS correct, avg(hit::INTEGER) AS accuracy
FROM scored GROUP BY 1, 2
"""

ACCURACY_BY_TREE_COUNT = f"""
WITH RECURSIVE {_SONG_TEXTS_CTE}, {LEAF_PROBABILITIES_CTE},
sizes AS (SELECT unnest(range(10, 101, 10))::INTEGER AS n_trees),
partial_votes AS (
    SELECT id, model_name, n_trees, class_index, fsum(share) AS votes
    FROM leaf_shares JOIN sizes ON tree_no < n_trees GROUP BY ALL),
winners AS (
    SELECT id, n_trees, first(genre ORDER BY votes DESC, class_index) AS predicted
    FROM partial_votes JOIN model_genres USING (model_name, class_index) GROUP BY id, n_trees),
compared AS (
    SELECT id, n_trees, predicted = genre AS hit,
           predicted = arg_max(predicted, n_trees) OVER (PARTITION BY id) AS agrees
    FROM winners JOIN texts USING (id))
SELECT n_trees, count(id) AS songs, count(id) FILTER (hit) AS correct,
       avg(hit::INTEGER) AS accuracy, avg(agrees::INTEGER) AS agreement
FROM sizes LEFT JOIN compared USING (n_trees) GROUP BY n_trees
"""

BUCKET_IMPORTANCE = f"""
WITH {CORPUS_CTE}, texts AS (SELECT * FROM corpus), {TERM_COUNTS_CTE},
worths AS (
    SELECT split_bucket::INTEGER AS bucket, num_trees, gain * list_sum(class_counts) AS product,
           product / sum(product) OVER (PARTITION BY tree_no) AS worth
    FROM model_nodes JOIN saved_models USING (model_name)
    WHERE model_name = 'current' AND left_no >= 0),
tested AS (
    SELECT bucket, count(*) AS splits, sum(worth / num_trees) AS importance
    FROM worths GROUP BY bucket),
words AS (
    SELECT bucket, first(term ORDER BY n DESC, term) AS top_term
    FROM (SELECT term, count(*) AS n FROM terms GROUP BY term) JOIN term_buckets USING (term)
    GROUP BY bucket),
usage AS (SELECT bucket, count(*) AS n FROM term_counts GROUP BY bucket)
SELECT bucket, splits, importance, top_term, coalesce(n, 0) AS songs
FROM tested LEFT JOIN words USING (bucket) LEFT JOIN usage USING (bucket)
"""
