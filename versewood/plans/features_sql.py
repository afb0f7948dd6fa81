"""DuckDB SQL for the exact queries in ``plans.features``, plus baselines for approximate ones."""

from versewood.plans.shared_sql import (
    CORPUS_CTE,
    MODEL_WEIGHTS_CTE,
    REQUEST_TEXTS_CTE,
    SONGS_CTE,
    TERM_COUNTS_CTE,
    TERMS_CTE,
    USABLE_ROW_FILTER,
    side,
)

_CATALOG_TEXTS_CTE = "texts AS (SELECT song_id AS id, lyrics FROM catalog_songs)"
_CORPUS_TEXTS_CTE = f"{CORPUS_CTE}, texts AS (SELECT * FROM corpus)"
_SONG_TEXTS_CTE = f"{SONGS_CTE}, texts AS (SELECT * FROM songs)"
_TRAINING_TEXTS_CTE = (
    f"{SONGS_CTE}, texts AS (SELECT * FROM songs WHERE {side('lyrics')} = 'train')"
)

SONG_TOKENS = f"""
WITH {_CATALOG_TEXTS_CTE}, {TERMS_CTE}
SELECT id AS song_id, pos::INTEGER AS pos, token FROM tokens
"""

SONG_TERMS = f"""
WITH {_CATALOG_TEXTS_CTE}, {TERMS_CTE}
SELECT id AS song_id, (row_number() OVER (PARTITION BY id ORDER BY token_pos) - 1)::INTEGER AS pos,
       term
FROM terms
"""

HASHED_TERM_COUNTS = f"""
WITH {_CATALOG_TEXTS_CTE}, {TERM_COUNTS_CTE}
SELECT id AS song_id, bucket, term_count FROM term_counts
"""

IDF_WEIGHTS = f"""
WITH {_TRAINING_TEXTS_CTE}, {TERM_COUNTS_CTE},
frequencies AS (
    SELECT bucket::INTEGER AS bucket, (SELECT count(*) FROM texts) AS train_rows,
           count(id) AS doc_freq
    FROM range(10000) AS buckets(bucket) LEFT JOIN term_counts USING (bucket) GROUP BY bucket)
SELECT *, ln((train_rows + 1) / (doc_freq + 1)) AS idf FROM frequencies
"""

TFIDF_FEATURES = f"""
WITH texts AS (
    SELECT song_id AS id, lyrics, {side("lyrics")} AS side FROM catalog_songs WHERE {USABLE_ROW_FILTER}),
{TERM_COUNTS_CTE}
SELECT id AS song_id, bucket, side,
       term_count * ln(((SELECT count(*) FROM texts WHERE side = 'train') + 1)
                       / (count(*) FILTER (side = 'train') OVER (PARTITION BY bucket) + 1))
           AS weight
FROM texts JOIN term_counts USING (id)
"""

REQUEST_FEATURES = f"""
WITH {REQUEST_TEXTS_CTE}, {TERM_COUNTS_CTE}, {MODEL_WEIGHTS_CTE}
SELECT id AS request_id, term_counts.bucket, term_count * idf AS weight
FROM term_counts JOIN model_weights USING (bucket) WHERE model_name = 'current'
"""

LABEL_DICTIONARY = f"""
WITH {_TRAINING_TEXTS_CTE}
SELECT genre, count(*) AS train_rows,
       (row_number() OVER (ORDER BY count(*) DESC, genre) - 1)::INTEGER AS label_index
FROM texts GROUP BY genre
"""

ENCODED_LABELS = f"""
WITH dictionary AS (
    SELECT genre, row_number() OVER (ORDER BY count(*) DESC, genre) - 1 AS number
    FROM catalog_songs WHERE {USABLE_ROW_FILTER} GROUP BY genre)
SELECT artist_name, track_name, genre,
       coalesce(number, (SELECT count(*) FROM dictionary))::INTEGER AS label_index,
       number IS NOT NULL AS known
FROM contributed_songs LEFT JOIN dictionary USING (genre)
"""

BUCKET_COLLISIONS = f"""
WITH {_CORPUS_TEXTS_CTE}, {TERM_COUNTS_CTE},
vocabulary AS (SELECT term, count(*) AS n FROM terms GROUP BY term)
SELECT bucket, count(*) AS distinct_terms, sum(n)::BIGINT AS occurrences,
       first(term ORDER BY n DESC, term) AS top_term, max(n) / sum(n) AS top_share
FROM vocabulary JOIN term_buckets USING (term) GROUP BY bucket
"""

GENRE_TOP_TERMS = f"""
WITH {_SONG_TEXTS_CTE}, {TERMS_CTE},
term_idf AS (
    SELECT term, ln(((SELECT count(*) FROM songs) + 1) / (count(DISTINCT id) + 1)) AS idf
    FROM terms GROUP BY term),
weighted AS (
    SELECT genre, term, count(*) AS occurrences, count(*) * any_value(idf) AS weight
    FROM songs JOIN terms USING (id) JOIN term_idf USING (term) GROUP BY genre, term)
SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY weight DESC, term)::INTEGER AS term_rank,
       term, occurrences, weight
FROM weighted QUALIFY term_rank <= 20
"""

TERM_COVERAGE_BY_GENRE = f"""
WITH {_SONG_TEXTS_CTE}, {TERMS_CTE},
sizes AS (
    SELECT genre, coalesce(n_tokens, 0) AS n_tokens, coalesce(n_terms, 0) AS n_terms
    FROM songs
    LEFT JOIN (SELECT id, count(*) AS n_tokens FROM tokens GROUP BY id) USING (id)
    LEFT JOIN (SELECT id, count(*) AS n_terms FROM terms GROUP BY id) USING (id))
SELECT genre, count(*) AS songs, sum(n_tokens)::BIGINT AS tokens, sum(n_terms)::BIGINT AS terms,
       1 - sum(n_terms) / nullif(sum(n_tokens), 0) AS stop_share,
       count(*) FILTER (n_terms = 0) AS termless_songs, max(n_terms) AS max_terms
FROM sizes GROUP BY genre
"""

EXACT_VOCABULARY_BY_GENRE = f"""
WITH {_SONG_TEXTS_CTE}, {TERMS_CTE}
SELECT genre, count(DISTINCT id) AS songs, count(term) AS terms,
       count(DISTINCT term) AS distinct_terms
FROM songs LEFT JOIN terms USING (id) GROUP BY ROLLUP (genre)
"""

EXACT_TERM_OCCURRENCES = f"""
WITH {_CORPUS_TEXTS_CTE}, {TERMS_CTE}
SELECT term, count(*) AS occurrences FROM terms GROUP BY term
"""
