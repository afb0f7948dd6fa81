"""DuckDB common table expressions (CTEs) shared by the ``*_sql`` modules.

They implement tokenization, hashing and forest traversal independently of Spark. ``TERMS_CTE``
and the CTEs built on it require a preceding ``texts(id, lyrics)`` CTE. For scoring, ``texts`` must
also include the ``model_name`` to score with, and the statement must start with ``WITH RECURSIVE``.
"""

# Standard English stop words, excluding those with an apostrophe, which never match a token.
STOP_WORDS = """
a about above after again against all am an and any are as at be because been before being below
between both but by can cannot could did do does doing don down during each few for from further
had has have having he her here hers herself him himself his how i if in into is it its itself just
me more most my myself no nor not now of off on once only or other ought our ours ourselves out over
own s same she should so some such t than that the their theirs them themselves then there these
they this those through to too under until up very was we were what when where which while who whom
why will with would you your yours yourself yourselves
""".split()

USABLE_ROW_FILTER = "genre <> '' AND lyrics <> ''"
NO_LYRICS_ERROR = "CASE WHEN coalesce(lyrics, '') = '' THEN 'No lyrics provided' END"


def slot(key: str, num_buckets: int = 100) -> str:
    """Return SQL that hashes a key to a bucket for a deterministic split."""
    return f"(('0x' || left(md5('42:' || coalesce({key}, '')), 8))::BIGINT % {num_buckets})"


def side(key: str) -> str:
    """Return SQL that assigns a key to 'train' or 'test' in an 80/20 split."""
    return f"CASE WHEN {slot(key)} < 80 THEN 'train' ELSE 'test' END"


def format_percent(probability: str) -> str:
    """Return SQL that formats a probability as a percentage, rounded half up to two decimals."""
    decimal_expr = f"{probability}::VARCHAR::DECIMAL(30, 25)"
    return f"(round({decimal_expr} * 100, 2)::DECIMAL(9, 2)::VARCHAR || '%')"


def format_caption(genre: str, probability: str) -> str:
    """Return SQL that formats the predicted genre and its probability as a caption."""
    return f"'Predicted Genre: ' || {genre} || ' (' || {format_percent(probability)} || ')'"


CORPUS_CTE = """
corpus AS MATERIALIZED (
    SELECT row_number() OVER () AS id, * FROM (
        SELECT 'catalog_songs' AS source, artist_name, track_name,
               release_date::VARCHAR AS release_date, genre, lyrics
        FROM catalog_songs
        UNION ALL
        SELECT 'contributed_songs', artist_name, track_name, release_date, genre, lyrics
        FROM contributed_songs))"""

SONGS_CTE = f"""{CORPUS_CTE},
songs AS (SELECT * FROM corpus WHERE {USABLE_ROW_FILTER})"""


def lower(text: str) -> str:
    """Return SQL for full Unicode lowercasing; DuckDB lacks the dotted I and final sigma rules."""
    dotted_i_expr = f"replace({text}, chr(304), 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted_i_expr}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


TERMS_CTE = f"""
tokens AS (
    SELECT id, generate_subscripts(words, 1) - 1 AS pos, unnest(words) AS token
    FROM (SELECT DISTINCT id, regexp_extract_all({lower("lyrics")}, '[a-z0-9_]+') AS words
          FROM texts)),
terms AS MATERIALIZED (
    SELECT id, pos AS token_pos, token AS term FROM tokens
    WHERE token NOT IN {tuple(STOP_WORDS)})"""


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value})::HUGEINT * {factor} % 4294967296)"


def _rotate_left(value: str, bits: int) -> str:
    return f"({_multiply_uint32(value, 2**bits)} + ({value}) // {2 ** (32 - bits)})"


def _murmur3_mix_block(block: str) -> str:
    return _multiply_uint32(
        _rotate_left(_multiply_uint32(block, 0xCC9E2D51), 15), 0x1B873593
    )


def _read_block(index: str) -> str:
    return " + ".join(
        f"ascii(substr(term, 4 * {index} + {i + 1}, 1)) * {256**i}" for i in range(4)
    )


# MurmurHash3 (x86, 32-bit, seed 42) of each term, interpreted as a signed integer, modulo 10000.
TERM_COUNTS_CTE = f"""{TERMS_CTE},
hashed AS (
    SELECT term,
           list_reduce(
               list_transform(range(length(term) // 4), lambda i: {_murmur3_mix_block(_read_block("i"))}),
               lambda h, k: ({_rotate_left("xor(h, k)", 13)} * 5 + {0xE6546B64}) % 4294967296,
               42::HUGEINT) AS h0,
           xor(xor(h0, {_murmur3_mix_block(_read_block("(length(term) // 4)"))}), length(term)) AS h1,
           {_multiply_uint32("xor(h1, h1 >> 16)", 0x85EBCA6B)} AS h2,
           {_multiply_uint32("xor(h2, h2 >> 13)", 0xC2B2AE35)} AS h3,
           xor(h3, h3 >> 16) AS h4,
           CASE WHEN h4 >= 2147483648 THEN h4 - 4294967296 ELSE h4 END AS signed_hash
    FROM (SELECT DISTINCT term FROM terms)),
term_buckets AS MATERIALIZED (
    SELECT term, ((signed_hash % 10000 + 10000) % 10000)::INTEGER AS bucket FROM hashed),
term_counts AS MATERIALIZED (
    SELECT id, bucket, count(*) AS term_count
    FROM terms JOIN term_buckets USING (term) GROUP BY ALL)"""

MODEL_WEIGHTS_CTE = """
model_weights AS (
    SELECT model_name, generate_subscripts(idf, 1) - 1 AS bucket, unnest(idf) AS idf
    FROM saved_models)"""

MODEL_GENRES_CTE = """
model_genres AS (
    SELECT model_name, generate_subscripts(genres, 1) - 1 AS class_index, unnest(genres) AS genre
    FROM saved_models)"""

# `walk` has one row per text and visited tree node, including the node's parent.
LEAF_PROBABILITIES_CTE = f"""{TERM_COUNTS_CTE}, {MODEL_WEIGHTS_CTE}, {MODEL_GENRES_CTE},
features AS MATERIALIZED (
    SELECT id, model_name, bucket AS split_bucket, term_count * idf AS value
    FROM texts JOIN term_counts USING (id) JOIN model_weights USING (model_name, bucket)),
walk AS (
    SELECT id, model_name, tree_no, node_no, NULL::BIGINT AS parent_no
    FROM texts JOIN model_nodes USING (model_name) WHERE node_no = 0
    UNION ALL
    SELECT id, model_name, tree_no,
           CASE WHEN coalesce(value, 0) <= threshold THEN left_no ELSE right_no END, node_no
    FROM walk JOIN model_nodes USING (model_name, tree_no, node_no)
    LEFT JOIN features USING (id, model_name, split_bucket)
    WHERE left_no >= 0),
node_shares AS (
    SELECT model_name, tree_no, node_no, split_bucket, left_no < 0 AS is_leaf,
           generate_subscripts(class_counts, 1) - 1 AS class_index,
           unnest(class_counts) / list_sum(class_counts) AS share
    FROM model_nodes),
leaf_shares AS (
    SELECT id, model_name, tree_no, class_index, share
    FROM walk JOIN node_shares USING (model_name, tree_no, node_no) WHERE is_leaf)"""

VOTES_CTE = f"""{LEAF_PROBABILITIES_CTE},
votes AS (
    SELECT id, model_name, class_index, fsum(share) AS votes, favg(share) AS probability
    FROM leaf_shares GROUP BY ALL)"""

# `genre_rank` breaks ties by genre name, `index_rank` by lowest class index.
RANKED_CTE = f"""{VOTES_CTE},
ranked AS MATERIALIZED (
    SELECT *,
           row_number() OVER (
               PARTITION BY id, model_name ORDER BY probability DESC, genre) AS genre_rank,
           row_number() OVER (
               PARTITION BY id, model_name ORDER BY probability DESC, class_index) AS index_rank
    FROM votes JOIN model_genres USING (model_name, class_index))"""

# Adds the prediction and its evaluation flags to `texts`, which must have a `genre` column.
SCORED_CTE = f"""{RANKED_CTE},
scored AS (
    SELECT texts.*, ranked.genre AS predicted, probability, ranked.genre = texts.genre AS hit,
           NOT list_contains(genres, texts.genre) AS is_unknown
    FROM texts JOIN ranked USING (id, model_name) JOIN saved_models USING (model_name)
    WHERE index_rank = 1)"""

REQUEST_TEXTS_CTE = """
texts AS (
    SELECT request_id AS id, lyrics, 'current' AS model_name
    FROM lyric_requests WHERE lyrics <> '')"""

REQUIRED_COLUMNS = ["artist_name", "track_name", "release_date", "genre", "lyrics"]


def _fields(record: str) -> str:
    return f"""list_transform(
        regexp_extract_all(',' || {record}, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)"""


_FIELDS_BY_NAME = ", ".join(
    f"nullif(fields[list_position(header, '{name}')], '') AS {name}"
    for name in REQUIRED_COLUMNS
)

UPLOAD_RECORDS_CTE = rf"""
files AS (
    SELECT upload_id, csv_text,
           regexp_extract(csv_text, '^\x{{FEFF}}?([^\r\n]*)', 1) AS first_line,
           CASE WHEN first_line <> '' THEN {_fields("first_line")} ELSE [] END AS header
    FROM csv_uploads),
checked AS (
    SELECT *, list_filter({REQUIRED_COLUMNS}, lambda n: NOT list_contains(header, n)) AS missing,
           CASE WHEN coalesce(csv_text, '') = '' THEN 'empty'
                WHEN len(string_split(csv_text, '"')) % 2 = 0 THEN 'cut_off'
                WHEN NOT list_has_all(header, {REQUIRED_COLUMNS}) THEN 'missing_columns'
                ELSE 'accepted' END AS outcome
    FROM files),
lines AS (
    SELECT upload_id, header, generate_subscripts(parts, 1) - 1 AS record_no, unnest(parts) AS line
    FROM (SELECT *, regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\r\n])+') AS parts
          FROM checked WHERE outcome = 'accepted')),
records AS (
    SELECT upload_id, record_no::INTEGER AS record_no, {_FIELDS_BY_NAME},
           len(fields) > len(header) AS overlong
    FROM (SELECT *, {_fields("line")} AS fields FROM lines WHERE record_no > 0))"""

REPLIES_CTE = """
bodies AS (
    SELECT DISTINCT reply_id, answered_at,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END
               AS object
    FROM reply_log),
members AS (
    SELECT reply_id, key, type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number,
           type = 'VARCHAR' AS is_string, value ->> '$' AS content
    FROM bodies, json_each(coalesce(object, '{}'))),
replies AS (
    SELECT reply_id, answered_at, count(key) AS n_members,
           max(content) FILTER (key = 'error' AND is_string) AS error,
           CASE WHEN object IS NOT NULL AND coalesce(bool_and(is_number), true) THEN 'result'
                WHEN error IS NOT NULL THEN 'error' ELSE 'unreadable' END AS outcome
    FROM bodies LEFT JOIN members USING (reply_id) GROUP BY reply_id, answered_at, object)"""
