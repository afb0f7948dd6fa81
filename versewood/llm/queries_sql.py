"""DuckDB reference SQL for the parts of :mod:`queries` expressible in SQL, used in parity tests."""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

# Bitwise CRC-32 of doc_id as a decimal string. 3988292384 is the reflected polynomial 0xEDB88320.
_ID_CHECKSUM = """xor(4294967295, list_reduce(
    flatten([[(ascii(digit) >> shift) & 1 FOR shift IN range(8)]
             FOR digit IN string_split(doc_id::VARCHAR, '')]),
    lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * 3988292384),
    4294967295))"""

# The end token is represented by the empty string, which cannot collide with a word.
UNIGRAM_SCORES = rf"""
WITH tokens AS (
    SELECT doc_id, {_ID_CHECKSUM} % 10 = 0 AS held_out,
           unnest(list_append(regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT n FROM totals) AS train_tokens,
       fsum(log10((coalesce(seen, 0) + 0.1::DOUBLE)
                  / (SELECT n + 0.1::DOUBLE * (v + 1) FROM totals))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""
