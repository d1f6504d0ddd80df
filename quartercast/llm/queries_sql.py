"""DuckDB reference queries for the parts of the corpus reports that do not depend on a trained model."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORDS_CTE = f"split AS (SELECT doc_id, text, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents)"
_LOWER_WORDS_CTE = f"""split AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS}), {_WORD_PATTERN}) AS words FROM documents)"""
_WORD_POSITIONS_CTE = "placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)"


def _windows(width: int) -> str:
    return f"""windows AS (
    SELECT doc_id, unnest(range(1, len(words) - {width} + 2)) AS place,
        unnest([array_to_string(words[i:i + {width} - 1], ' ') FOR i IN range(1, len(words) - {width} + 2)]) AS content
    FROM split)"""


CLOSE_COPY_GROUPS = f"""
WITH RECURSIVE {_LOWER_WORDS_CTE}, {_windows(4)},
shingles AS (
    SELECT doc_id, content FROM windows
    UNION SELECT doc_id, array_to_string(words, ' ') FROM split WHERE len(words) BETWEEN 1 AND 3),
sizes AS (SELECT doc_id, count(content) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (content) GROUP BY ALL),
links AS (
    SELECT one, other, 2 * shared.n = a.n + b.n AS same
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)),
reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON one = target)
SELECT doc_id, n AS n_shingles, min(target) AS component_id,
    coalesce((SELECT min(other) FROM links WHERE same AND one = doc_id), doc_id) AS class_id
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

REPEATED_PASSAGES = f"""
WITH {_WORDS_CTE}, {_WORD_POSITIONS_CTE}, {_windows(20)},
repeats AS (FROM windows QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS joined
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(joined, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

BASIC_QUALITY_COUNTS = f"""
WITH {_WORDS_CTE}, {_windows(5)},
repeats AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS place FROM repeats) GROUP BY doc_id),
lined AS (
    SELECT *, [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM split)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""

UNIGRAM_SCORES = f"""
WITH {_LOWER_WORDS_CTE},
tokens AS (SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out, unnest(words || ['']) AS token FROM split),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
    (SELECT coalesce(sum(c), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (SELECT coalesce(sum(c + 1), 0) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""
