"""Brute-force DuckDB reference queries for the jobs in `queries` that can be expressed in SQL."""

DROP_COMMON_LINES = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
numbered AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM numbered),
judged AS (SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS is_common FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_common) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_common), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

GROUP_NEAR_DUPLICATES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3])
                                    FOR i IN generate_series(1, greatest(len(words) - 3, 1))]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

GROUP_SIMILAR_EMBEDDINGS = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93),
reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION SELECT vec_id, other FROM reach JOIN links ON one = reached)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
       min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reach GROUP BY vec_id
"""

MINE_PHRASES = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents),
split AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM split GROUP BY lang),
occurrences AS (
    SELECT lang, unnest([words[i : i + size - 1] FOR i IN generate_series(1, len(words) - size + 1)]) AS words
    FROM split, generate_series(1, 5) AS sizes(size)),
frequent AS (SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL HAVING count(*) >= 100),
candidates AS (SELECT *, array_to_string(words, ' ') AS phrase FROM frequent WHERE len(words) > 1),
cuts AS (
    SELECT *, unnest(generate_series(1, len(words) - 1)) AS k FROM candidates c
    WHERE NOT EXISTS (
        FROM candidates longer
        WHERE longer.lang = c.lang AND len(longer.words) > len(c.words) AND longer.f >= c.f
          AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' '))),
weakest AS (
    SELECT c.lang, phrase, c.f AS a, head.f AS l, tail.f AS r, n,
           (1000::HUGEINT * c.f * n // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts c JOIN totals USING (lang)
    JOIN frequent head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN frequent tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest QUALIFY rank <= 2000
"""
