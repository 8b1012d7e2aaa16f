"""Brute-force reference implementations of some of the `queries`, in DuckDB SQL."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT q.vec_id AS query_id,
       (row_number() OVER (
           PARTITION BY q.vec_id ORDER BY list_inner_product(q.vector, v.vector) DESC, v.vec_id
       ))::INT AS rank,
       v.vec_id,
       list_inner_product(q.vector, v.vector)::BIGINT AS score
FROM vectors q
JOIN vectors v ON v.vec_id != q.vec_id
WHERE q.vec_id % 50 = 0
QUALIFY rank <= 5
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER four AS shingle
    FROM words
    WINDOW four AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place <= greatest(n - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n_shingles, min(target) AS component_id
FROM reached JOIN sizes USING (doc_id)
GROUP BY ALL
"""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents
), numbered AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM numbered
), boilerplate AS (
    SELECT bare, true AS goes FROM lines WHERE bare != ''
    GROUP BY bare HAVING count(DISTINCT source) >= 5
), cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(goes) AS n_removed_lines,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL), '') AS text
    FROM lines LEFT JOIN boilerplate USING (bare)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed_lines, 0) AS n_removed_lines,
       cleaned.text
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
