"""Brute-force DuckDB reference queries for the expected output of the jobs of the same name."""

NEAR_DUPLICATE_DOCUMENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept,
       1::BIGINT AS n_rows
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n
"""

NEAR_DUPLICATE_EMBEDDINGS = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x != 0]) > 0
), links AS (
    SELECT x.vec_id AS a, y.vec_id AS b
    FROM usable x JOIN usable y ON x.label = y.label AND len(x.v) = len(y.v)
    WHERE x.vec_id != y.vec_id AND list_cosine_similarity(x.v, y.v) >= 0.93
), reachable(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT vec_id, b FROM reachable JOIN links ON a = other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reachable GROUP BY vec_id
"""
