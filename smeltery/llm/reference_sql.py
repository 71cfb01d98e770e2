"""Reference implementations of the exact corpus queries in DuckDB SQL.

They use all-pairs comparisons, so they are only suitable for small tables.
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors AS q JOIN vectors AS c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id,
    score
FROM scores
QUALIFY rank <= 5
"""

_LOWERCASED_DOCS_SQL = """
SELECT
    doc_id,
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS text
FROM documents
"""

EXACT_DUPLICATES_SQL = f"""
SELECT
    doc_id,
    max(doc_id) OVER equals AS keep_id,
    count(*) OVER equals AS group_size,
    doc_id = max(doc_id) OVER equals AS kept,
    sha256(text) AS text_sha256
FROM ({_LOWERCASED_DOCS_SQL})
WINDOW equals AS (PARTITION BY text)
"""

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM ({_LOWERCASED_DOCS_SQL})
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))
    ]) AS shingle
    FROM texts
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM common JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n + b.n - shared)
), reach (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n
"""
