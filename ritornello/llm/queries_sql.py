"""Brute-force DuckDB SQL reference queries for testing the two similarity joins at their default settings."""

_CONNECTED_COMPONENTS_CTE = """
reached(id, other) AS (SELECT a, b FROM links UNION SELECT id, b FROM reached JOIN links ON a = other),
lowest AS (SELECT id, min(other) AS class_id FROM reached GROUP BY id),
degrees AS (SELECT a AS id, count(*) AS n_links FROM links GROUP BY a)"""

NEAR_DUPLICATE_TEXTS = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
grams AS (
    SELECT DISTINCT doc_id,
           unnest([coalesce(array_to_string(words[i + 1 : i + 5], ' '), '')
                   FOR i IN range(greatest(len(words) - 4, 1))]) AS gram
    FROM words),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM grams),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b
    FROM sized x JOIN sized y ON x.gram = y.gram AND x.doc_id <> y.doc_id
    GROUP BY x.doc_id, y.doc_id, x.size, y.size
    HAVING count(*) / (x.size + y.size - count(*)) >= 0.8),
{_CONNECTED_COMPONENTS_CTE}
SELECT doc_id, coalesce(class_id, doc_id) AS class_id, coalesce(n_links, 0) AS n_links,
       coalesce(lowest.class_id, doc_id) = doc_id AS kept
FROM documents LEFT JOIN lowest ON lowest.id = doc_id LEFT JOIN degrees ON degrees.id = doc_id"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, label, [coalesce(x, 0)::DOUBLE FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b
    FROM usable x JOIN usable y ON x.label = y.label AND x.vec_id <> y.vec_id
    WHERE list_cosine_similarity(x.vector, y.vector) >= 0.98),
{_CONNECTED_COMPONENTS_CTE}
SELECT vec_id, coalesce(n_links, 0) AS n_links, coalesce(class_id, vec_id) AS component_id,
       component_id = vec_id AS kept
FROM embeddings LEFT JOIN lowest ON lowest.id = vec_id LEFT JOIN degrees ON degrees.id = vec_id"""
