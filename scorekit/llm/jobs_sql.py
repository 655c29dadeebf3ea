"""Brute-force DuckDB reference queries for testing the corpus jobs that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

from scorekit.llm.punctuation import UNSPACED_SCRIPTS

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
_UNSPACED_CHAR_RANGES = "".join(
    f"{chr(start)}-{chr(end)}" for start, end in UNSPACED_SCRIPTS
)
_SEGMENTED_TEXT = rf"regexp_replace(lower(coalesce(text, '')), '[{_UNSPACED_CHAR_RANGES}]', ' \0 ', 'g')"
_NORMALIZED_WORDS = (
    rf"regexp_extract_all({_SEGMENTED_TEXT}, '[\pL\pM\pN\x00-\x08\x0E-\x1F\x7F]+')"
)


def _shingles(table: str, key: str, words_expr: str, width: int | str) -> str:
    """Build SQL returning one row per distinct shingle per key, with the key's shingle count as ``size``."""
    start_positions_expr = f"range(1, greatest(len(words) - {width}, 0) + 2)"
    shingles_expr = f"[array_to_string(words[i:i + {width} - 1], ' ') FOR i IN {start_positions_expr}]"
    return f"""
    SELECT *, count(*) OVER (PARTITION BY {key}) AS size
    FROM (SELECT DISTINCT {key}, unnest({shingles_expr}) AS shingle
          FROM (SELECT {key}, {words_expr} AS words FROM {table}) WHERE len(words) > 0)"""


JACCARD_COMPONENTS_SQL = f"""
WITH RECURSIVE shingles AS MATERIALIZED ({_shingles("documents", "doc_id", _WORDS, 3)}),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id)
SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id)
GROUP BY doc_id
"""

CONTAINED_ITEMS_SQL = f"""
WITH widths AS (SELECT DISTINCT least(len({_NORMALIZED_WORDS}), 5) AS width FROM benchmark),
quotable AS (
    SELECT DISTINCT doc_id, shingle
    FROM ({_shingles("documents JOIN widths ON width > 0", "doc_id, width", _NORMALIZED_WORDS, "width")})),
contained AS (
    SELECT doc_id, item_id, count(*) / items.size AS containment
    FROM quotable
    JOIN ({_shingles("benchmark", "item_id", _NORMALIZED_WORDS, 5)}) items USING (shingle)
    GROUP BY doc_id, item_id, items.size
    HAVING containment >= 0.8)
SELECT doc_id,
       count(containment) > 0 AS contaminated,
       coalesce(max(containment), 0) AS containment,
       coalesce(list(item_id ORDER BY item_id) FILTER (item_id IS NOT NULL), []) AS item_ids
FROM documents LEFT JOIN contained USING (doc_id)
GROUP BY doc_id
"""

_TERMS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"

TOP_DOCUMENTS_SQL = f"""
WITH postings AS MATERIALIZED (
    SELECT doc_id, term, count(*) AS tf, (sum(count(*)) OVER (PARTITION BY doc_id))::BIGINT AS n
    FROM (SELECT doc_id, unnest({_TERMS}) AS term FROM documents) GROUP BY doc_id, term),
corpus AS (SELECT count(DISTINCT doc_id) AS n_documents, sum(tf)::BIGINT AS n_terms FROM postings),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, corpus GROUP BY term, n_documents),
scores AS (
    SELECT item_id, doc_id,
           sum(weight * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * n_documents // n_terms))))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, unnest({_TERMS}) AS term FROM benchmark)
    JOIN weights USING (term) JOIN postings USING (term), corpus
    GROUP BY item_id, doc_id)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""


def _lloyd_iteration_sql(number: int) -> str:
    """Build the CTEs for one k-means iteration: assign vectors to the nearest centroid, then update centroids."""
    return f"""
assigned_{number} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((x - c) * (x - c))::BIGINT AS distance
    FROM cells JOIN centroids_{number} USING (i) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1),
centroids_{number + 1} AS MATERIALIZED (
    SELECT cluster, i, coalesce((total - (total % n + n) % n) // n, c)::BIGINT AS c
    FROM centroids_{number} LEFT JOIN (
        SELECT cluster, i, sum(x) AS total, count(*) AS n
        FROM cells JOIN assigned_{number} USING (vec_id) GROUP BY cluster, i) USING (cluster, i))"""


CLUSTER_ASSIGNMENTS_SQL = f"""
WITH kept AS (
    SELECT vec_id, embedding, (row_number() OVER (ORDER BY sha256('3:' || vec_id)) - 1)::INT AS draw
    FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
cells AS MATERIALIZED (
    SELECT vec_id, draw, unnest(range(64)) AS i, floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS x FROM kept),
centroids_0 AS MATERIALIZED (SELECT draw AS cluster, i, x AS c FROM cells WHERE draw < 8),
{",".join(map(_lloyd_iteration_sql, range(11)))}
SELECT vec_id, cluster, distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia,
       centroid_sha256
FROM assigned_10
JOIN (SELECT cluster, sha256(string_agg(c, ',' ORDER BY i)) AS centroid_sha256 FROM centroids_10 GROUP BY cluster)
USING (cluster)
"""
