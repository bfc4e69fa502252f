"""Brute-force DuckDB SQL reference queries for the corpus jobs that have exact results."""

from string import ascii_lowercase, ascii_uppercase

_TEXT = "coalesce(text, '')"
_LOWER_CASE = f"translate({_TEXT}, '{ascii_uppercase}', '{ascii_lowercase}')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_PLAIN_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_TERM_PATTERN = r"'[^\x00-\x40\x5B-\x60\x7B-\x7F]+'"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE}, {_WORD_PATTERN}) AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 4, 1)), lambda i: array_to_string(words[i + 1 : i + 5], ' ')
    )) AS shingle
    FROM docs WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 75 * (x.n + y.n - shared)
), reached AS (
    SELECT doc_id, doc_id AS other FROM docs
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

REPEATED_PASSAGES = f"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_TEXT}, {_WORD_PATTERN}) AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(range(len(words) - 49)) AS start, unnest(list_transform(
        range(len(words) - 49), lambda i: array_to_string(words[i + 1 : i + 50], ' ')
    )) AS passage
    FROM docs
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place, true AS gone
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage))
), placed AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM docs
)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), ''))
           AS kept_sha256
FROM docs LEFT JOIN placed USING (doc_id) LEFT JOIN removed USING (doc_id, place) GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE}, {_PLAIN_WORD_PATTERN}) AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, regexp_extract_all({_LOWER_CASE}, {_PLAIN_WORD_PATTERN}) AS words,
           least(len(words), 13) AS size
    FROM benchmark WHERE size > 0
), windows AS (
    SELECT item, unnest(list_transform(
        range(len(words) - size + 1), lambda i: array_to_string(words[i + 1 : i + size], ' ')
    )) AS passage
    FROM items
), stretches AS (
    SELECT doc_id, size, unnest(range(len(words) - size + 1)) AS start, unnest(list_transform(
        range(len(words) - size + 1), lambda i: array_to_string(words[i + 1 : i + size], ' ')
    )) AS passage
    FROM docs, (SELECT DISTINCT size FROM items)
), hits AS (
    SELECT doc_id, item, unnest(range(start, start + size)) AS place
    FROM stretches JOIN windows USING (passage)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""

_ASSIGN_CLUSTERS_CTE = """
assigned_{turn} AS (
    SELECT vec_id, vector, cluster, centroid, list_sum(list_transform(
        range(1, 65), lambda i: (vector[i] - centroid[i]) * (vector[i] - centroid[i])
    )) AS distance
    FROM vectors, centroids_{turn}
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY distance, cluster) = 1
)"""
_UPDATE_CENTROIDS_CTE = """
centroids_{following} AS (
    SELECT cluster, coalesce(mean, centroid) AS centroid
    FROM centroids_{turn} LEFT JOIN (
        SELECT cluster, list(component ORDER BY i) AS mean
        FROM (
            SELECT cluster, i, floor(sum(vector[i]) / count(*))::BIGINT AS component
            FROM assigned_{turn}, range(1, 65) dimensions(i) GROUP BY ALL
        ) GROUP BY cluster
    ) USING (cluster)
)"""
_KMEANS_ITERATIONS = ",".join(
    f"{_ASSIGN_CLUSTERS_CTE}, {_UPDATE_CENTROIDS_CTE}".format(turn=i, following=i + 1)
    for i in range(3)
)

EMBEDDING_CLUSTERS = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS vector,
           row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1 AS place
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), centroids_0 AS (
    SELECT place::INTEGER AS cluster, vector AS centroid FROM vectors WHERE place < 16
), {_KMEANS_ITERATIONS}, {_ASSIGN_CLUSTERS_CTE.format(turn=3)}
SELECT vec_id, cluster, distance::BIGINT AS distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia,
       sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned_3
"""

SOURCE_DIVERGENCE = f"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all({_LOWER_CASE}, {_TERM_PATTERN}) AS terms
    FROM documents
), tokens AS (
    SELECT doc, lang, source, unnest(terms) AS term FROM docs
), counts AS (
    SELECT lang, source, term, count(doc)::HUGEINT AS n
    FROM (SELECT DISTINCT lang, source FROM docs)
    JOIN (SELECT lang, term FROM tokens GROUP BY ALL HAVING count(DISTINCT doc) >= 3) USING (lang)
    LEFT JOIN tokens USING (lang, source, term) GROUP BY ALL
), weights AS (
    SELECT *, 1 + 1000000000 * (n + 1) // sum(n + 1) OVER own AS p,
           1 + 1000000000 * (sum(n) OVER (PARTITION BY lang, term) + 1)
               // (sum(n) OVER (PARTITION BY lang) + count(*) OVER own) AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), departures AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM weights a JOIN weights b USING (lang, term) GROUP BY ALL
), parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN departures USING (lang, source, item) WHERE source != item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM weights WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER
           AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 200
"""
