"""Brute-force DuckDB reference queries for the corpus jobs that have exact results."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN}
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, shingle FROM (
        SELECT doc_id, concat_ws(
            ' ', unnest(words[:greatest(len(words) - 1, 1)]), unnest(words[2:])
        ) AS shingle
        FROM worded
    )
), members AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id,
    (SELECT count(*) FROM shingles WHERE doc_id = reachable.doc_id) AS n_shingles,
    min(other) AS component_id,
    doc_id = min(other) AS kept
FROM reachable
GROUP BY doc_id
"""

QUALITY_BASE_RULE_SQL = f"""
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN}) AS words,
        [line FOR line IN split(body, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS five
    FROM placed
), repeated AS (
    SELECT doc_id, place FROM windows
    WHERE len(five) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS place FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM worded LEFT JOIN covered USING (doc_id)
"""

EXACT_TOP_K_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id,
    score
FROM scored
QUALIFY rank <= 10
"""

FILTER_AUDIT_SQL = f"""
WITH worded AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, {_WORD_PATTERN}) AS words
    FROM documents
), judged AS (
    SELECT part, quality, toxic, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ) AS failed
    FROM worded LEFT JOIN labels USING (doc_id)
), letters(x) AS (
    VALUES ('A'), ('B'), ('C'), ('D'), ('E')
), orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), stepped AS (
    SELECT *, contains(failed, filter_order[step]) AS fails,
        translate(failed, left(filter_order, step - 1), '') != failed AS gone
    FROM judged, orders, range(1, 6) steps(step)
)
SELECT part, filter_order, step::INT AS step,
    count(*) FILTER (NOT fails AND NOT gone) AS kept,
    count(*) FILTER (fails AND NOT gone) AS removed,
    count(*) FILTER (fails AND gone) AS redundant,
    count(*) FILTER (failed = filter_order[step]) AS unique_fails,
    count(*) FILTER (fails AND NOT gone AND quality = 1) AS good_lost,
    count(*) FILTER (fails AND NOT gone AND toxic = 1) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley
FROM stepped
GROUP BY part, filter_order, step
"""

_ASSIGNMENT_CTE = """assigned{n} AS MATERIALIZED (
    SELECT vec_id, vector, cluster, centroid,
        list_sum([(p[1] - p[2]) * (p[1] - p[2]) FOR p IN list_zip(vector, centroid)]) AS distance
    FROM vectors, centroids{n}
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)"""
_CENTROID_UPDATE_CTE = """centroids{following} AS MATERIALIZED (
    SELECT cluster, coalesce(mean, centroid) AS centroid
    FROM centroids{n} LEFT JOIN (
        SELECT cluster, list(floored ORDER BY i) AS mean
        FROM (
            SELECT cluster, i, floor(sum(vector[i]) / count(*))::BIGINT AS floored
            FROM assigned{n}, range(1, 65) components(i)
            GROUP BY cluster, i
        )
        GROUP BY cluster
    ) USING (cluster)
)"""
_LLOYD_ITERATION_CTES = ", ".join(
    f"{_ASSIGNMENT_CTE}, {_CENTROID_UPDATE_CTE}".format(n=n, following=n + 1)
    for n in range(3)
)

CENTROID_CLUSTERS_SQL = f"""
WITH vectors AS MATERIALIZED (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), centroids0 AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1 AS cluster, vector AS centroid
    FROM vectors
    QUALIFY cluster < 16
), {_LLOYD_ITERATION_CTES}, {_ASSIGNMENT_CTE.format(n=3)}
SELECT vec_id, cluster::INT AS cluster, distance::BIGINT AS distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia,
    sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned3
"""
