"""DuckDB reference queries for corpus jobs expressible in plain SQL. Used in parity tests; not designed to scale."""

EXACT_TOP_MATCHES = """
    WITH vectors AS (
        SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS weights
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), pairs AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.weights, c.weights)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id % 20 = 0 AND c.vec_id != q.vec_id
    )
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM pairs
    QUALIFY rank <= 20"""

EMBEDDING_NEIGHBOURS = """
    WITH vectors AS (
        SELECT vec_id, embedding::DOUBLE[] AS components
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
    ), pairs AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.components, c.components) AS score
        FROM vectors q JOIN vectors c ON q.vec_id % 20 = 0 AND c.vec_id != q.vec_id
    )
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM pairs
    QUALIFY rank <= 20"""

PAGE_ARCHIVE = """
    WITH payloads AS (
        SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
               if(payload_bytes < 100, NULL, nullif(min(page_id) OVER (PARTITION BY html), page_id)) AS refers_to
        FROM pages
    )
    SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type,
           refers_to, coalesce(url, 'about:blank') AS url
    FROM payloads"""

URL_VERDICTS = """
    WITH rules(domain, beginning, decision) AS (
        VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
               ('net', '/es/', 'block'), ('net', '/fr/', 'block')
    ), addresses AS (
        SELECT page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, host, path, domain || beginning AS rule, coalesce(decision, 'allow') AS verdict
    FROM addresses LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, beginning)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""
