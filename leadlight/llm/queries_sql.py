"""Brute-force DuckDB reference queries for the corpus jobs whose results can be fully expressed in SQL."""

NEAREST_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, max(list_inner_product(q.vector, c.vector)) AS score
    FROM usable q JOIN usable c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 20 = 0
    GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""

SUBSTRING_DEDUP_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS content
    FROM words
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT doc, place, word, count(content) OVER (PARTITION BY content) > 1 AS repeats FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc ORDER BY place ROWS 34 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc)
GROUP BY doc, doc_id
"""

WARC_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), ranked AS (
    SELECT *, payload_bytes >= 1000 AND row_number() OVER copies > 1 AS revisits, first(page_id) OVER copies AS response
    FROM payloads
    WINDOW copies AS (PARTITION BY payload_digest ORDER BY page_id DESC NULLS LAST)
)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
       if(revisits, response, NULL) AS refers_to
FROM ranked
"""
