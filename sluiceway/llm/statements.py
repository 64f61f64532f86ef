"""Brute-force DuckDB reference SQL defining the expected results of selected corpus queries."""

TOP_INNER_PRODUCTS = """
WITH quantised AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, candidate.vec_id,
           list_inner_product(query.vector, candidate.vector)::BIGINT AS score
    FROM (SELECT DISTINCT * FROM quantised WHERE vec_id % 50 = 0) AS query
    JOIN quantised AS candidate ON candidate.vec_id != query.vec_id
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""

DEDUPLICATED_LINES = r"""
WITH texts AS (
    SELECT DISTINCT doc_id, string_split(text, chr(10)) AS parts FROM documents
), lines AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS place,
           list_distinct(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words
    FROM (SELECT doc_id, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line FROM texts)
), entries AS (
    SELECT place, len(words) AS size, unnest(words) AS word FROM lines
), repeats AS (
    SELECT DISTINCT later.place
    FROM entries AS later
    JOIN entries AS earlier ON later.word = earlier.word AND earlier.place < later.place
        AND 5 * least(later.size, earlier.size) >= 4 * greatest(later.size, earlier.size)
    GROUP BY later.place, later.size, earlier.place, earlier.size
    HAVING 5 * count(*) >= 4 * (later.size + earlier.size - count(*))
), cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(repeats.place) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY line_no)
                    FILTER (repeats.place IS NULL), '') AS text
    FROM lines LEFT JOIN repeats ON lines.place = repeats.place
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_lines, 0)::INT AS n_lines,
       coalesce(n_removed, 0)::INT AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
