-- Compares the lines themselves, where the operator compares their hashes.
WITH docs AS (SELECT doc_id, max(text) AS text FROM documents WHERE doc_id IS NOT NULL GROUP BY doc_id),
lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM docs)
),
trimmed AS (
    SELECT doc_id, number, regexp_replace(line, '\A[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\z', '', 'g') AS content FROM lines
),
triples AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER down AS last_line,
           [content, lead(content) OVER down, lead(content, 2) OVER down] AS contents
    FROM trimmed WHERE content <> ''
    WINDOW down AS (PARTITION BY doc_id ORDER BY number)
),
later AS (
    SELECT * FROM triples WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1
),
covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS number, true AS removed FROM later
),
marked AS (
    SELECT *, lag(removed) OVER (PARTITION BY doc_id ORDER BY number) AS previous_removed
    FROM lines LEFT JOIN covered USING (doc_id, number)
)
SELECT doc_id,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (removed IS NULL), '') END AS text,
       count(removed)::INTEGER AS n_removed_lines,
       (count(removed) FILTER (previous_removed IS NULL))::INTEGER AS n_removed_spans
FROM docs LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
