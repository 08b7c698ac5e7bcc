WITH RECURSIVE
sets AS MATERIALIZED (
    SELECT doc_id, coalesce(list(DISTINCT shingle ORDER BY shingle) FILTER (shingle IS NOT NULL), []) AS shingles
    FROM documents LEFT JOIN (
        SELECT doc_id, string_agg(word, ' ') OVER following AS shingle
        FROM (
            SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
            FROM (
                SELECT doc_id, regexp_extract_all(
                    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
                ) AS words
                FROM documents
            )
        )
        WINDOW following AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        QUALIFY place = 1 OR count(*) OVER following = 5
    ) USING (doc_id)
    GROUP BY doc_id
),
postings AS MATERIALIZED (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner FROM postings AS one JOIN postings AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM sets
    UNION
    SELECT partner, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(origin) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
    CASE WHEN len(shingles) = 0 THEN doc_id ELSE min(doc_id) OVER (PARTITION BY shingles) END AS representative_id
FROM sets
