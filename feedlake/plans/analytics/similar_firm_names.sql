WITH names AS (
    SELECT array_to_string(regexp_extract_all(lower(recalling_firm), '[\p{L}\p{N}]+'), ' ') AS name, count(*) AS recalls
    FROM recalls WHERE NOT _deleted GROUP BY name HAVING name != ''
),
shortened AS (
    SELECT name, place, left(name, place - 1) || substr(name, place + 1) AS rest
    FROM (SELECT name, unnest(generate_series(1, length(name))) AS place FROM names)
),
pairs AS (
    SELECT a.name AS name_a,
        b.name AS name_b FROM shortened a JOIN shortened b USING (place, rest) WHERE a.name < b.name
    UNION
    SELECT least(name, rest), greatest(name, rest) FROM shortened WHERE rest IN (SELECT name FROM names)
)
SELECT name_a, name_b, a.recalls AS recalls_a, b.recalls AS recalls_b
FROM pairs JOIN names a ON a.name = name_a JOIN names b ON b.name = name_b
