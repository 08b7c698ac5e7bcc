${pages},
-- Every value in every object, with its flat name and its place in the text. Needs WITH RECURSIVE.
nodes AS (
    SELECT fetch_id, position, NULL::VARCHAR AS column_name, []::BIGINT[] AS place, element
    FROM elements WHERE json_type(element) = 'OBJECT'
    UNION ALL
    SELECT fetch_id, position, concat_ws('_', column_name, name), list_append(place, number), child
    FROM (
        SELECT *, unnest(json_keys(element)) AS name, generate_subscripts(json_keys(element), 1) AS number,
            unnest(json_extract(element, '$.*')) AS child
        FROM nodes WHERE json_type(element) = 'OBJECT'
    )
),
record_cells AS (
    SELECT fetch_id, position, column_name, ${json_type} AS json_type, json_type(element) AS native_type,
        CASE WHEN compact IS NULL THEN json_extract_string(element, '$') ELSE ${stored_list} END AS value
    FROM (SELECT *, CASE WHEN json_type(element) = 'ARRAY' THEN element::VARCHAR END AS compact FROM nodes)
    WHERE json_type(element) != 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY fetch_id, position, column_name ORDER BY place DESC) = 1
)
