-- Compares the turns themselves, where the operator compares rolling hashes.
WITH turns AS (
    SELECT DISTINCT conv_id, coalesce(turn, 0) AS turn, coalesce(role, '') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn, role, text[:16], sha1(text)) - 1 AS place,
           '<|im_start|>' || role || chr(10) AS head, text || '<|im_end|>' || chr(10) AS body
    FROM turns
),
chats AS (SELECT conv_id, list([role, text] ORDER BY place) AS said FROM numbered GROUP BY conv_id),
firsts AS (SELECT min(conv_id) AS conv_id, count(*) AS n_copies, said FROM chats GROUP BY said),
-- If any conversation continues another, the next one in sorted order does.
maximal AS (
    SELECT conv_id, n_copies FROM firsts QUALIFY (lead(said) OVER (ORDER BY said))[:len(said)] IS DISTINCT FROM said
),
placed AS (
    SELECT *, place // 1024 AS part,
           (sum(length(head || body)) OVER (PARTITION BY conv_id, place // 1024 ORDER BY place))::INTEGER AS stop
    FROM numbered JOIN maximal USING (conv_id)
)
SELECT conv_id, part, n_copies, count(*)::INTEGER AS n_turns, string_agg(head || body, '' ORDER BY place) AS text,
       coalesce(
           list({'start': stop - length(body)::INTEGER, 'stop': stop} ORDER BY place) FILTER (role = 'assistant'), []
       ) AS trained_spans
FROM placed
GROUP BY conv_id, part, n_copies
