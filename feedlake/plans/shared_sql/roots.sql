-- The smallest member that each member of `links` reaches. Needs WITH RECURSIVE.
neighbours AS (
    SELECT DISTINCT unnest([member, hub]) AS member, unnest([hub, member]) AS neighbour
    FROM (SELECT member, min(member) OVER (PARTITION BY link) AS hub FROM links WHERE link IS NOT NULL)
),
reached AS (
    SELECT member, member AS root FROM neighbours GROUP BY member HAVING member <= min(neighbour)
    UNION
    SELECT neighbour, root FROM reached JOIN neighbours USING (member) WHERE neighbour > root
),
roots AS (SELECT member, min(root) AS root FROM reached GROUP BY member)
