WITH RECURSIVE folded AS (SELECT id, translate(lower(name), ' ,.', '') AS key FROM colleges),
deletions AS (
    SELECT id, place, key[:place - 1] || key[place + 1:] AS rest
    FROM (SELECT *, unnest(range(1, len(key) + 1)) AS place FROM folded)
),
links AS (
    SELECT a.id, b.id AS other FROM folded AS a JOIN folded AS b USING (key)
    UNION SELECT a.id, b.id FROM deletions AS a JOIN deletions AS b USING (place, rest)
    UNION SELECT a.id, b.id FROM deletions AS a JOIN folded AS b ON rest = key
    UNION SELECT b.id, a.id FROM deletions AS a JOIN folded AS b ON rest = key
),
reached AS (
    SELECT id, other FROM links
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
)
SELECT college.id, college.name, group_id, leader.name AS group_name,
       count(*) OVER (PARTITION BY group_id) AS group_size
FROM colleges AS college
JOIN (SELECT id, min(other) AS group_id FROM reached GROUP BY id) USING (id)
JOIN colleges AS leader ON leader.id = group_id
