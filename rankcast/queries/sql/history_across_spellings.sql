WITH moved AS (
    SELECT fact.* REPLACE (ifnull(group_id, college_id) AS college_id)
    FROM rankings AS fact
    LEFT JOIN $college_name_variants AS variant ON variant.id = college_id
)
SELECT * FROM (WITH rankings AS (SELECT * FROM moved) SELECT * FROM $history_features)
