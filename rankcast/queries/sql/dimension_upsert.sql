WITH members AS (
    SELECT dimension, name, max(id) AS existing_id, count(*) - count(id) AS fact_rows
    FROM (
        SELECT 'college' AS dimension, name, id FROM colleges
        UNION ALL SELECT 'college', institute, NULL FROM cutoffs
        UNION ALL SELECT 'program', name, id FROM academic_programs
        UNION ALL SELECT 'program', academic_program_name, NULL FROM cutoffs
    )
    GROUP BY ALL
)
SELECT dimension, name,
       ifnull(
           existing_id,
           ifnull(max(existing_id) OVER (PARTITION BY dimension), 0)
               + rank() OVER (PARTITION BY dimension, existing_id ORDER BY name)
       ) AS id,
       existing_id, fact_rows
FROM members
