WITH history AS $history_features,
names AS (
    SELECT 1 AS block, 'college_name' AS source_column, college_name AS category FROM history
    UNION ALL
    SELECT 2, 'academic_program_name', academic_program_name FROM history
)
SELECT (row_number() OVER (ORDER BY block, category NULLS LAST) - 1)::INT AS slot,
       source_column, category,
       source_column || '_' || ifnull(category, 'nan') AS feature_name,
       count(*) AS row_count
FROM names
GROUP BY block, source_column, category
