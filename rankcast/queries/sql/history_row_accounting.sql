WITH outcomes AS (
    SELECT year,
           CASE
               WHEN fact.id NOT IN (SELECT id FROM $cohort) THEN 'other_segment'
               WHEN college_id NOT IN (SELECT id FROM colleges) THEN 'unknown_college'
               WHEN college_name IS NULL THEN 'excluded_college'
           END AS removal,
           fact.id, college_name, program.name, round, opening_rank, closing_rank
    FROM rankings AS fact
    LEFT JOIN $listed_colleges USING (college_id)
    LEFT JOIN academic_programs AS program ON program.id = academic_program_name_id
)
SELECT year, outcome, count(*) AS row_count
FROM (
    SELECT year,
           CASE
               WHEN removal IS NOT NULL THEN removal
               WHEN id > min(id) OVER twins THEN 'merged'
               WHEN name IS NULL THEN 'kept_unnamed'
               ELSE 'kept'
           END AS outcome
    FROM outcomes
    WINDOW twins AS (
        PARTITION BY removal, college_name, name, year, round, opening_rank, closing_rank
    )
)
GROUP BY ALL
