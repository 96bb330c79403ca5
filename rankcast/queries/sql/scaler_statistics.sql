WITH history AS (
    SELECT *,
           coalesce(
               avg(closing_rank) FILTER (academic_program_name IS NOT NULL)
                   OVER (PARTITION BY college_name, academic_program_name),
               avg(closing_rank) OVER ()
           ) AS filler
    FROM $history_features
),
cells AS (
    SELECT column_name, raw,
           if(column_name = 'prev_year_closing_rank', ifnull(raw, filler), raw) AS value
    FROM history UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS('rank|avg')))
)
SELECT column_name,
       count(value) - count(raw) AS filled_count,
       count(value) AS value_count,
       count(*) - count(value) AS null_count,
       avg(value) AS mean,
       if(stddev_pop(value) = 0, 1, stddev_pop(value)) AS scale
FROM cells
GROUP BY ALL
