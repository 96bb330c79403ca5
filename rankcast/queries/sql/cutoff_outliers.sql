SELECT id, year, round, closing_rank,
       median(closing_rank) OVER series AS series_median,
       count(*) OVER series AS series_rows,
       CASE
           WHEN closing_rank > 3 * series_median THEN 'high'
           WHEN closing_rank * 3 < series_median THEN 'low'
       END AS side
FROM rankings
WHERE closing_rank > 0
WINDOW series AS (PARTITION BY college_id, academic_program_name_id, quota, seat_type, gender)
QUALIFY series_rows >= 5 AND side IS NOT NULL
