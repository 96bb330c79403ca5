SELECT year, round,
       count(*) AS row_count,
       count(*) FILTER (opening_rank IS NULL OR closing_rank IS NULL) AS null_ranks,
       count(*) FILTER (-1 IN (opening_rank, closing_rank)) AS sentinel_ranks,
       count(*) FILTER (0 IN (opening_rank, closing_rank)) AS zero_ranks,
       count(*) FILTER (0 < closing_rank AND closing_rank < opening_rank) AS inverted_ranks,
       count(*) FILTER ('' IN (institute, academic_program_name, quota, seat_type, gender))
           AS blank_labels,
       count(*) - count(DISTINCT [institute, academic_program_name, quota, seat_type, gender])
           AS surplus_rows,
       count(DISTINCT institute) AS institutes
FROM cutoffs
GROUP BY ALL
