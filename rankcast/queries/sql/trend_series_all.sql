SELECT college_name, academic_program_name, college_type,
       count(*)::INT AS point_count,
       string_agg(concat(year, ':', round_even(closing_rank, 0)::BIGINT), ',' ORDER BY age)
           AS series,
       max(year) AS last_year,
       last(closing_rank ORDER BY age) AS last_closing_rank,
       first(year ORDER BY abs(closing_rank - 20000), age) FILTER (closing_rank IS NOT NULL)
           AS nearest_year,
       first(closing_rank ORDER BY abs(closing_rank - 20000) NULLS LAST, age)
           AS nearest_closing_rank
FROM $trend_points
JOIN $listed_colleges USING (college_name, college_type)
GROUP BY ALL
