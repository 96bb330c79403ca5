WITH finals AS (SELECT *, year - 2025 AS x FROM $final_cutoffs),
lines AS (
    SELECT college_name, academic_program_name, count(*)::INT AS year_count,
           regr_slope(final_cutoff, x) AS slope, regr_intercept(final_cutoff, x) AS forecast_2025
    FROM finals
    GROUP BY ALL
    HAVING year_count > 1
),
measured AS (
    SELECT lines.*, sqrt(avg((final_cutoff - forecast_2025 - slope * x) ** 2)) AS residual_rmse
    FROM lines
    JOIN finals USING (college_name, academic_program_name)
    GROUP BY ALL
)
SELECT college_name, academic_program_name, year_count,
       if(abs(slope) < 0.001, 0, slope) AS slope,
       if(abs(forecast_2025) < 0.001, 0, forecast_2025) AS forecast_2025,
       if(residual_rmse < 0.001, 0, residual_rmse) AS residual_rmse
FROM measured
