WITH history AS (SELECT * FROM $history_features JOIN $listed_colleges USING (college_name)),
errors AS (
    SELECT predictor, year, unnest([college_type, 'ALL']) AS college_type, closing_rank,
           closing_rank - forecast AS miss
    FROM history UNPIVOT (forecast FOR predictor IN (prev_year_closing_rank, weighted_moving_avg))
    WHERE closing_rank IS NOT NULL
)
SELECT predictor, year, college_type,
       count(*) AS row_count,
       avg(abs(miss)) AS mae,
       avg(miss * miss) AS mse,
       sqrt(mse) AS rmse,
       1 - mse / nullif(var_pop(closing_rank), 0) AS r2
FROM errors
GROUP BY predictor, year, college_type
