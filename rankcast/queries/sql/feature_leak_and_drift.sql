WITH history AS (SELECT * RENAME (closing_rank AS label) FROM $history_features),
cells AS (
    SELECT feature, year, label, value
    FROM history UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('rank|avg')))
),
sides AS (
    SELECT feature, year = 2024 AS is_test, avg(value) AS mean, stddev_pop(value) AS deviation,
           corr(value, label) AS correlation, 1 - count(value) / count(*) AS null_share
    FROM cells
    WHERE year BETWEEN 2020 AND 2024
    GROUP BY ALL
)
SELECT feature,
       if(isfinite(train.correlation), train.correlation, NULL) AS label_correlation,
       train.mean AS train_mean,
       test.mean AS test_mean,
       (test.mean - train.mean) / nullif(train.deviation, 0) AS mean_shift,
       train.null_share AS train_null_share,
       test.null_share AS test_null_share
FROM (SELECT * FROM sides WHERE NOT is_test) AS train
FULL JOIN (SELECT * FROM sides WHERE is_test) AS test USING (feature)
