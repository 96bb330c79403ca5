WITH nearest AS (
    SELECT *, abs(closing_rank - rank_number) AS distance
    FROM $request_points
    WHERE closing_rank IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY request_id, college_name ORDER BY distance, age) = 1
)
SELECT request_id,
       (rank() OVER (PARTITION BY request_id ORDER BY distance, college_name))::INT AS place,
       college_name, year, closing_rank, distance
FROM nearest
QUALIFY place <= 5
