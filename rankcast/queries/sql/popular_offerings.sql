SELECT (rank() OVER (ORDER BY count(*) DESC, college_name, academic_program_name))::INT AS place,
       college_name, academic_program_name, count(*) AS request_count
FROM (SELECT DISTINCT * FROM forecast_requests)
WHERE college_name IS NOT NULL AND academic_program_name IS NOT NULL
GROUP BY college_name, academic_program_name
QUALIFY place <= 50
