SELECT (rank() OVER (ORDER BY min(college_name), academic_program_name))::INT AS branch_number,
       academic_program_name,
       min(college_name) AS first_college_name
FROM $history_features
WHERE academic_program_name IS NOT NULL
GROUP BY academic_program_name
