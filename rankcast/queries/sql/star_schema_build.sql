SELECT id,
       dense_rank() OVER (ORDER BY institute) AS college_id,
       dense_rank() OVER (ORDER BY academic_program_name) AS academic_program_name_id,
       institute AS college_name,
       * EXCLUDE (id, institute)
FROM cutoffs
