WITH history AS $history_features,
fitted AS (SELECT * FROM history WHERE year BETWEEN 2020 AND 2023),
applied AS (SELECT * FROM history WHERE year = 2024)
SELECT * EXCLUDE (is_final_round),
       if(college_slot IS NULL, NULL, college_name) AS decoded_college_name,
       if(program_slot IS NULL, NULL, academic_program_name) AS decoded_program_name,
       round_even(closing_rank, 0)::BIGINT AS restored_closing_rank
FROM $preprocessed_rows
