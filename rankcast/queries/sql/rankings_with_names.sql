SELECT id, college_id, academic_program_name_id,
       (SELECT name FROM colleges WHERE id = college_id) AS college_name,
       (SELECT name FROM academic_programs WHERE id = academic_program_name_id)
           AS academic_program_name,
       quota, seat_type, gender, opening_rank, closing_rank, year, round
FROM rankings
