SELECT college_id, academic_program_name_id, quota, seat_type, gender,
       id, year, round, opening_rank, closing_rank,
       count(*) OVER series AS rows_seen
FROM rankings
WINDOW series AS (PARTITION BY college_id, academic_program_name_id, quota, seat_type, gender)
QUALIFY rank() OVER (series ORDER BY year DESC, round DESC, id DESC) = 1
