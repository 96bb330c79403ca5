WITH placed AS (
    SELECT college_name, academic_program_name, year, final_cutoff,
           rank() OVER (league ORDER BY final_cutoff) AS place,
           count(*) OVER league AS college_count
    FROM $final_cutoffs
    WINDOW league AS (PARTITION BY academic_program_name, year)
)
SELECT *, previous_place - place AS places_gained
FROM placed
LEFT JOIN (SELECT college_name, academic_program_name, year + 1 AS year, place AS previous_place
           FROM placed)
    USING (college_name, academic_program_name, year)
