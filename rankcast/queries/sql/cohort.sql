-- The open, gender-neutral facts.
SELECT *
FROM rankings
WHERE (gender, seat_type) = ('Gender-Neutral', 'OPEN') AND quota IN ('AI', 'OS')
