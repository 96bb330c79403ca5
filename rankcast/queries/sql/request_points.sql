-- Every valid trend request with every point of its view.
SELECT *
FROM (SELECT DISTINCT * FROM trend_requests WHERE NOT list_branches AND rank_number <> 0)
JOIN $trend_points USING (college_type, branch_number)
