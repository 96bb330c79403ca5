SELECT date_trunc('hour', make_timestamp(epoch_us(requested_at))) AS hour_start,
       if(college_type IN ('NIT', 'IIIT', 'GFTI'), college_type, 'OTHER') AS college_type,
       count(*) AS request_count,
       count(*) FILTER (list_branches) AS list_count,
       avg(rank_number) FILTER (rank_number > 0) AS mean_rank
FROM (SELECT DISTINCT * FROM trend_requests)
GROUP BY ALL
