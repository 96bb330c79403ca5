WITH parts AS (
    SELECT path, octet_length(content) AS size_bytes, string_split(path, '/') AS steps,
           regexp_extract(steps[-1], '(?i)^round([0-9]+)', 1) AS digits
    FROM snapshot_files
)
SELECT path,
       CASE
           WHEN len(steps) <> 2 OR NOT regexp_full_match(steps[1], '[0-9]{4}') THEN 'bad_folder'
           WHEN NOT ends_with(path, '.psv') THEN 'bad_extension'
           WHEN len(digits) NOT BETWEEN 1 AND 9 THEN 'bad_name'
           WHEN size_bytes = 0 THEN 'empty'
           ELSE 'load'
       END AS verdict,
       CASE WHEN verdict IN ('empty', 'load') THEN steps[1]::INT END AS year,
       CASE WHEN verdict IN ('empty', 'load') THEN digits::INT END AS round,
       size_bytes
FROM parts
