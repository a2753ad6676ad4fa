SELECT regexp_extract(object_path, '^.*/') AS folder, count(DISTINCT object_path) AS objects_before,
       (count(*) + 99999) // 100000 AS files_after, count(*) AS line_count,
       CAST(sum(strlen(line) + 1) AS BIGINT) AS byte_count
FROM bronze_lines
GROUP BY folder
