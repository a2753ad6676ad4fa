WITH names AS (
    SELECT DISTINCT object_path,
           regexp_extract(object_path, '(?:^|/)\d+-(\d+)-(\d+)-(\d+)-[^/]*\.jsonl$', ['p', 'low', 'high']) AS part
    FROM bronze_lines
    WHERE contains(object_path, 'year=')
), claims AS (
    SELECT split_part(object_path, 'year=', 1) AS dataset, try_cast(part.p AS BIGINT) AS partition_id,
           try_cast(part.low AS BIGINT) AS low, try_cast(part.high AS BIGINT) AS high
    FROM names
    WHERE low <= high
), ends AS (
    SELECT dataset, partition_id, unnest([low, high + 1]) AS start, unnest([1, -1]) AS change FROM claims
), stretches AS (
    SELECT dataset, partition_id, start, lead(start) OVER in_turn - 1 AS stop,
           least(sum(sum(change)) OVER in_turn, 2) AS claimed
    FROM ends
    GROUP BY dataset, partition_id, start
    WINDOW in_turn AS (PARTITION BY dataset, partition_id ORDER BY start)
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY dataset, partition_id ORDER BY start)
            - row_number() OVER (PARTITION BY dataset, partition_id, claimed ORDER BY start) AS run
    FROM stretches
    WHERE stop IS NOT NULL
)
SELECT dataset, partition_id, min(start) AS first_offset, max(stop) AS last_offset,
       max(stop) - min(start) + 1 AS offset_count, if(claimed = 0, 'gap', 'overlap') AS kind
FROM runs
WHERE claimed <> 1
GROUP BY dataset, partition_id, claimed, run
