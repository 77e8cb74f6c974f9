-- The segment lengths of each edit that is not a deletion.
SELECT DISTINCT
    update_id,
    partition_id,
    coalesce([CASE WHEN isfinite(s.length) THEN s.length ELSE 0 END FOR s IN segment], []) AS lengths
FROM tile_updates
WHERE NOT deleted
