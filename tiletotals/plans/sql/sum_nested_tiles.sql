-- The count and sum of the segments of each edit that is not a deletion.
SELECT DISTINCT
    update_id,
    partition_id,
    coalesce(len([1 FOR s IN segment IF s IS NOT NULL]), 0) AS n_segments,
    n_segments - coalesce(len([1 FOR s IN segment IF isfinite(s.length)]), 0) AS n_unmeasured,
    coalesce(list_sum([s.length FOR s IN segment IF isfinite(s.length)]), 0) AS length_m
FROM tile_updates
WHERE NOT deleted
