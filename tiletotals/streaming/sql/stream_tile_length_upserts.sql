-- Each edited tile's latest length, once the whole feed has arrived.
WITH latest AS (
    SELECT * FROM tile_updates
    QUALIFY row_number() OVER (
        PARTITION BY partition_id ORDER BY edited_at DESC NULLS LAST, update_id DESC
    ) = 1
)
SELECT
    partition_id,
    update_id,
    edited_at,
    coalesce(len([1 FOR s IN segment IF s IS NOT NULL]), 0) AS n_segments,
    coalesce(list_sum([s.length FOR s IN segment IF isfinite(s.length)]), 0) AS length_m
FROM latest
WHERE NOT deleted
