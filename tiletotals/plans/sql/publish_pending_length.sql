-- The length of all pending tiles as the first version of an output catalog.
WITH latest AS (
    SELECT * FROM tile_updates
    QUALIFY row_number() OVER (
        PARTITION BY partition_id ORDER BY edited_at DESC NULLS LAST, update_id DESC
    ) = 1
), tiles AS (
    SELECT
        partition_id,
        coalesce(len([1 FOR s IN segment IF s IS NOT NULL]), 0) AS n_segments,
        coalesce(list_sum([s.length FOR s IN segment IF isfinite(s.length)]), 0) AS length_m
    FROM latest
    WHERE NOT deleted
)
SELECT 0::BIGINT AS version, printf('%.3f', round(sum(length_m)) / 1000) AS value
FROM tiles
HAVING count(*) > 0
