-- The length of all pending tiles.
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
SELECT
    count(*) AS n_tiles,
    CASE WHEN count(*) = 0 THEN 'empty' ELSE 'ok' END AS status,
    sum(n_segments)::BIGINT AS n_segments,
    sum(length_m) AS total_m,
    printf('%.0fm', round(sum(length_m))) AS report
FROM tiles
