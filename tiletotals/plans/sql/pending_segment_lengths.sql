-- The segment lengths of each tile's latest edit.
WITH latest AS (
    SELECT * FROM tile_updates
    QUALIFY row_number() OVER (
        PARTITION BY partition_id ORDER BY edited_at DESC NULLS LAST, update_id DESC
    ) = 1
), tiles AS (
    SELECT
        partition_id,
        [CASE WHEN isfinite(s.length) THEN s.length ELSE 0 END FOR s IN segment] AS lengths
    FROM latest
    WHERE NOT deleted
)
SELECT partition_id, (generate_subscripts(lengths, 1) - 1)::INT AS pos, unnest(lengths) AS length
FROM tiles
