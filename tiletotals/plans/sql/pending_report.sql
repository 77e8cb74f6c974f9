-- The estimated length of the pending tiles, as text.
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
), chances AS (
    SELECT length_m, ('0x' || md5('42:' || partition_id)[1:13])::BIGINT / pow(2, 52) AS chance
    FROM tiles
), poisson AS (
    SELECT sum(exp(-0.1) * pow(0.1, k) / gamma(k + 1)) OVER (ORDER BY k) AS at_most_k
    FROM range(12) AS counts(k)
), draws AS (
    SELECT length_m FROM chances JOIN poisson ON chance >= at_most_k
)
SELECT printf('%.0fm', round(sum(length_m) / 0.1::DOUBLE)) AS report FROM draws
