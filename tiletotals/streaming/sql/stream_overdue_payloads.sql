-- The tiles whose bytes were absent or over an hour late, once both streams have ended.
WITH tiles AS (
    SELECT DISTINCT
        layer,
        version,
        partition_id,
        payload_ref,
        payload IS NULL AS absent,
        epoch_us(stored_at) - epoch_us(listed_at) AS delay_us
    FROM tile_manifest
    LEFT JOIN tile_payloads USING (payload_ref)
    WHERE listed_at IS NOT NULL
)
SELECT
    layer,
    version,
    partition_id,
    payload_ref,
    CASE WHEN absent THEN 'absent' ELSE 'late' END AS reason,
    CASE WHEN NOT absent THEN delay_us // 1000000 END AS delay_s
FROM tiles
WHERE absent OR delay_us > 3600000000
