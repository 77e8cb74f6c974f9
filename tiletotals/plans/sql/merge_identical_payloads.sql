-- The handles whose bytes are also stored under a smaller handle.
WITH copies AS (
    SELECT
        payload_ref,
        min(payload_ref) OVER (PARTITION BY payload) AS kept_ref,
        octet_length(payload) AS n_bytes
    FROM tile_payloads
    WHERE payload IS NOT NULL
), uses AS (
    SELECT payload_ref, count(DISTINCT (layer, version, partition_id)) AS n_tiles
    FROM tile_manifest
    GROUP BY payload_ref
)
SELECT payload_ref, kept_ref, n_bytes, coalesce(n_tiles, 0) AS n_tiles
FROM copies
LEFT JOIN uses USING (payload_ref)
WHERE payload_ref <> kept_ref
