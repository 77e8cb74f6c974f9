-- The payloads that the three newest committed versions, and any above them, do not list.
WITH last_use AS (
    SELECT payload_ref, max(version) AS last_version FROM tile_manifest GROUP BY payload_ref
), cut_off AS (
    SELECT version FROM catalog_versions
    WHERE committed_at IS NOT NULL
    ORDER BY version DESC LIMIT 1 OFFSET 2
)
SELECT payload_ref, octet_length(payload) AS n_bytes, last_version
FROM tile_payloads
LEFT JOIN last_use USING (payload_ref)
WHERE last_version IS NULL OR last_version < (SELECT version FROM cut_off)
