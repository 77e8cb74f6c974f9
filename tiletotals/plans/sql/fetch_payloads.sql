-- The bytes of every tile of version 4.
SELECT layer, partition_id, payload_ref, payload, octet_length(payload) AS n_bytes
FROM (SELECT DISTINCT layer, partition_id, payload_ref FROM tile_manifest WHERE version = 4)
LEFT JOIN tile_payloads USING (payload_ref)
