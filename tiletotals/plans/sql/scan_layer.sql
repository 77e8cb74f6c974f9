-- The tiles of the road layer at version 4.
SELECT DISTINCT partition_id, payload_ref, data_size, crc
FROM tile_manifest
WHERE layer = 'topology-geometry' AND version = 4
