-- The tiles, payloads and declared bytes of every layer and version.
WITH tiles AS (
    SELECT *, min(version) OVER (PARTITION BY layer, payload_ref) AS first_version
    FROM (SELECT DISTINCT layer, version, partition_id, payload_ref, data_size FROM tile_manifest)
)
SELECT
    layer,
    version,
    count(*) AS n_tiles,
    count(DISTINCT payload_ref) AS n_payloads,
    count(DISTINCT payload_ref) FILTER (WHERE version = first_version) AS n_new_payloads,
    count(*) - count(data_size) AS n_unsized,
    coalesce(sum(data_size), 0)::BIGINT AS declared_bytes
FROM tiles
GROUP BY layer, version
