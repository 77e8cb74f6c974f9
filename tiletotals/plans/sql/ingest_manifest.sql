-- How many tiles of each layer and version are accepted or rejected.
WITH tiles AS (
    SELECT layer, version, partition_id, count(*) - 1 AS n_repeats FROM tile_manifest GROUP BY ALL
)
SELECT
    layer,
    version,
    CASE
        WHEN partitioning IS NULL THEN 'unknown_layer'
        WHEN committed_at IS NULL THEN 'uncommitted_version'
        WHEN partitioning = 'quadtree' AND NOT regexp_full_match(partition_id, '[0-3]{14}')
            THEN 'bad_partition_id'
        ELSE 'accepted'
    END AS outcome,
    count(*) AS n_tiles,
    sum(n_repeats)::BIGINT AS n_repeats
FROM tiles
LEFT JOIN catalog_layers USING (layer)
LEFT JOIN catalog_versions USING (version)
GROUP BY ALL
