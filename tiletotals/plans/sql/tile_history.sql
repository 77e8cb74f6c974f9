-- The runs of committed versions over which a tile kept its handle.
WITH calendar AS (
    SELECT
        version,
        committed_at,
        lead(committed_at) OVER (ORDER BY version) AS superseded_at,
        row_number() OVER (ORDER BY version) AS step
    FROM catalog_versions
    WHERE committed_at IS NOT NULL
), tiles AS (
    SELECT
        layer, partition_id, payload_ref, version,
        step - dense_rank() OVER (PARTITION BY layer, partition_id, payload_ref ORDER BY step) AS run
    FROM tile_manifest
    JOIN calendar USING (version)
), runs AS (
    SELECT layer, partition_id, min(version) AS first_version, max(version) AS last_version, payload_ref
    FROM tiles
    GROUP BY layer, partition_id, payload_ref, run
)
SELECT runs.*, opening.committed_at AS valid_from, closing.superseded_at AS valid_to
FROM runs
JOIN calendar AS opening ON opening.version = first_version
JOIN calendar AS closing ON closing.version = last_version
