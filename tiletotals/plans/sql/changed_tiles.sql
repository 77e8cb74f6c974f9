-- The tiles that differ between versions 4 and 5.
WITH before AS (
    SELECT DISTINCT layer, partition_id, payload_ref AS old_ref FROM tile_manifest WHERE version = 4
), after AS (
    SELECT DISTINCT layer, partition_id, payload_ref AS new_ref FROM tile_manifest WHERE version = 5
)
SELECT
    layer,
    partition_id,
    CASE
        WHEN old_ref IS NULL THEN 'added' WHEN new_ref IS NULL THEN 'removed' ELSE 'replaced'
    END AS change,
    old_ref,
    new_ref
FROM before
FULL JOIN after USING (layer, partition_id)
WHERE old_ref IS DISTINCT FROM new_ref
