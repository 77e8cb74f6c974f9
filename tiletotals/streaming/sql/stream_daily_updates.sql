-- The edits per UTC day and source, once the whole feed has arrived.
WITH edits AS (
    SELECT DISTINCT
        update_id,
        partition_id,
        source_id,
        deleted,
        make_timestamp(epoch_us(coalesce(edited_at, received_at)))::DATE AS edit_day,
        epoch_us(received_at) - epoch_us(edited_at) > 3600000000 AS late,
        coalesce(list_sum([s.length FOR s IN segment IF isfinite(s.length)]), 0) AS length_m
    FROM tile_updates
)
SELECT
    edit_day,
    source_id,
    count(*) AS n_updates,
    count(*) FILTER (WHERE deleted) AS n_deletes,
    count(DISTINCT partition_id) AS n_tiles,
    count(*) FILTER (WHERE late) AS n_late,
    coalesce(sum(length_m) FILTER (WHERE NOT deleted), 0) AS submitted_m
FROM edits
GROUP BY edit_day, source_id
