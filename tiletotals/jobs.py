"""Registry of the jobs available from the command line."""

from tiletotals.plans import (
    edits,
    estimators,
    history,
    incremental,
    maintenance,
    models,
    network,
    pending,
    precision,
    publishing,
    quality,
    regions,
    requests,
    sequential,
    statistics,
    tiles,
    unique_length,
)
from tiletotals.streaming import edits as edit_stream
from tiletotals.streaming import listing as listing_stream
from tiletotals.streaming import uploads as upload_stream

JOBS = (
    requests.run_requested_totals,
    incremental.save_tile_sums,
    incremental.resume_exact_total,
    incremental.merge_tile_lengths,
    publishing.backfill_published_totals,
    tiles.scan_layer,
    tiles.sample_partitions,
    tiles.fetch_payloads,
    tiles.decode_payloads,
    tiles.tile_lengths,
    edits.project_nested_lengths,
    edits.sum_nested_tiles,
    edits.commit_tile_updates,
    pending.pending_segment_lengths,
    pending.pending_tile_sums,
    pending.pending_sample_sum,
    pending.pending_scaled_sum,
    pending.pending_report,
    pending.estimate_pending_length,
    pending.exact_pending_length,
    pending.publish_pending_length,
    quality.audit_payloads,
    quality.check_segments,
    quality.check_lengths_against_shapes,
    quality.misplaced_segments,
    quality.sudden_length_changes,
    maintenance.layer_inventory,
    maintenance.ingest_manifest,
    maintenance.expire_old_versions,
    maintenance.merge_identical_payloads,
    maintenance.retile_layer,
    maintenance.export_payload_files,
    history.totals_by_version,
    history.totals_with_gaps_filled,
    history.changed_tiles,
    history.length_change_by_cell,
    history.changed_segments,
    history.tile_history,
    regions.length_pyramid,
    regions.length_by_area,
    regions.balanced_length_cells,
    statistics.length_by_source,
    statistics.longest_tiles,
    statistics.segment_length_histogram,
    statistics.segment_length_quantiles,
    statistics.distinct_segments_and_nodes,
    unique_length.length_without_double_counts,
    unique_length.centre_line_length,
    unique_length.highway_centre_line_length,
    network.junction_degrees,
    network.connected_road_networks,
    network.continuous_road_stretches,
    estimators.estimate_with_interval,
    estimators.estimate_size_weighted,
    estimators.estimate_stratified,
    estimators.estimate_by_cell,
    estimators.estimate_version_change,
    estimators.repeatable_estimates,
    estimators.estimate_despite_bad_tiles,
    estimators.regression_estimate,
    sequential.estimate_until_precise,
    precision.plan_sampling_rate,
    precision.replicated_estimates,
    models.predict_tile_lengths,
    models.predict_version_totals,
    models.cluster_tiles,
    listing_stream.stream_version_totals,
    listing_stream.stream_sampled_estimates,
    edit_stream.stream_tile_length_upserts,
    edit_stream.stream_live_road_length,
    edit_stream.stream_daily_updates,
    upload_stream.stream_overdue_payloads,
)
