"""Catalog table names and schemas. Every read uses an explicit schema rather than inference."""

MANIFEST = "tile_manifest"
PAYLOADS = "tile_payloads"
UPDATES = "tile_updates"
LAYERS = "catalog_layers"
VERSIONS = "catalog_versions"
RUN_REQUESTS = "run_requests"
AREAS = "map_areas"
HIGHWAYS = "highway_segments"

SEGMENT_TYPE = (
    "struct<length: double, segment_id: bigint, start_node: bigint, end_node: bigint,"
    " shape: array<int>>"
)

SCHEMAS = {
    MANIFEST: (
        "layer string, version bigint, partition_id string, payload_ref string,"
        " data_size bigint, crc bigint, listed_at timestamp"
    ),
    PAYLOADS: "payload_ref string, payload binary, source_id bigint, stored_at timestamp",
    UPDATES: (
        f"update_id bigint, partition_id string, deleted boolean, segment array<{SEGMENT_TYPE}>,"
        " source_id bigint, edited_at timestamp, received_at timestamp"
    ),
    LAYERS: "layer string, partitioning string, content_type string",
    VERSIONS: "version bigint, committed_at timestamp",
    RUN_REQUESTS: "run_id bigint, layer string, version bigint, sample_fraction double",
    AREAS: "area_id bigint, area_name string, south double, west double, north double, east double",
    HIGHWAYS: (
        "segment_id bigint, length double, start_node bigint, end_node bigint, shape array<int>"
    ),
}

# Pruned update schema for totals. Counting array elements would otherwise read every nested field.
UPDATE_LENGTHS_SCHEMA = SCHEMAS[UPDATES].replace(SEGMENT_TYPE, "struct<length: double>")

# The values of `partitioning` and `content_type` in layer metadata.
QUADTREE = "quadtree"
GENERIC = "generic"
PROTOBUF = "application/x-protobuf"
PLAIN_TEXT = "text/plain"


def table_path(directory: str, table_name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{directory}/{table_name}.parquet"
