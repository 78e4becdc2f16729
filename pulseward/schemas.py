"""Explicit schemas for the input tables. The library never uses schema inference."""


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema such as `seq bigint, ts timestamp`."""
    return [column.split()[0] for column in schema.split(",")]


READINGS_SCHEMA = "seq bigint, bed_number string, ts timestamp, heart_rate int"
READING_COLUMNS = column_names(READINGS_SCHEMA)
TEXT_LINES_SCHEMA = "file_path string, line_no bigint, line_text string"
STORE_POINTS_SCHEMA = (
    "point_id bigint, replica_name string, measurement string, tags map<string,string>, "
    "field_name string, field_value double, ts timestamp"
)

TABLE_SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "reading_messages": (
        "seq bigint, cluster_id bigint, msg_key string, payload binary, received_at timestamp"
    ),
    "store_points": STORE_POINTS_SCHEMA,
    "device_lines": TEXT_LINES_SCHEMA,
    "zones": "zone_name string, lo bigint, hi bigint",
    "ward_requests": (
        "request_id bigint, requested_at timestamp, range_label string, zone_names array<string>, "
        "beds array<string>, manual_bed string"
    ),
    "consumer_clusters": "cluster_id bigint, started_at timestamp, profile_name string, active_db string",
    "write_targets": "profile_name string, target_name string, target_kind string, write_order int",
    "heartbeat_messages": "seq bigint, cluster_id bigint, payload binary, received_at timestamp",
    "lock_events": "lock_seq bigint, cluster_id bigint, ts timestamp, holder string",
    "service_probes": (
        "probe_id bigint, cluster_id bigint, service_name string, probe_kind string, ts timestamp, "
        "reachable boolean, http_status int, body_text string, expected_name string"
    ),
    "run_log_lines": TEXT_LINES_SCHEMA,
    "reading_reviews": "review_id bigint, reading_seq bigint, verdict string",
}
