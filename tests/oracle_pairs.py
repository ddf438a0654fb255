"""Pairs of (job, SQL file) whose results must be equal.

Each SQL file in ``netsift/plans/sql`` states in DuckDB what a job returns,
over views named as the tables.
"""

from netsift.plans import detect_jobs, ingest_jobs, iiot_jobs, live_jobs, pipeline_jobs, transform_jobs
from netsift.streaming import jobs as streaming_jobs

PAIRS = {
    "merged_connections": [transform_jobs.merge_captures, ingest_jobs.write_stage_csv],
    "typed_connections": [transform_jobs.type_conn_fields],
    "connection_metadata": [transform_jobs.conn_row_metadata],
    "benign_typed_connections": [transform_jobs.benign_connections],
    "distinct_typed_connections": [transform_jobs.dedupe_connections],
    "port_classes": [transform_jobs.port_buckets],
    "address_octets": [transform_jobs.ip_octets],
    "conn_state_group_counts": [transform_jobs.conn_state_groups],
    "distinct_conn_states": [ingest_jobs.distinct_conn_states],
    "traffic_by_class_proto_port_class": [transform_jobs.traffic_by_proto_port_class],
    "class_counts_ranked": [transform_jobs.capture_class_counts],
    "history_frequencies": [transform_jobs.history_frequency],
    "placeholder_percentages": [transform_jobs.sentinel_rates],
    "benign_null_fractions": [transform_jobs.benign_null_rates],
    "missing_value_counts": [transform_jobs.missing_counts],
    "conn_state_group_shares": [transform_jobs.conn_state_by_class],
    "top_response_ports_by_class": [transform_jobs.resp_port_by_family],
    "originator_activity": [transform_jobs.origin_host_counts],
    "capture_summaries": [ingest_jobs.capture_profile],
    "landing_duplicates": [ingest_jobs.duplicate_report],
    "late_arrivals_by_day": [ingest_jobs.late_arrival_report],
    "log_line_quality": [ingest_jobs.log_parse_quality],
    "malformed_log_lines": [ingest_jobs.quarantine_bad_log_lines],
    "parsed_log_records": [ingest_jobs.land_conn_logs],
    "first_landed_records": [ingest_jobs.preview_connections],
    "latest_record_per_uid": [ingest_jobs.upsert_latest_records],
    "raw_table_shapes": [ingest_jobs.table_shapes],
    "class_presence": [transform_jobs.validate_classes],
    "iiot_exploration": [iiot_jobs.explore_iiot],
    "capture_exploration": [ingest_jobs.explore_conn_captures],
    "attack_type_balance": [iiot_jobs.iiot_class_balance],
    "iiot_with_binary_label": [iiot_jobs.iiot_binary_label],
    "iiot_without_arp_icmp": [iiot_jobs.drop_matching_columns],
    "iiot_records_landed": [ingest_jobs.land_iiot_records],
    "iiot_value_profile": [iiot_jobs.iiot_column_profile],
    "iiot_inferred_types": [iiot_jobs.infer_iiot_types],
    "history_flag_passes": [transform_jobs.collapse_history_flags],
    "rare_history_round": [transform_jobs.merge_rare_history],
    "history_final_labels": [transform_jobs.reduce_history_cardinality],
}

TABLES = ("conn_raw", "conn_log_lines", "log_deliveries", "iiot_records", "captures", "history_flags", "live_conn")

PAIRS.update({
    "cleaned_connections": [transform_jobs.clean_connections],
    "feature_table": [transform_jobs.engineer_features],
    "final_history_by_class": [transform_jobs.history_by_class],
    "category_orders": [transform_jobs.category_order],
    "one_hot_slots": [transform_jobs.one_hot_columns],
    "served_table": [
        transform_jobs.serve_features,
        pipeline_jobs.run_transformation,
        pipeline_jobs.resume_transformation,
        pipeline_jobs.serve_single_csv,
    ],
    "served_class_counts": [transform_jobs.served_class_balance],
    "cleaned_text_distinct_counts": [transform_jobs.column_distinct_counts],
    "high_cardinality_categoricals": [transform_jobs.high_cardinality_columns],
})


PAIRS.update({
    "distinct_records_first_arrival": [streaming_jobs.stream_land_connections],
    "label_counts_by_capture": [streaming_jobs.stream_class_counts],
    "timely_hourly_counts": [streaming_jobs.stream_hourly_counts],
})

PAIRS.update({
    "syn_detector_confusion": [detect_jobs.confusion_matrix],
    "syn_detector_report": [detect_jobs.classification_report],
    "landing_summary": [ingest_jobs.land_all_sources],
})

# The served table's SQL lists the indicator columns the sf0.01 and odd
# tables give; smaller tables have fewer labels and so fewer columns.
FIXED_WIDTH = {"served_table"}

PAIRS.update({
    "raw_column_presence": [transform_jobs.validate_raw_columns],
    "pruning_verdicts": [transform_jobs.prune_columns_report],
})

PAIRS.update({
    "label_spellings": [ingest_jobs.label_text_variants],
    "horizontal_scanners": [ingest_jobs.scan_sources],
})

PAIRS.update({
    "flag_presence_by_class": [transform_jobs.history_flag_usage],
})

PAIRS.update({
    "last_delivered_records": [ingest_jobs.refresh_log_landing],
    "daily_loads": [ingest_jobs.load_daily_deliveries],
})

PAIRS.update({
    "regular_contacts": [live_jobs.find_beacons],
    "devices_by_shared_server": [live_jobs.group_controlled_devices],
})
