"""Shared definitions: measures, features, labels, classes, decision thresholds and table schemas."""

# Flow meter measures in file order: (column name, SQL type, whether it is a model feature).
# The excluded measures are constant or nearly redundant with a selected feature.
_MEASURE_SPECS = (
    ("destination_port", "bigint", True),
    ("flow_duration", "bigint", True),
    ("total_fwd_packets", "bigint", True),
    ("total_backward_packets", "bigint", False),
    ("total_length_of_fwd_packets", "bigint", True),
    ("total_length_of_bwd_packets", "bigint", False),
    ("fwd_packet_length_max", "bigint", True),
    ("fwd_packet_length_min", "bigint", True),
    ("fwd_packet_length_mean", "float", True),
    ("fwd_packet_length_std", "float", False),
    ("bwd_packet_length_max", "bigint", False),
    ("bwd_packet_length_min", "bigint", True),
    ("bwd_packet_length_mean", "float", True),
    ("bwd_packet_length_std", "float", False),
    ("flow_bytes_s", "float", True),
    ("flow_packets_s", "float", True),
    ("flow_iat_mean", "float", True),
    ("flow_iat_std", "float", True),
    ("flow_iat_max", "bigint", True),
    ("flow_iat_min", "bigint", True),
    ("fwd_iat_total", "bigint", False),
    ("fwd_iat_mean", "float", True),
    ("fwd_iat_std", "float", True),
    ("fwd_iat_max", "bigint", False),
    ("fwd_iat_min", "bigint", True),
    ("bwd_iat_total", "bigint", True),
    ("bwd_iat_mean", "float", True),
    ("bwd_iat_std", "float", True),
    ("bwd_iat_max", "bigint", True),
    ("bwd_iat_min", "bigint", True),
    ("fwd_psh_flags", "bigint", False),
    ("const_1", "bigint", False),
    ("fwd_urg_flags", "bigint", True),
    ("const_2", "bigint", False),
    ("fwd_header_length", "bigint", True),
    ("bwd_header_length", "bigint", True),
    ("fwd_packets_s", "float", False),
    ("bwd_packets_s", "float", True),
    ("min_packet_length", "bigint", True),
    ("max_packet_length", "bigint", True),
    ("packet_length_mean", "float", True),
    ("packet_length_std", "float", False),
    ("packet_length_variance", "float", True),
    ("fin_flag_count", "bigint", True),
    ("syn_flag_count", "bigint", True),
    ("rst_flag_count", "bigint", True),
    ("psh_flag_count", "bigint", True),
    ("ack_flag_count", "bigint", True),
    ("urg_flag_count", "bigint", True),
    ("cwe_flag_count", "bigint", False),
    ("ece_flag_count", "bigint", False),
    ("down_up_ratio", "bigint", True),
    ("average_packet_size", "float", False),
    ("avg_fwd_segment_size", "float", False),
    ("avg_bwd_segment_size", "float", False),
    ("const_3", "bigint", False),
    ("const_4", "bigint", False),
    ("const_5", "bigint", False),
    ("const_6", "bigint", False),
    ("const_7", "bigint", False),
    ("const_8", "bigint", False),
    ("subflow_fwd_packets", "bigint", False),
    ("subflow_fwd_bytes", "bigint", False),
    ("subflow_bwd_packets", "bigint", False),
    ("subflow_bwd_bytes", "bigint", False),
    ("init_win_bytes_forward", "bigint", True),
    ("init_win_bytes_backward", "bigint", True),
    ("act_data_pkt_fwd", "bigint", False),
    ("min_seg_size_forward", "bigint", True),
    ("active_mean", "float", True),
    ("active_std", "float", True),
    ("active_max", "bigint", True),
    ("active_min", "bigint", True),
    ("idle_mean", "float", False),
    ("idle_std", "float", True),
    ("idle_max", "bigint", False),
    ("idle_min", "bigint", False),
)

MEASURE_TYPES = {name: sql_type for name, sql_type, _ in _MEASURE_SPECS}
MEASURES = tuple(MEASURE_TYPES)
FLOAT_MEASURES = tuple(name for name in MEASURES if MEASURE_TYPES[name] == "float")
INTEGER_MEASURES = tuple(name for name in MEASURES if MEASURE_TYPES[name] == "bigint")
FEATURE_MEASURES = tuple(name for name, _, is_feature in _MEASURE_SPECS if is_feature)
RATE_MEASURES = ("flow_bytes_s", "flow_packets_s")

# The two TCP window measures use -1 as a "not applicable" sentinel, which indicator features preserve.
NOT_APPLICABLE = -1
INDICATORS = {
    "init_win_bytes_forward": "init_win_bytes_forward_na",
    "init_win_bytes_backward": "init_win_bytes_backward_na",
}
FEATURES = (*FEATURE_MEASURES, *INDICATORS.values())

# The port identifies a service rather than a behaviour, so models are also evaluated without it.
FEATURE_SETS = {
    "with_port": FEATURES,
    "no_port": tuple(name for name in FEATURES if name != "destination_port"),
}

# Deduplication key: flows that match on these columns are duplicates.
RECORD_COLUMNS = (*MEASURES, "label")

NORMAL_LABEL = "BENIGN"
WEB_CLASS = "Web Attack"
WEB_LABELS = (
    "Web Attack - Brute Force",
    "Web Attack - XSS",
    "Web Attack - Sql Injection",
)
# Too rare to train as separate classes; only the binary classifier covers them.
RARE_LABELS = ("Heartbleed", "Infiltration")
# All stored class probability arrays use this order.
CLASSES = (
    NORMAL_LABEL,
    "Bot",
    "DDoS",
    "DoS GoldenEye",
    "DoS Hulk",
    "DoS Slowhttptest",
    "DoS slowloris",
    "FTP-Patator",
    "PortScan",
    "SSH-Patator",
    WEB_CLASS,
)
MINORITY_CLASSES = (
    "Bot",
    WEB_CLASS,
    "SSH-Patator",
    "DoS Slowhttptest",
    "DoS slowloris",
)
VERDICTS = ("Normal", "Attack")

# Bot traffic closely resembles normal traffic, so predicting that class requires very high confidence.
GUARDED_CLASS = "Bot"
GUARD_THRESHOLD = 0.999
ATTACK_THRESHOLD = 0.5

# Anomaly detectors are trained on the attack-free day. A budget is the allowed false positive rate, in percent.
BASELINE_DAY = "Monday"
BUDGETS = (0.5, 1.0, 2.0)
DEFAULT_BUDGET = 1.0

SEED = 42
N_FOLDS = 5
FOLDS = tuple(range(1, N_FOLDS + 1))

_MEASURE_DDL = ", ".join(
    f"{name} {sql_type}" for name, sql_type in MEASURE_TYPES.items()
)

# Input table schemas; see the README for a description of each table.
TABLE_SCHEMAS = {
    "flows": f"flow_id bigint, source_file string, {_MEASURE_DDL}, label string",
    "capture_lines": "source_file string, line_no bigint, raw_line binary",
    "upload_lines": "upload_id bigint, line_no bigint, line_text string",
    "fold_predictions": (
        "sample_id bigint, run_name string, fold_no int, true_class string, class_probs array<float>"
    ),
    "score_log": (
        "batch_id bigint, row_no bigint, source_file string, flow_time timestamp_ntz, "
        "logged_at timestamp_ntz, class_probs array<double>, attack_prob double, "
        "forest_score double, lof_score double"
    ),
    "analyst_reviews": "batch_id bigint, row_no bigint, true_label string, labelled_at timestamp_ntz",
    "model_nodes": (
        "node_id bigint, model_name string, tree_no int, class_name string, node_depth int, "
        "n_rows bigint, feature string, threshold double, left_id bigint, right_id bigint, "
        "leaf_value double"
    ),
    "model_features": "feature string, feature_no bigint, plain_name string, centre double, spread double",
    "raw_layout": "column_no bigint, raw_name string, field_name string",
    "detector_cuts": "detector string, budget_pct double, cut_score double",
    "day_sections": "day_section string, display_name string, sort_order bigint",
    "demo_mixes": "mix_name string, label string, n_wanted bigint",
}
