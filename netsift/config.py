"""Names, schemas and rule tables of the connection-log pipeline.

Everything that is specific to the connection-log data set lives here so the
operators stay generic: they take these values as default parameters.
"""

from __future__ import annotations

# The 23 fields of a labelled connection log, in file order; '.' and '-' of
# the log's own field names are written as '_'.
RAW_CONN_COLUMNS = (
    "ts", "uid", "id_orig_h", "id_orig_p", "id_resp_h", "id_resp_p", "proto",
    "service", "duration", "orig_bytes", "resp_bytes", "conn_state",
    "local_orig", "local_resp", "missed_bytes", "history", "orig_pkts",
    "orig_ip_bytes", "resp_pkts", "resp_ip_bytes", "tunnel_parents", "label",
    "detailed_label",
)

# Landing adds the capture a record came from and when landing received it.
LANDING_EXTRA_COLUMNS = (("capture_id", "bigint"), ("arrived_at", "timestamp"))

# Raw columns that the merge drops because they are not features.
MERGE_DROPPED_COLUMNS = ("tunnel_parents", "detailed_label")

# Typed names and types of the merged table, by position (20 text fields and
# the integer class label).
TYPED_CONN_SCHEMA = (
    ("ts", "double"),
    ("uid", "string"),
    ("idOrigH", "string"),
    ("idOrigPort", "int"),
    ("idRespH", "string"),
    ("idRespPort", "int"),
    ("proto", "string"),
    ("service", "string"),
    ("duration", "double"),
    ("origBytes", "int"),
    ("respBytes", "int"),
    ("connState", "string"),
    ("localOrig", "string"),
    ("localResp", "string"),
    ("missedBytes", "int"),
    ("history", "string"),
    ("origPkts", "int"),
    ("origIpBytes", "int"),
    ("respPkts", "int"),
    ("respIpBytes", "int"),
    ("label", "int"),
)

# The same with byte and packet counts above 2,147,483,647 kept.
COUNT_COLUMNS = ("origBytes", "respBytes", "missedBytes", "origPkts", "origIpBytes", "respPkts", "respIpBytes")
WIDE_CONN_SCHEMA = tuple((name, "bigint" if name in COUNT_COLUMNS else kind) for name, kind in TYPED_CONN_SCHEMA)

# Row metadata that cleaning sets aside from the features.
METADATA_COLUMNS = ("ts", "uid")

LABEL = "label"
BENIGN_CODE = 0

# Placeholder the logs use for an unset field.
PLACEHOLDER = "-"

# Class codes every merged table is expected to contain.
EXPECTED_CLASSES = (0, 1, 2)

# Pruning thresholds of the cleaning stage.
SENTINEL_PERCENT = 90.0
BENIGN_NULL_FRACTION = 0.8

# Port classes: name, lowest and highest port, bounds inclusive.
PORT_CLASSES = (("wk", 0, 1023), ("reg", 1024, 49151), ("dyn", 49152, 65535))
UNKNOWN_PORT_CLASS = "unk"

# Connection-state rules, first match wins: (test, operand, group).
CONN_STATE_RULES = (
    ("contains", "RST", "RST"),
    ("contains", "SH", "N"),
    ("contains", "S1", "N"),
    ("contains", "S2", "N"),
    ("equals", "SF", "S0"),
)

# History flags, in priority order (list order decides, not string position).
MALICIOUS_HISTORY_FLAGS = ("r", "i", "q", "^", "R", "I", "Q")
BENIGN_HISTORY_FLAGS = ("s", "a", "d", "f", "S", "A", "D", "F")
# Labels that rare history values of each flag group merge into.
BENIGN_MERGED_LABEL = "B"
MALICIOUS_MERGED_LABEL = "M"
# Rising rare-label thresholds, in percent of all rows.
RARE_THRESHOLDS_PERCENT = (0.01, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5)
# At most this many labels may remain in a categorical feature.
MAX_CATEGORY_LABELS = 5
# History written for a value that rare-label merging turned into NULL.
MISSING_HISTORY = "NA"

# Expected over-limit categorical columns at each feature checkpoint.
EXPECTED_OVER_LIMIT = (
    ("after_ports", ("connState", "history")),
    ("after_state", ("history",)),
    ("final", ()),
)

# Address columns are recognised by a capital H, ports by 'Port'.
ADDRESS_MARKER = "H"
PORT_MARKER = "Port"

# Types a feature table may carry into encoding.
ENCODABLE_TYPES = ("string", "int")

# Industrial table: class column and its benign text.
IIOT_TARGET = "Attack_Type"
IIOT_BENIGN = "Normal"
# Texts that stand for "absent" in the industrial table.
IIOT_ZERO_PLACEHOLDERS = ("0", "0.0")

# Pipeline stages in order.
STAGES = ("merge", "clean", "features", "serve")
