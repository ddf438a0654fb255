"""The four transformation stages: merge, clean, features and serve.

Each stage is a fit (small aggregates whose results reach the driver) and a
transform (one projection of the rows). No stage runs Python per row.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from netsift import config as C
from netsift.functions.addresses import octet_columns
from netsift.functions.ports import bucket_port
from netsift.functions.states import collapse_conn_state
from netsift.operators.columns import col, columns_by_name, encode_label, split_metadata, type_by_position
from netsift.operators.encode import CategoryModel, fit_categories
from netsift.functions.flags import first_flag
from netsift.operators.history import CollapseModel, FlagRules, ReductionModel, fit_reduction
from netsift.operators.profile import distinct_with_null
from netsift.operators.prune import PruneProfile, profile_for_pruning, prune_report
from netsift.operators.validate import (
    check_cardinality,
    check_classes,
    check_columns,
    check_model_ready,
    check_types,
    enforce,
)
from netsift.session import bounded_broadcast, compile_wide_rows

log = logging.getLogger(__name__)

MERGED_TEXT_COLUMNS = tuple(c for c in C.RAW_CONN_COLUMNS if c not in C.MERGE_DROPPED_COLUMNS and c != C.LABEL)


# ---------------------------------------------------------------- merge

def raw_column_check(landed: DataFrame, required=C.RAW_CONN_COLUMNS):
    """(column_name, present) per required raw column, and whether all are there."""
    return check_columns(landed.columns, required)


def merge_landed(landed: DataFrame, captures: DataFrame, keep=()) -> DataFrame:
    """Merge landed connection records of all registered captures.

    Keeps the 20 text fields ts .. resp_ip_bytes and adds the integer class
    label: 0 where the label text equals the capture's benign text exactly,
    otherwise the capture's class code. Records of unregistered captures are
    left out. The registry is a lookup table joined by broadcast after its
    size is checked, so the records are never shuffled. ``keep`` names
    further landed columns to carry along at the end.
    """
    _, ok = raw_column_check(landed)
    enforce(ok, "landed records lack some of the raw connection columns", raise_on_failure=False)
    registry = captures.select(
        F.col("capture_id").alias("_capture_id"),
        F.col("benign_value").alias("_benign_value"),
        F.col("class_code").alias("_class_code"),
    )
    joined = landed.join(bounded_broadcast(registry), landed["capture_id"] == F.col("_capture_id"))
    return joined.select(
        *[col(c) for c in MERGED_TEXT_COLUMNS],
        encode_label(col(C.LABEL), F.col("_benign_value"), F.col("_class_code")).alias(C.LABEL),
        *[col(k) for k in keep],
    )


def merge_capture_frames(frames) -> DataFrame:
    """Merge per-capture frames given as (frame, benign text, class code):
    checks the raw columns of each (warns), labels each, drops the shared
    non-feature columns and unions them after checking names and order."""
    from netsift.operators.columns import drop_shared, union_checked

    labelled = []
    for frame, benign, code in frames:
        _, ok = raw_column_check(frame)
        enforce(ok, "a capture lacks some of the raw connection columns", raise_on_failure=False)
        labelled.append(frame.withColumn(C.LABEL, encode_label(col(C.LABEL), benign, code)))
    labelled = drop_shared(labelled, C.MERGE_DROPPED_COLUMNS)
    keep = [c for c in labelled[0].columns if c in MERGED_TEXT_COLUMNS or c == C.LABEL]
    return union_checked([f.select(*[col(c) for c in keep]) for f in labelled])


# ---------------------------------------------------------------- clean

def type_connections(merged: DataFrame, schema=C.TYPED_CONN_SCHEMA) -> DataFrame:
    """Typed names and types by position; unparseable text becomes NULL."""
    compile_wide_rows(merged.sparkSession)  # all later steps are as wide
    return type_by_position(merged, schema)


@dataclass
class CleanResult:
    table: DataFrame
    metadata: DataFrame
    profile: PruneProfile
    report: DataFrame
    class_check: list


def clean(merged: DataFrame) -> CleanResult:
    """Type the merged table, set ts and uid aside, drop pruned columns.

    One aggregate judges every column by all three rules (before any drop)
    and counts the expected classes.
    """
    return clean_typed(type_connections(merged))


def clean_typed(typed: DataFrame) -> CleanResult:
    """Cleaning of an already typed merged table."""
    metadata, features = split_metadata(typed, C.METADATA_COLUMNS)
    profile = profile_for_pruning(features, classes=C.EXPECTED_CLASSES)
    class_check = check_classes(profile.class_counts, C.EXPECTED_CLASSES)
    missing = [k for k, _, passed in class_check if not passed]
    enforce(not missing, f"merged table has no rows of classes {missing}", raise_on_failure=False)
    return CleanResult(
        table=features.drop(*profile.dropped),
        metadata=metadata,
        profile=profile,
        report=prune_report(features, profile),
        class_check=class_check,
    )


# ---------------------------------------------------------------- features

@dataclass
class FeatureResult:
    table: DataFrame
    history: ReductionModel
    checks: list = field(default_factory=list)  # (checkpoint, column, n, over, expected, passed)


def feature_roles(df: DataFrame, port_marker=C.PORT_MARKER, address_marker=C.ADDRESS_MARKER):
    """Port columns (name holds 'Port') and address columns (name holds a
    capital H) among the text and integer columns."""
    ports = [c for c in columns_by_name(df, port_marker)]
    addresses = [c for c in columns_by_name(df, address_marker) if c not in ports]
    return ports, addresses


def engineer_features(
    cleaned: DataFrame,
    state_col: str = "connState",
    history_col: str = "history",
    limit: int = C.MAX_CATEGORY_LABELS,
    expected=C.EXPECTED_OVER_LIMIT,
    thresholds=C.RARE_THRESHOLDS_PERCENT,
) -> FeatureResult:
    """Port classes, address octets, grouped states and a reduced history.

    Fitting reads the rows once: a histogram over the categorical columns
    (after port bucketing) is kept and every checkpoint count and the
    history reduction are computed from it. Only the history failure stops
    the job; the other checkpoint results are returned.
    """
    ports, addresses = feature_roles(cleaned)
    bucketed = {p: bucket_port(col(p)) for p in ports}
    text_cols = [
        f.name for f in cleaned.schema.fields
        if (f.dataType.simpleString() == "string" or f.name in bucketed) and f.name not in addresses
    ]
    key = [bucketed.get(c, col(c)).alias(c) for c in text_cols]
    hist = cleaned.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    hist = hist.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        has_state = state_col in text_cols
        has_history = history_col in text_cols
        # One aggregate gives every checkpoint count, the number of labels
        # the first history pass leaves and the row total.
        rules = FlagRules()
        aggs = [distinct_with_null(col(c)).alias(c) for c in text_cols]
        aggs.append(F.sum("_n").alias("_total"))
        if has_state:
            aggs.append(distinct_with_null(collapse_conn_state(col(state_col))).alias("_state_grp"))
        if has_history:
            aggs.append(distinct_with_null(first_flag(col(history_col), rules.malicious)).alias("_pass1"))
        counts = hist.agg(*aggs).first().asDict()
        after_ports = {c: counts[c] for c in text_cols}
        after_state = dict(after_ports)
        if has_state:
            after_state[state_col] = counts["_state_grp"]
        model = None
        if has_history:
            hh = hist.groupBy(col(history_col).alias("value")).agg(F.sum("_n").alias("n"))
            collapse = CollapseModel(rules, counts["_pass1"] > limit, counts["_pass1"])
            model = fit_reduction(hh, "value", "n", rules, thresholds, limit, collapse, int(counts["_total"] or 0))
    finally:
        hist.unpersist()
    final = dict(after_state)
    if model is not None:
        final[history_col] = len({C.MISSING_HISTORY if v is None else v for v in model.labels})
    checks = []
    exp = dict(expected)
    for name, cts in (("after_ports", after_ports), ("after_state", after_state), ("final", final)):
        for row in check_cardinality(cts, limit, exp.get(name, ())):
            checks.append((name,) + row)
            if not row[-1]:
                log.warning("cardinality check %s failed for %s", name, row[0])
    return FeatureResult(transform_features(cleaned, model, state_col, history_col), model, checks)



def transform_features(cleaned: DataFrame, model: ReductionModel | None, state_col: str = "connState",
                       history_col: str = "history") -> DataFrame:
    """The feature projection with a fitted history model (works on streams)."""
    ports, addresses = feature_roles(cleaned)
    out = []
    for c in cleaned.columns:
        if c in addresses:
            continue
        if c in ports:
            out.append(bucket_port(col(c)).alias(c))
        elif c == state_col:
            out.append(collapse_conn_state(col(c)).alias(c))
        else:
            out.append(col(c))
    for a in addresses:
        out.extend(octet_columns(a, col(a)))
    projected = cleaned.select(*out)
    if model is not None and history_col in projected.columns:
        projected = model.apply(projected, history_col, history_col, C.MISSING_HISTORY)
    return projected


# ---------------------------------------------------------------- serve

@dataclass
class ServeResult:
    table: DataFrame
    categories: CategoryModel
    type_check: list
    encoded: DataFrame  # rows before duplicate removal
    input_rows: int = 0
    excluded_null_rows: int = 0


def served_layout(features: DataFrame, label: str = C.LABEL):
    """(integer columns in served order, text columns to encode)."""
    ints = [f.name for f in features.schema.fields if f.dataType.simpleString() in ("int", "bigint") and f.name != label]
    texts = [f.name for f in features.schema.fields if f.dataType.simpleString() == "string"]
    return [label] + ints, texts


def serve_features(features: DataFrame, dedupe: bool = True, allowed=C.ENCODABLE_TYPES) -> ServeResult:
    """Encode every text column as integer indicators and remove duplicates.

    Rows with a NULL in any column are excluded; they are counted by the
    same pass that learns the category order (an observation on its input),
    from all remaining rows before duplicates are removed. Types are checked
    first (raises).
    """
    type_check = check_types(features, allowed)
    bad = [c for c, _, ok in type_check if not ok]
    enforce(not bad, f"columns {bad} have none of the types {allowed}", raise_on_failure=True)
    ints, texts = served_layout(features)
    complete = F.lit(True)
    for c in features.columns:
        complete = complete & col(c).isNotNull()
    seen = Observation("serve_input")
    observed = features.observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if(~complete).alias("excluded"))
    model = fit_categories(observed.where(complete), texts)
    if not texts:  # nothing to learn, so nothing has read the rows yet
        observed.agg(F.count(F.lit(1))).collect()
    metrics = seen.get
    log.info("serve: %s of %s rows excluded for NULL values", metrics["excluded"], metrics["rows"])
    encoded = encode_rows(features, model)
    # Every label is known, so equal features are equal served rows; these are wider.
    table = encode_rows(features.select(*[col(c) for c in (*ints, *texts)]).dropDuplicates(), model) if dedupe else encoded
    return ServeResult(table, model, type_check, encoded, int(metrics["rows"]), int(metrics["excluded"]))


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows without NULL in any column."""
    complete = F.lit(True)
    for c in df.columns:
        complete = complete & col(c).isNotNull()
    return df.where(complete)


def encode_rows(features: DataFrame, model: CategoryModel) -> DataFrame:
    """Served columns of the complete feature rows with a fitted category
    model: label, integer features, then indicators (works on streams)."""
    ints, texts = served_layout(features)
    kept = complete_rows(features)
    return kept.select(*[col(c) for c in ints], *[e for t in texts for e in model.indicators(t)])


def readiness_check(served: DataFrame, raise_on_failure: bool = True, missing: dict | None = None) -> list:
    """Every served column int without NULL or NaN (one aggregate, unless the
    ``missing`` values of each column are counted already)."""
    rows = check_model_ready(served, missing)
    bad = [r[0] for r in rows if not r[-1]]
    enforce(not bad, f"served columns {bad} are not model-ready", raise_on_failure)
    return rows
