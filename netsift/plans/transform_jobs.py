"""Transformation jobs over a folder of tables.

Every job takes the Spark session and the folder holding the tables
(``conn_raw``, ``captures``, ...) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from netsift import config as C
from netsift.functions.addresses import octet_columns
from netsift.functions.ports import bucket_port
from netsift.functions.states import collapse_conn_state
from netsift.functions.time import utc_date
from netsift.operators import encode, profile
from netsift.operators.columns import col, column_kind, filter_class
from netsift.operators.history import FlagRules, fit_collapse, fit_reduction, rare_round
from netsift.operators.profile import missing_expr
from netsift.operators.drift import daily_drift
from netsift.operators.prune import column_statistics, judge_statistics, profile_for_pruning, prune_report
from netsift.plans import stages
from netsift.session import local_table, work_dir
from netsift.sources import landing
from netsift.sources.files import store_partitioned, stored
from netsift.sources.tables import read_table


def landed_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "conn_raw", spread_scan=True)


def merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stages.merge_landed(landed_connections(spark, tables_dir), read_table(spark, tables_dir, "captures"))


def typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stages.type_connections(merged(spark, tables_dir))


def typed_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed table stored once, for jobs that read it several times (fits,
    then the transform)."""
    return stored(typed(spark, tables_dir), "typed")


def stage_store(spark: SparkSession):
    """A new folder of stage tables for one job run."""
    from netsift.plans.pipeline import StageStore

    return StageStore(work_dir(spark, "stages"))


def merge_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records of registered captures with an integer class label,
    stored as the merged stage table."""
    store = stage_store(spark)
    store.write(spark, "merge", merged(spark, tables_dir))
    return store.read(spark, "merge")


def type_conn_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged table with typed names and strictly parsed numbers."""
    return typed(spark, tables_dir)


def clean_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed table without metadata and without pruned columns, stored as
    the cleaned stage table beside its metadata and pruning report."""
    result = stages.clean_typed(typed_stage(spark, tables_dir))
    store = stage_store(spark)
    store.write(spark, "clean", result.table, {"metadata": result.metadata, "pruning": result.report})
    return store.read(spark, "clean")


def conn_row_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ts and uid of every typed row, as cleaning sets them aside."""
    return typed(spark, tables_dir).select("ts", "uid")


def engineer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table: port classes, octets, state groups, reduced history;
    stored as the feature stage table."""
    store = stage_store(spark)
    store.write(spark, "features", stages.engineer_features(clean_connections(spark, tables_dir)).table)
    return store.read(spark, "features")


def cleaned_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned table for reports that return few rows: nothing is stored."""
    return stages.clean_typed(typed(spark, tables_dir)).table


def features(spark: SparkSession, tables_dir: str) -> stages.FeatureResult:
    """The feature table with its checks and history model, made from typed records
    that are stored once."""
    return stages.engineer_features(stages.clean_typed(typed_stage(spark, tables_dir)).table)


def serve_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-integer served table, checked and stored (partitioned by class)."""
    served = stages.serve_features(engineer_features(spark, tables_dir)).table
    # Missing values are counted while the table is written, so checking it needs no pass.
    seen = Observation("served")
    counted = served.observe(seen, *[F.count_if(missing_expr(served, c)).alias(c) for c in served.columns])
    store = stage_store(spark)
    store.write(spark, "serve", counted, check=lambda table: stages.readiness_check(table, missing=seen.get))
    return store.read(spark, "serve")


def column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role of every cleaned column: numeric or categorical, port, address."""
    cleaned = cleaned_table(spark, tables_dir)
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), column_kind(f.dataType), C.PORT_MARKER in f.name, C.ADDRESS_MARKER in f.name)
        for i, f in enumerate(cleaned.schema.fields)
    ]
    return local_table(
        spark, rows, "position int, column_name string, data_type string, kind string, is_port boolean, is_address boolean"
    )


def prune_columns_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pruning rules drop each typed column (metadata removed)."""
    feats = typed(spark, tables_dir).drop(*C.METADATA_COLUMNS)
    return prune_report(feats, profile_for_pruning(feats))


def extend_pruning_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pruning verdicts after each added capture, from stored column statistics
    of every capture; only the added capture's rows are read."""
    rows = stages.merge_landed(landed_connections(spark, tables_dir), read_table(spark, tables_dir, "captures"), keep=("capture_id",))
    rows = stages.type_connections(rows, [*C.TYPED_CONN_SCHEMA, ("capture_id", "bigint")]).drop(*C.METADATA_COLUMNS)
    root, report = work_dir(spark, "pruning-profile"), []
    rows = store_partitioned(rows, f"{root}/rows", "capture_id")
    for capture in sorted(landing.captures_of(rows)):
        add_to_profile(rows.where(F.col("capture_id") == capture).drop("capture_id"), capture, f"{root}/profile")
        total, verdicts = judge_statistics(landing.read_landing(spark, f"{root}/profile"))
        report += [(capture, v.column_name, total, v.constant, v.sentinel_heavy, v.benign_null_heavy, v.dropped) for v in verdicts]
    return local_table(
        spark, report,
        "capture_id bigint, column_name string, rows bigint, constant boolean, sentinel_heavy boolean, "
        "benign_null_heavy boolean, dropped boolean",
    )


def add_to_profile(typed_rows: DataFrame, capture: int, dest: str) -> None:
    """Store the column statistics of one capture in the profile ``dest``; they
    replace those it had there."""
    statistics = column_statistics(typed_rows).withColumn("capture_id", F.lit(capture).cast("bigint"))
    landing.land_table(statistics, dest, captures=[capture])


DRIFT_FEATURES = ("idOrigPort", "idRespPort", "proto", "connState", "history")


def daily_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each day's benign traffic is from that of all earlier days, per
    feature as the detector sees it."""
    rows = typed_stage(spark, tables_dir)
    counted = rows.groupBy(F.col("history").alias("value")).agg(F.count("*").alias("n"))
    benign = rows.where((F.col(C.LABEL) == C.BENIGN_CODE) & F.col("ts").isNotNull())
    seen = fit_reduction(counted, "value", "n").apply(benign, "history", "history", C.MISSING_HISTORY).select(
        utc_date("ts").alias("event_day"),
        bucket_port("idOrigPort").alias("idOrigPort"),
        bucket_port("idRespPort").alias("idRespPort"),
        "proto",
        collapse_conn_state(col("connState")).alias("connState"),
        "history",
    )
    return daily_drift(seen, "event_day", DRIFT_FEATURES)


def column_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct count per text column of the cleaned table, NULL a value."""
    cleaned = cleaned_table(spark, tables_dir)
    texts = [f.name for f in cleaned.schema.fields if f.dataType.simpleString() == "string"]
    return profile.distinct_counts(cleaned, texts)


def high_cardinality_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categorical columns (ports classed, addresses left out) over five labels."""
    cleaned = cleaned_table(spark, tables_dir)
    ports, addresses = stages.feature_roles(cleaned)
    bucketed = cleaned.select(*[bucket_port(col(c)).alias(c) if c in ports else col(c) for c in cleaned.columns])
    texts = [f.name for f in bucketed.schema.fields if f.dataType.simpleString() == "string" and f.name not in addresses]
    return profile.high_cardinality(bucketed, texts, C.MAX_CATEGORY_LABELS)


def sentinel_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of '-' placeholders per typed column."""
    return profile.sentinel_rates(typed(spark, tables_dir), C.PLACEHOLDER)


def history_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and percentage of each raw history value, ranked."""
    from netsift.operators.ranking import global_rank

    freq = profile.frequency_table(merged(spark, tables_dir), "history").withColumnRenamed("count", "n")
    return global_rank(freq, [F.col("n").desc(), F.col("history").asc_nulls_last()])


def benign_null_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL fraction per typed column among benign rows."""
    return profile.class_null_rates(typed(spark, tables_dir), C.LABEL, C.BENIGN_CODE)


def missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL (and NaN) count per typed column."""
    return profile.missing_counts(typed(spark, tables_dir))


def dedupe_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows with exact repeats removed."""
    return profile.deduplicate(typed(spark, tables_dir))


def benign_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the benign class."""
    return filter_class(typed(spark, tables_dir), C.LABEL, C.BENIGN_CODE)


def port_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of both ports of every typed row."""
    t = typed(spark, tables_dir)
    return t.select(
        "uid",
        "idOrigPort",
        bucket_port("idOrigPort").alias("idOrigPort_class"),
        "idRespPort",
        bucket_port("idRespPort").alias("idRespPort_class"),
    )


def ip_octets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both addresses of every typed row split into four integer octets."""
    t = typed(spark, tables_dir)
    return t.select("uid", "idOrigH", *octet_columns("idOrigH"), "idRespH", *octet_columns("idRespH"))


def conn_state_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw connection state with its group and row count."""
    raw = landed_connections(spark, tables_dir)
    counts = raw.groupBy("conn_state").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("conn_state", collapse_conn_state("conn_state").alias("grp"), "n")


def _history_hist(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = landed_connections(spark, tables_dir)
    return raw.groupBy(F.col("history").alias("value")).agg(F.count(F.lit(1)).alias("n"))


def collapse_history_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw history with its malicious-flag and benign-flag passes."""
    hist = _history_hist(spark, tables_dir)
    model, _ = fit_collapse(hist, "value", "n")
    return hist.select(
        F.col("value").alias("history"),
        model.pass1(F.col("value")).alias("pass1"),
        model.pass2(F.col("value")).alias("pass2"),
        "n",
    )


def merge_rare_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rare-label round at the first threshold over the collapsed labels."""
    hist = _history_hist(spark, tables_dir)
    rules = FlagRules()
    model, total = fit_collapse(hist, "value", "n", rules)
    labels = hist.groupBy(model.pass2(F.col("value")).alias("label")).agg(F.sum("n").alias("n"))
    return rare_round(labels, C.RARE_THRESHOLDS_PERCENT[0], total, rules).select(
        "label", F.col("n").cast("bigint").alias("n"), "frequency", "new_label"
    )


def reduce_history_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw history with its final label after the rare-label rounds."""
    hist = _history_hist(spark, tables_dir)
    model = fit_reduction(hist, "value", "n")
    labelled = model.apply(hist, "value", "final_label", C.MISSING_HISTORY)
    return labelled.select(
        F.col("value").alias("history"), "final_label", F.lit(model.rounds).cast("int").alias("rounds")
    )


def _complete_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats = features(spark, tables_dir).table
    complete = F.lit(True)
    for c in feats.columns:
        complete = complete & col(c).isNotNull()
    return feats.where(complete)


def category_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label order of every text feature, as the encoder learns it."""
    feats = _complete_features(spark, tables_dir)
    _, texts = stages.served_layout(feats)
    return encode.category_order(feats, texts)


def one_hot_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator slot of every categorical value (k-1 slots per column)."""
    return encode.one_hot_slots(category_order(spark, tables_dir))


def validate_raw_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presence of the 23 raw columns for every capture in the landing table."""
    raw = landed_connections(spark, tables_dir)
    rows, ok = stages.raw_column_check(raw)
    checks = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.lit(present).alias("present"), F.lit(ok).alias("passed"))
        for name, present in rows
    ])
    return raw.select("capture_id").distinct().select("capture_id", F.inline(checks))


def validate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each expected class in the merged table."""
    m = merged(spark, tables_dir)
    row = m.agg(*[F.count_if(F.col(C.LABEL) == k).alias(f"c{k}") for k in C.EXPECTED_CLASSES]).first()
    rows = [(k, row[f"c{k}"], row[f"c{k}"] > 0) for k in C.EXPECTED_CLASSES]
    return local_table(spark, rows, "label int, n bigint, passed boolean")


def validate_feature_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkpoint-by-checkpoint cardinality checks of feature engineering."""
    result = features(spark, tables_dir)
    return local_table(
        spark, result.checks,
        "checkpoint string, column_name string, n_distinct bigint, over_limit boolean, expected boolean, passed boolean",
    )


def validate_served_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input type check and served readiness check; raises on a failure."""
    feats = features(spark, tables_dir).table
    served = stages.serve_features(feats)
    rows = [("types_in", c, t, None, ok) for c, t, ok in served.type_check]
    ready = stages.readiness_check(served.table)
    rows += [("ready", c, t, n, ok) for c, t, n, ok in ready]
    return local_table(
        spark, rows, "check_name string, column_name string, data_type string, n_missing bigint, passed boolean"
    )


def served_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served rows per class and the duplicates removed from each."""
    encoded = stages.serve_features(stored(features(spark, tables_dir).table, "features")).encoded
    # Equal rows are counted as they are merged, so one pass gives both numbers.
    distinct = encoded.groupBy(*[col(c) for c in encoded.columns]).agg(F.count(F.lit(1)).alias("_n"))
    balance = distinct.groupBy(C.LABEL).agg(F.count(F.lit(1)).alias("served"), F.sum("_n").alias("before_dedupe"))
    return balance.select(C.LABEL, "served", "before_dedupe", (F.col("before_dedupe") - F.col("served")).alias("removed"))


def history_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final history labels counted per class."""
    feats = features(spark, tables_dir).table
    return feats.groupBy(C.LABEL, "history").agg(F.count(F.lit(1)).alias("n"))


def capture_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged rows per class code, ranked largest first."""
    from netsift.operators.ranking import global_rank

    counts = merged(spark, tables_dir).groupBy(C.LABEL).agg(F.count(F.lit(1)).alias("n"))
    return global_rank(counts, [F.col("n").desc(), F.col(C.LABEL).asc()])


def traffic_by_proto_port_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections per class, protocol and responder-port class."""
    t = typed(spark, tables_dir)
    return t.groupBy(C.LABEL, "proto", bucket_port("idRespPort").alias("resp_port_class")).agg(
        F.count(F.lit(1)).alias("n")
    )


def conn_state_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each state group within each class."""
    m = merged(spark, tables_dir)
    counts = m.groupBy(C.LABEL, collapse_conn_state("conn_state").alias("grp")).agg(F.count(F.lit(1)).alias("n"))
    return profile.with_share(counts, "n", "share", by=[C.LABEL])


def resp_port_by_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten busiest responder ports per class."""
    from netsift.operators.ranking import top_k_per_group

    t = typed(spark, tables_dir)
    counts = t.groupBy(C.LABEL, "idRespPort").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k_per_group(counts, [C.LABEL], [F.col("n").desc(), F.col("idRespPort").asc_nulls_last()], 10)
    return ranked.select(C.LABEL, "idRespPort", "n", F.col("rank").cast("int").alias("rank"))


def origin_host_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per originator: connections, responders, ports, malicious share; ranked."""
    from netsift.operators.ranking import global_rank

    m = merged(spark, tables_dir)
    per = m.groupBy(F.col("id_orig_h").alias("orig_h")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("id_resp_h").alias("n_resp"),
        F.count_distinct("id_resp_p").alias("n_resp_ports"),
        F.count_if(F.col(C.LABEL) != 0).alias("_mal"),
    )
    per = per.select("orig_h", "n", "n_resp", "n_resp_ports", (F.col("_mal") / F.col("n")).alias("malicious_share"))
    return global_rank(per, [F.col("n").desc(), F.col("orig_h").asc_nulls_last()])


def history_flag_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class label and history flag: connections whose raw history holds
    the flag (each flag counted once per connection), with the flag's
    meaning, direction and group, and the share of that class's connections.
    The flag table is a fixed lookup of 25 letters, joined after a size
    check."""
    from netsift.session import bounded_broadcast

    m = merged(spark, tables_dir)
    flags = bounded_broadcast(read_table(spark, tables_dir, "history_flags"))
    letters = F.array_distinct(F.split(F.coalesce(F.col("history"), F.lit("")), ""))
    counts = (
        m.select(C.LABEL, F.explode(letters).alias("flag"))
        .join(flags.select("flag"), "flag", "left_semi")
        .groupBy(C.LABEL, "flag")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = m.groupBy(C.LABEL).agg(F.count(F.lit(1)).alias("_rows"))
    return (
        counts.join(F.broadcast(totals), C.LABEL)
        .join(flags, "flag")
        .select(C.LABEL, "flag", "meaning", "direction", "flag_group", "n",
                (F.col("n") / F.col("_rows") * 100).alias("share"))
    )
