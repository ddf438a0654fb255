"""Detector jobs: training and test sets, anomaly detectors and their
evaluation, over a folder of tables."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift import config as C
from netsift.functions.time import utc_date
from netsift.models.isolation_forest import fit_isolation_forest
from netsift.models.one_class_svm import fit_one_class_svm
from netsift.operators.metrics import classification_report as report_of
from netsift.operators.metrics import confusion_matrix as matrix_of
from netsift.operators.ranking import global_rank
from netsift.operators.sampling import SampleSizeError, detector_sets, seeded_rank
from netsift.plans import pipeline, stages
from netsift.plans.fitted import Detector, fit_detector, fit_typed, fit_typed_detector
from netsift.plans.ingest_jobs import refresh_log_landing
from netsift.plans.transform_jobs import merged, serve_features, typed_stage
from netsift.session import checkpointed, local_table, work_dir
from netsift.sources.files import store_partitioned, stored, write_parquet
from netsift.sources.tables import read_table

log = logging.getLogger(__name__)

SEED = 7
TEST_SETS = ("test_1", "test_2")
FITS_AT_ONCE = 4  # detectors fitted side by side; each fit is a chain of small jobs


def build_detector_sets(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Benign training set, holdout, mixed training set and one balanced test
    set per family, stored (partitioned by set) for reuse."""
    return stored_sets(serve_features(spark, tables_dir), seed)


def stored_sets(served: DataFrame, seed: int = SEED) -> DataFrame:
    """The detector sets of a served table, stored. It should be partitioned by
    class, so that each set reads only its classes' files."""
    spark = served.sparkSession
    sets = detector_sets(served, seed)
    dest = work_dir(spark, "detector-sets")
    write_parquet(sets, dest, ["set"])
    stored = spark.read.parquet(dest)
    return stored.select("set", *served.columns)


def split_benign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benign served rows split 80/20 into 'train' and 'holdout'."""
    sets = build_detector_sets(spark, tables_dir)
    return sets.where(F.col("set").isin("train", "holdout")).withColumnRenamed("set", "part")


def mixed_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benign training rows plus one first-family row per ten of them."""
    return build_detector_sets(spark, tables_dir).where(F.col("set") == "train_mixed").drop("set")


def balanced_test_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per family: the benign holdout and as many unused rows of the family."""
    sets = build_detector_sets(spark, tables_dir).where(F.col("set").startswith("test_"))
    return sets.select(F.substring("set", 6, 10).cast("int").alias("test_set"), *[c for c in sets.columns if c != "set"])


def truth_of(label: str = C.LABEL):
    """1 for benign rows, -1 for malicious ones."""
    return F.when(F.col(label) == C.BENIGN_CODE, 1).otherwise(-1).cast("int")


def _stand_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "conn_raw", spread_scan=True)
    merged = stages.merge_landed(raw.withColumn("_capture", F.col("capture_id")), read_table(spark, tables_dir, "captures"),
                                 keep=("_capture",))
    return merged.select(
        F.col("_capture").alias("capture_id"),
        truth_of().alias("truth"),
        F.when(F.col("history") == "S", -1).otherwise(1).cast("int").alias("prediction"),
    )


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per capture, rows by true and predicted class for a stand-in detector
    that flags pure SYN histories."""
    return matrix_of(_stand_in(spark, tables_dir), by=["capture_id"])


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per capture, precision, recall, F1 and averages of the stand-in detector."""
    return report_of(confusion_matrix(spark, tables_dir), by=["capture_id"])


def _features(served_cols) -> list[str]:
    return [c for c in served_cols if c != C.LABEL]


def isolation_forest_detect(spark: SparkSession, tables_dir: str, contamination: float = 0.1) -> DataFrame:
    """Isolation forest fitted on the benign training set, applied to each
    family's test set."""
    sets = build_detector_sets(spark, tables_dir)
    feats = _features([c for c in sets.columns if c != "set"])
    model = fit_isolation_forest(sets.where(F.col("set") == "train"), feats, contamination=contamination)
    tests = sets.where(F.col("set").isin(*TEST_SETS)).withColumn("truth", truth_of())
    out = model.predict(tests, keep=("set", "truth")).select("set", "truth", "prediction", "score")
    return _keep_results(spark, "isolation-forest", model, out)


def one_class_svm_detect(spark: SparkSession, tables_dir: str, nu: float = 0.1) -> DataFrame:
    """One-class SVM fitted on the benign training set, applied to each
    family's test set."""
    sets = build_detector_sets(spark, tables_dir)
    feats = _features([c for c in sets.columns if c != "set"])
    model = fit_one_class_svm(sets.where(F.col("set") == "train"), feats, nu=nu)
    tests = sets.where(F.col("set").isin(*TEST_SETS)).withColumn("truth", truth_of())
    out = model.predict(tests, keep=("set", "truth")).select("set", "truth", "prediction", "decision")
    return _keep_results(spark, "one-class-svm", model, out)


def _keep_results(spark: SparkSession, name: str, model, predictions: DataFrame) -> DataFrame:
    """Store the fitted model, the predictions, and the confusion matrix and
    classification report per test set; returns the stored predictions."""
    root = work_dir(spark, name)
    model.save(spark, f"{root}/model")
    write_parquet(predictions, f"{root}/predictions")
    stored = spark.read.parquet(f"{root}/predictions")
    matrix = matrix_of(stored, by=["set"])
    write_parquet(matrix, f"{root}/confusion_matrix")
    write_parquet(report_of(spark.read.parquet(f"{root}/confusion_matrix"), by=["set"]), f"{root}/report")
    log.info("%s: model, predictions and reports stored under %s", name, root)
    return stored.select(*predictions.columns)


def tune_detector_recall(spark: SparkSession, tables_dir: str, min_precision: float = 0.8) -> DataFrame:
    """Rank detector settings by malicious recall on a validation set, among
    settings reaching ``min_precision``.

    The validation set is its own: a tenth of the benign training rows (the
    detectors are fitted on the other nine tenths) and as many malicious rows
    that no training or test set uses; too few of them are an error.
    """
    served = serve_features(spark, tables_dir)
    sets = stored_sets(served)
    cols = [c for c in sets.columns if c != "set"]
    feats = _features(cols)
    train, tsizes = seeded_rank(sets.where(F.col("set") == "train").select(*cols), SEED + 2)
    train = checkpointed(train)
    n_val = tsizes.get(None, 0) // 10
    fit_rows = train.where(F.col("_rank") > n_val).drop("_rank")
    val_benign = train.where(F.col("_rank") <= n_val).drop("_rank")
    used = sets.where(F.col("set") != "holdout").select(*cols)
    unused = served.where(F.col(C.LABEL) != C.BENIGN_CODE).join(used, cols, "left_anti")
    unused_ranked, usizes = seeded_rank(unused, SEED + 3)
    if usizes.get(None, 0) < n_val:
        raise SampleSizeError(f"{usizes.get(None, 0)} malicious rows are left for validation, {n_val} are needed")
    val_mal = unused_ranked.where(F.col("_rank") <= n_val).drop("_rank")
    validation = checkpointed(val_benign.unionByName(val_mal).withColumn("truth", truth_of()))
    results = []
    forest = fit_isolation_forest(fit_rows, feats)
    scored = forest.score(validation, keep=("truth",))
    contaminations = (0.05, 0.1, 0.2)
    # One pass over the training scores gives every setting's cut-off.
    cuts = forest.score(fit_rows).agg(
        F.percentile_approx("score", [1 - c for c in contaminations], 100000)
    ).first()[0]
    for contamination, cut in zip(contaminations, cuts):
        pred = scored.withColumn("prediction", F.when(F.col("score") > cut, -1).otherwise(1))
        results.append((f"isolation_forest contamination={contamination}", pred))
    for nu in (0.05, 0.1, 0.2):
        svm = fit_one_class_svm(fit_rows, feats, nu=nu)
        results.append((f"one_class_svm nu={nu}", svm.predict(validation, keep=("truth",))))
    parts = []
    for setting, pred in results:
        rep = report_of(matrix_of(pred)).where(F.col("metric") == "-1")
        parts.append(rep.select(F.lit(setting).alias("setting"), "precision", "recall", "f1"))
    table = parts[0]
    for p in parts[1:]:
        table = table.unionByName(p)
    table = table.withColumn("meets_precision", F.col("precision") >= F.lit(min_precision))
    return global_rank(
        table,
        [F.col("meets_precision").desc(), F.col("recall").desc(), F.col("precision").desc(), F.col("setting").asc()],
    )


def iiot_transfer_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does a forest trained on benign connection features separate normal
    from attack rows of the industrial table?

    Industrial records are mapped into the connection feature space: source
    and destination addresses to octets, TCP or UDP ports to port classes
    and protocol from the transport fields, encoded with the connection
    encoder's learned label order; features the industrial capture lacks
    (state, history, packet and byte counts) take the all-zero category or 0.
    Returns the classification report of the forest on those rows.
    """
    from netsift.plans.iiot_jobs import iiot

    detector = fit_detector(merged(spark, tables_dir), SEED)
    forest = detector.forest
    mapped = iiot_as_connection_features(iiot(spark, tables_dir), forest.features, detector.transformation.categories)
    pred = forest.predict(mapped, keep=("truth",))
    return report_of(matrix_of(pred))


def iiot_as_connection_features(records: DataFrame, feats, categories) -> DataFrame:
    """Industrial records as rows of the served connection features."""
    from netsift.functions.addresses import octet
    from netsift.functions.parse import strict_double
    from netsift.functions.ports import bucket_port

    def port(c):
        v = strict_double(F.col(c))
        return F.when(v > 0, v.try_cast("int"))

    tcp = port("tcp_srcport").isNotNull() | port("tcp_dstport").isNotNull()
    udp = port("udp_port").isNotNull()
    text = {
        "idOrigPort": bucket_port(F.coalesce(port("tcp_srcport"), port("udp_port"))),
        "idRespPort": bucket_port(F.coalesce(port("tcp_dstport"), port("udp_port"))),
        "proto": F.when(tcp, "tcp").when(udp, "udp").otherwise("icmp"),
    }
    out = [F.when(F.col(C.IIOT_TARGET) == C.IIOT_BENIGN, 1).otherwise(-1).cast("int").alias("truth")]
    for f in feats:
        if f.startswith("idOrigH_") or f.startswith("idRespH_"):
            src = "ip_src_host" if f.startswith("idOrigH_") else "ip_dst_host"
            out.append(F.coalesce(octet(F.col(src), int(f[-1])), F.lit(0)).alias(f))
        elif "_category_" in f:
            name, i = f.rsplit("_category_", 1)
            if name in text:
                out.append((text[name] == F.lit(categories.labels(name)[int(i)])).cast("int").alias(f))
            else:
                out.append(F.lit(0).alias(f))
        else:
            out.append(F.lit(0).alias(f))
    return records.select(*out)


def stored_detector(spark: SparkSession, tables_dir: str, root: str) -> Detector:
    """The detector learned from the landed connections, stored under ``root``
    and loaded from there, as a later session would."""
    return reloaded(fit_detector(merged(spark, tables_dir), SEED), spark, root)


def reloaded(detector: Detector, spark: SparkSession, root: str) -> Detector:
    """The detector as stored under ``root`` and loaded from there."""
    detector.save(spark, f"{root}/detector")
    return Detector.load(spark, f"{root}/detector")


def detect_in_new_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly delivered log files from raw lines to predictions, with the
    detector's quality per capture. Stores all predictions, the flagged records
    with file and line, and how many records a NULL left out."""
    root = work_dir(spark, "new-logs")
    detector = stored_detector(spark, tables_dir, root)
    place = ("capture_id", "file_name", "line_no")
    records = stages.merge_landed(refresh_log_landing(spark, tables_dir), read_table(spark, tables_dir, "captures"), keep=place)
    write_parquet(records, f"{root}/records")
    records = spark.read.parquet(f"{root}/records")
    judged = detector.judge(records, place).withColumn("truth", truth_of())
    write_parquet(judged.select(*place, "truth", "prediction", "score"), f"{root}/predictions")
    judged = spark.read.parquet(f"{root}/predictions")
    write_parquet(judged.where("prediction = -1").select(*place, "score"), f"{root}/flagged")
    counts = records.groupBy("capture_id").agg(F.count("*").alias("records")).join(
        judged.groupBy("capture_id").agg(F.count("*").alias("judged")), "capture_id", "left"
    )
    left_out = F.col("records") - F.coalesce("judged", F.lit(0))
    write_parquet(counts.select("capture_id", "records", left_out.alias("left_out")), f"{root}/left_out")
    return report_of(matrix_of(judged, by=["capture_id"]), by=["capture_id"])


def rank_infected_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every originating address with its connections and those flagged, the
    device with most flagged ones first."""
    records = typed_stage(spark, tables_dir)
    detector = reloaded(fit_typed_detector(records, SEED), spark, work_dir(spark, "infected-devices"))
    encoded = detector.transformation.encode_typed(records, ("idOrigH", "ts"))
    # Equal connections of a device are counted first and scored once.
    features = [c for c in encoded.columns if c not in (C.LABEL, "idOrigH", "ts")]
    alike = encoded.groupBy("idOrigH", *features).agg(
        F.count("*").alias("n"), F.count_if(F.col(C.LABEL) != C.BENIGN_CODE).alias("malicious"), F.min("ts").alias("ts")
    )
    judged = detector.forest.predict(alike, ("idOrigH", "n", "malicious", "ts"))
    is_flagged = F.col("prediction") == -1
    devices = judged.groupBy(F.col("idOrigH").alias("orig_h")).agg(
        F.sum("n").alias("n"),
        F.sum("malicious").alias("malicious"),
        F.coalesce(F.sum(F.when(is_flagged, F.col("n"))), F.lit(0)).alias("flagged"),
        F.min(F.when(is_flagged, F.col("ts"))).alias("first_flagged_ts"),
    ).select("orig_h", "n", "malicious", "flagged", (F.col("flagged") / F.col("n")).alias("flagged_share"), "first_flagged_ts")
    return global_rank(devices, [F.desc("flagged"), F.asc("orig_h")])


def compare_training_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same forest fitted on benign rows only and on the mixed set, both
    judged on the same test sets. Stores both models."""
    sets = build_detector_sets(spark, tables_dir)
    features = _features([c for c in sets.columns if c != "set"])
    tests = sets.where(F.col("set").isin(*TEST_SETS)).withColumn("truth", truth_of())
    root, reports = work_dir(spark, "training-sets"), []
    for training, name in (("benign", "train"), ("mixed", "train_mixed")):
        forest = fit_isolation_forest(sets.where(F.col("set") == name), features, contamination=0.1)
        forest.save(spark, f"{root}/{training}")
        matrix = matrix_of(forest.predict(tests, ("set", "truth")), by=["set"])
        reports.append(report_of(matrix, by=["set"]).select(F.lit(training).alias("training"), F.col("set").alias("test_set"), "*"))
    return reports[0].unionByName(reports[1]).drop("set")


def backtest(judged: DataFrame, features: list[str]) -> DataFrame:
    """Per day, how a forest fitted on the benign rows of earlier days does.

    ``judged`` has event_day, the label and the features of every connection.
    Equal rows of a day are counted first and scored once; a day is judged only
    if an earlier one has benign rows. ``train_rows`` counts rows with equal
    features once.
    """
    spark, root = judged.sparkSession, work_dir(judged.sparkSession, "backtest")
    is_benign = F.col(C.LABEL) == C.BENIGN_CODE
    alike = judged.groupBy("event_day", *features).agg(
        F.count_if(is_benign).alias("benign"), F.count_if(~is_benign).alias("malicious")
    )
    alike = store_partitioned(alike, f"{root}/days", "event_day")
    first_seen = alike.where("benign > 0").groupBy(*features).agg(F.min("event_day").alias("first_day"))
    known = store_partitioned(first_seen, f"{root}/benign", "first_day")
    new_rows = dict(tuple(r) for r in known.groupBy("first_day").count().collect())
    days = sorted(r[0] for r in alike.select("event_day").distinct().collect())
    rows_before = {day: sum(n for first, n in new_rows.items() if first < day) for day in days}

    def judge(day) -> tuple:
        forest = fit_isolation_forest(known.where(F.col("first_day") < day), features, contamination=0.1)
        verdicts = forest.predict(alike.where(F.col("event_day") == day), ("benign", "malicious"))
        is_flagged = F.col("prediction") == -1
        benign, malicious, alarms, found = verdicts.agg(
            F.sum("benign"), F.sum("malicious"),
            F.sum(F.when(is_flagged, F.col("benign")).otherwise(0)), F.sum(F.when(is_flagged, F.col("malicious")).otherwise(0)),
        ).first()
        return day, rows_before[day], benign, malicious, found / malicious if malicious else None, alarms / benign if benign else None

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        report = list(pool.map(judge, [day for day in days if rows_before[day]]))
    return local_table(
        spark, report,
        "event_day date, train_rows bigint, benign bigint, malicious bigint, recall double, false_alarm_rate double",
    )


def backtest_detector_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the detector would have done in daily use: each day it is fitted on
    earlier benign traffic only and judges that day's connections."""
    records = stored(stages.type_connections(merged(spark, tables_dir)), "typed")
    encoded = fit_typed(records).encode_typed(records, ("ts",))
    dated = encoded.withColumn("event_day", utc_date("ts")).where("event_day is not null").drop("ts")
    return backtest(dated, [c for c in dated.columns if c not in (C.LABEL, "event_day")])


def whole_process(landed: DataFrame, captures: DataFrame, root: str) -> DataFrame:
    """Transform all landed records, fit the detector and report its quality on
    one balanced test set per malware family.

    Byte and packet counts have 64 bits. The stage tables, the test sets and the
    model are stored under ``root``. A stage that fails, a served column that is
    no integer, and a family with too few rows raise.
    """
    spark = landed.sparkSession
    served = pipeline.run_transformation(spark, landed, captures, f"{root}/stages", schema=C.WIDE_CONN_SCHEMA)
    families = sorted(r[0] for r in served.select(C.LABEL).where(F.col(C.LABEL) != C.BENIGN_CODE).distinct().collect())
    sets = detector_sets(served, SEED, families=families, mix_ratio=None).where("set != 'train_mixed'")
    sets = store_partitioned(sets, f"{root}/sets", "set")
    forest = fit_isolation_forest(sets.where("set = 'train'"), _features(served.columns), contamination=0.1)
    forest.save(spark, f"{root}/model")
    family = F.substring("set", len("test_") + 1, 10).cast("int").alias("family")
    tests = sets.where(F.col("set").startswith("test_")).withColumn("truth", truth_of())
    verdicts = forest.predict(tests, ("set", "truth"))
    report = report_of(matrix_of(verdicts, by=["set"]), by=["set"]).select(family, "metric", "precision", "recall", "f1", "support")
    write_parquet(report, f"{root}/report")
    return spark.read.schema(report.schema).parquet(f"{root}/report")


def run_whole_process(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entire process after new captures came in: land the log files, join
    their records to the landed ones, transform, train and report per family."""
    columns = [*C.RAW_CONN_COLUMNS, "capture_id"]
    landed = read_table(spark, tables_dir, "conn_raw", spread_scan=True).select(*columns)
    landed = landed.unionByName(refresh_log_landing(spark, tables_dir).select(*columns))
    return whole_process(landed, read_table(spark, tables_dir, "captures"), work_dir(spark, "whole-process"))
