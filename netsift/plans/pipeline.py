"""The stored transformation: merge, clean, features and serve in order.

Each stage reads the stored table of the stage before it, so a stage can be
rerun on its own and a stopped run can resume. Every write goes to a new
attempt folder ``<root>/<stage>/<attempt>``; only after the write has
finished, and the table has passed its check, is a marker
``<root>/_complete/<stage>/<attempt>.<input attempt>`` created. A reader uses
the newest marked attempt, and only if it was built from the newest attempt of
the stage before it, and so on back to the first stage. So neither a partly
written table nor one of an earlier run's input is read, and nothing is ever
deleted or overwritten in place.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from netsift import config as C
from netsift.operators.profile import missing_expr
from netsift.operators.validate import check_model_ready, enforce
from netsift.plans import stages
from netsift.session import _fs, list_files, local_table, path_exists
from netsift.sources.files import write_parquet

log = logging.getLogger(__name__)


class StageError(RuntimeError):
    """A stage could not read its input, write its output or pass a check."""


# Stage tables stored partitioned by a column, so that readers selecting a
# class (benign rows for training) open only that class's files.
PARTITIONED_STAGES = {"serve": C.LABEL}


@dataclass(frozen=True)
class StageStore:
    """Folder of stored stage tables. With ``observed``, rows and NULL cells of
    each table are counted while it is written. ``schema`` types the records."""

    root: str
    observed: dict[str, dict] | None = None
    schema: tuple = C.TYPED_CONN_SCHEMA

    def attempt_dir(self, stage: str, attempt: str) -> str:
        return f"{self.root}/{stage}/{attempt}"

    def newest(self, spark: SparkSession, stage: str) -> tuple[str, str] | None:
        """(attempt, its input attempt) of the newest complete table of ``stage``."""
        folder = f"{self.root}/_complete/{stage}"
        markers = sorted(list_files(spark, folder)) if path_exists(spark, folder) else []
        if not markers:
            return None
        attempt, _, source = markers[-1].partition(".")
        return attempt, source

    def source(self, spark: SparkSession, stage: str) -> str:
        """The attempt that ``stage`` reads: the newest one of the stage before it."""
        earlier = C.STAGES[: C.STAGES.index(stage)]
        found = self.newest(spark, earlier[-1]) if earlier else None
        return found[0] if found else "none"

    def latest(self, spark: SparkSession, stage: str) -> str | None:
        """Folder of the newest complete attempt of ``stage``, unless any stage
        before it has been stored anew since."""
        found = self.newest(spark, stage)
        if found is None or found[1] != self.source(spark, stage):
            return None
        earlier = C.STAGES[: C.STAGES.index(stage)]
        if earlier and found[1] != "none" and self.latest(spark, earlier[-1]) is None:
            return None
        return self.attempt_dir(stage, found[0])

    def write(self, spark: SparkSession, stage: str, df: DataFrame, extra: dict | None = None,
              check: Callable[[DataFrame], None] | None = None) -> str:
        """Write a stage table (and side tables), let ``check`` look at the
        stored table, and mark it complete unless that raises."""
        attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        source = self.source(spark, stage)
        path = self.attempt_dir(stage, attempt)
        columns = len(df.columns)
        if self.observed is not None:
            seen = Observation(f"{stage}-{attempt}")
            nulls = F.sum(sum((F.col(f"`{c}`").isNull().cast("bigint") for c in df.columns), F.lit(0)))
            df = df.observe(seen, F.count(F.lit(1)).alias("rows"), nulls.alias("nulls"))
        try:
            by = PARTITIONED_STAGES.get(stage)
            write_parquet(df, path, [by] if by else None)
            for name, side in (extra or {}).items():
                write_parquet(side, f"{path}_{name}")
        except Exception as exc:
            raise StageError(f"writing stage {stage} failed: {exc}") from exc
        if check is not None:
            check(self._table(spark, stage, path))
        if self.observed is not None:
            self.observed[stage] = {"columns": columns, **seen.get}
        fs, jmarker = _fs(spark, f"{self.root}/_complete/{stage}/{attempt}.{source}")
        fs.create(jmarker, False).close()
        return path

    def read(self, spark: SparkSession, stage: str) -> DataFrame:
        path = self.latest(spark, stage)
        if path is None:
            raise StageError(f"stage {stage} has no complete table under {self.root}")
        return self._table(spark, stage, path)

    def _table(self, spark: SparkSession, stage: str, path: str) -> DataFrame:
        try:
            table = spark.read.parquet(path)
        except Exception as exc:
            raise StageError(f"reading stage {stage} failed: {exc}") from exc
        by = PARTITIONED_STAGES.get(stage)
        if by is None:
            return table
        # The partition column leads, as the stage writes it.
        return table.select(table[by].cast("int").alias(by), *[c for c in table.columns if c != by])


def _run_stage(spark: SparkSession, store: StageStore, stage: str, landed: DataFrame | None,
               captures: DataFrame | None) -> int:
    """Run one stage; returns how many rows it left out for a NULL."""
    excluded = 0
    if stage == "merge":
        store.write(spark, "merge", stages.merge_landed(landed, captures))
    elif stage == "clean":
        # The profile, the cleaned table and the metadata table all read the
        # typed rows: parse the text once for the three of them.
        typed = stages.type_connections(store.read(spark, "merge"), store.schema).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            result = stages.clean_typed(typed)
            store.write(spark, "clean", result.table, {"metadata": result.metadata, "pruning": result.report})
        finally:
            typed.unpersist()
    elif stage == "features":
        result = stages.engineer_features(store.read(spark, "clean"))
        store.write(spark, "features", result.table)
    elif stage == "serve":
        integers = tuple({kind for _, kind in store.schema} & {"int", "bigint"})
        served = stages.serve_features(store.read(spark, "features"), allowed=("string", *integers))
        # Missing values of the served columns are counted while the table is
        # written, so the readiness check needs no second pass.
        ready = Observation("serve_output")
        table = served.table.observe(ready, *[F.count_if(missing_expr(served.table, c)).alias(c) for c in served.table.columns])

        def check(_: DataFrame) -> None:
            bad = [r[0] for r in check_model_ready(served.table, ready.get, integers) if not r[-1]]
            enforce(not bad, f"served columns {bad} are not model-ready", raise_on_failure=True)

        store.write(spark, "serve", table, check=check)
        excluded = served.excluded_null_rows
    else:
        raise ValueError(f"unknown stage {stage!r}")
    return excluded


def run_transformation(spark: SparkSession, landed: DataFrame, captures: DataFrame, root: str,
                       stop_after: str | None = None, schema=C.TYPED_CONN_SCHEMA) -> DataFrame | None:
    """Run every stage from the landed records, storing each stage table.

    ``stop_after`` ends the run after that stage (the remaining stages can be
    run with :func:`resume_transformation`). ``schema`` types the records. Returns
    the served table, or None when stopped early.
    """
    store = StageStore(root.rstrip("/"), schema=schema)
    for stage in C.STAGES:
        _run_stage(spark, store, stage, landed, captures)
        if stage == stop_after:
            return None
    return store.read(spark, "serve")


def last_complete_stage(spark: SparkSession, root: str) -> str | None:
    """The last stage, in order, whose table and all earlier ones are complete."""
    store = StageStore(root.rstrip("/"))
    last = None
    for stage in C.STAGES:
        if store.latest(spark, stage) is None:
            break
        last = stage
    return last


def resume_transformation(spark: SparkSession, root: str, start: str | None = None,
                          landed: DataFrame | None = None, captures: DataFrame | None = None) -> DataFrame:
    """Run the stages from ``start`` on, reading the stored table of the
    stage before it; by default start after the last complete stage. Earlier
    stages are not recomputed."""
    store = StageStore(root.rstrip("/"))
    if start is None:
        last = last_complete_stage(spark, root)
        start = C.STAGES[0] if last is None else (C.STAGES[C.STAGES.index(last) + 1] if last != C.STAGES[-1] else None)
    if start is not None:
        i = C.STAGES.index(start)
        if i == 0 and (landed is None or captures is None):
            raise StageError("starting at merge needs the landed records and the capture registry")
        for stage in C.STAGES[i:]:
            _run_stage(spark, store, stage, landed, captures)
    return store.read(spark, "serve")


RUN_REPORT = (
    "position int, stage string, rows_in bigint, rows_out bigint, columns_in int, columns_out int, "
    "null_values bigint, duplicates bigint, excluded bigint, seconds double"
)


def report_run(spark: SparkSession, landed: DataFrame, captures: DataFrame, root: str, history: str) -> DataFrame:
    """Run every stage and report what each read, stored, lost and took.

    The report is returned and appended to the run history in folder
    ``history``, where :func:`run_history` finds it.
    """
    store, report = StageStore(root.rstrip("/"), {}), []
    rows, columns = landed.count(), len(landed.columns)
    for position, stage in enumerate(C.STAGES, 1):
        start = time.monotonic()
        for_null = _run_stage(spark, store, stage, landed, captures)
        seconds, out = time.monotonic() - start, store.observed[stage]
        lost = rows - out["rows"]
        duplicates = lost - for_null if stage == "serve" else 0
        report.append((position, stage, rows, out["rows"], columns, out["columns"], out["nulls"] or 0, duplicates, lost - duplicates, seconds))
        rows, columns = out["rows"], out["columns"]
    table = local_table(spark, report, RUN_REPORT)
    write_parquet(table, f"{history}/run={time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    return table


def run_history(spark: SparkSession, history: str) -> DataFrame:
    """The reports of all runs, each with its ``run``."""
    return spark.read.schema(f"{RUN_REPORT}, run string").parquet(history)
