"""Stored-pipeline jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from netsift.plans import pipeline
from netsift.plans.transform_jobs import serve_features
from netsift.session import shared_root, work_dir
from netsift.sources.files import read_csv_schema, write_single_csv
from netsift.sources.tables import read_table


def run_transformation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the four stages, storing each stage table; returns the served table."""
    root = work_dir(spark, "transformation")
    return pipeline.run_transformation(
        spark, read_table(spark, tables_dir, "conn_raw", spread_scan=True), read_table(spark, tables_dir, "captures"), root
    )


def resume_transformation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A run stopped after cleaning, resumed from its last complete stage."""
    root = work_dir(spark, "transformation")
    landed = read_table(spark, tables_dir, "conn_raw", spread_scan=True)
    captures = read_table(spark, tables_dir, "captures")
    pipeline.run_transformation(spark, landed, captures, root, stop_after="clean")
    return pipeline.resume_transformation(spark, root)


def stage_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the four stages and report rows, columns, missing values, losses and
    time of each; the report joins those of earlier runs in the shared folder."""
    landed, captures = read_table(spark, tables_dir, "conn_raw", spread_scan=True), read_table(spark, tables_dir, "captures")
    history = f"{shared_root(spark)}/netsift/run-history"
    return pipeline.report_run(spark, landed, captures, work_dir(spark, "transformation"), history)


def serve_single_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the served table as one headered CSV file and read it back."""
    served = serve_features(spark, tables_dir)
    dest = work_dir(spark, "served-csv")
    write_single_csv(served, dest)
    schema = T.StructType([T.StructField(c, T.IntegerType()) for c in served.columns])
    return read_csv_schema(spark, dest, schema)
