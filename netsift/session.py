"""Session-level helpers: the shared work folder, size-checked broadcasts and
file-system checks through the session's Hadoop configuration."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"

METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"
NO_METHOD_LIMIT, COMPILED_METHOD_LIMIT = "65535", "8000"

# Rows below which a lookup table may be broadcast to every task.
BROADCAST_MAX_ROWS = 100_000


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Every executor must reach it, so stage tables, landings and checkpoints go
    there. Only a local-mode session without the setting gets a fresh folder
    of its own, because there the local disk is shared by all tasks.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="netsift-")
        spark.conf.set(CHECKPOINT_CONF, root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def compile_wide_rows(spark: SparkSession) -> None:
    """Let Spark run projections and aggregates over many columns compiled.

    HotSpot only interprets methods above 8,000 bytes, and Spark puts a wide
    projection into one method of up to 65,535. With the lower limit Spark splits
    such a step into small methods. A limit that the session already has stays.
    """
    if spark.conf.get(METHOD_LIMIT_CONF) == NO_METHOD_LIMIT:
        spark.conf.set(METHOD_LIMIT_CONF, COMPILED_METHOD_LIMIT)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back: later
    passes read the stored rows in parallel, and a lost executor costs a
    re-read rather than a recomputation of the whole lineage."""
    spark = df.sparkSession
    root = shared_root(spark)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder path under the shared root, unique to this call."""
    return f"{shared_root(spark)}/netsift/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder (not recursive)."""
    fs, jpath = _fs(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, which must not exist yet."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath, False).close()


# Output folders this process created; only these may be replaced.
_CREATED: set[str] = set()


def replace_mode(spark: SparkSession, path: str) -> str:
    """Save mode for writing ``path``: a folder this run created may be
    replaced ('overwrite'); any other existing folder is refused, so a
    write never deletes data it did not make."""
    key = path.rstrip("/")
    if key in _CREATED:
        return "overwrite"
    if path_exists(spark, key):
        raise FileExistsError(f"{key} exists and was not written by this run; write to a new folder")
    _CREATED.add(key)
    return "errorifexists"


def local_table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """A small table of driver-side values (a report, a check result), built
    from literals in the plan, so no Python worker starts for it."""
    from pyspark.sql.types import _parse_datatype_string

    struct = _parse_datatype_string(schema)
    fields = [(f.name, f.dataType) for f in struct.fields]
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(t).alias(n) for n, t in fields])
    items = [
        F.struct(*[F.lit(v).cast(t).alias(n) for (n, t), v in zip(fields, row)])
        for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*items)))


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint for a lookup table whose size is checked first.

    The table is counted; within the bound every task gets a copy and the
    join needs no shuffle, beyond it the join falls back to a shuffled one.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
