"""Results stored in the session's shared folder, and sums of fixed-size arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsift.session import work_dir

# Values per row when a task sends a long array to be summed.
ARRAY_PART = 16_384


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read back.

    Later steps read the stored rows, so a lost executor costs a re-read and
    not the whole lineage.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(id_column: str, folds: int) -> Column:
    """Fold number of a row: CRC-32 of the id as text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def summed_array(
    df: DataFrame, length: int, add: Callable[[np.ndarray, pd.DataFrame], None]
) -> np.ndarray:
    """One int64 array of ``length`` values summed over all rows of ``df``.

    ``add(total, batch)`` adds a batch to its task's array. Tasks send their
    arrays in parts; each part is summed as its rows stream by, so memory
    does not depend on the number of rows or tasks. Only the finished array,
    whose size is fixed by ``length``, reaches the driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(length, np.int64)
        for batch in batches:
            add(total, batch)
        parts = [
            (k, total[k : k + ARRAY_PART].tobytes())
            for k in range(0, length, ARRAY_PART)
            if total[k : k + ARRAY_PART].any()
        ]
        yield pd.DataFrame(parts, columns=["part", "data"])

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, data in zip(batch["part"], batch["data"]):
                values = np.frombuffer(data, np.int64)
                sums[part] = sums[part] + values if part in sums else values
        yield pd.DataFrame([(k, v.tobytes()) for k, v in sums.items()], columns=["part", "data"])

    schema = "part long, data binary"
    rows = df.mapInPandas(count, schema).repartition("part").mapInPandas(merge, schema).collect()
    total = np.zeros(length, np.int64)
    for part, data in rows:
        total[part : part + len(data) // 8] = np.frombuffer(data, np.int64)
    return total
