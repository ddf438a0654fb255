"""Column-level operators: selecting, renaming, dropping and labelling."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netsift.functions.parse import parse_as

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.FloatType, T.DoubleType)


def quoted(name: str) -> str:
    """Backtick-quote a column name so dots and dashes stay literal."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str):
    return F.col(quoted(name))


def drop_matching(df: DataFrame, pattern: str) -> DataFrame:
    """Drop the columns whose name matches ``pattern`` (case-sensitive search,
    anywhere in the name unless anchored). No match leaves ``df`` unchanged."""
    rx = re.compile(pattern)
    keep = [c for c in df.columns if not rx.search(c)]
    if len(keep) == len(df.columns):
        return df
    return df.select(*[col(c) for c in keep])


def rename_positional(df: DataFrame, names) -> DataFrame:
    """Name the columns by position; the counts must be equal."""
    names = list(names)
    if len(names) != len(df.columns):
        raise ValueError(f"{len(df.columns)} columns cannot take {len(names)} names")
    return df.toDF(*names)


def drop_shared(frames, cols):
    """Drop ``cols`` from every frame, but only if every frame has all of them."""
    frames = list(frames)
    if all(all(c in f.columns for c in cols) for f in frames):
        return [f.drop(*cols) for f in frames]
    return frames


def split_metadata(df: DataFrame, cols):
    """Separate metadata columns from the rest: returns (metadata, rest)."""
    cols = list(cols)
    return df.select(*[col(c) for c in cols]), df.drop(*cols)


def filter_class(df: DataFrame, label: str, value) -> DataFrame:
    """Rows of one class; NULL never matches."""
    return df.where(col(label) == F.lit(value))


def columns_by_name(df: DataFrame, text: str) -> list[str]:
    """Names containing ``text`` (case-sensitive substring)."""
    return [c for c in df.columns if text in c]


def column_kind(data_type: T.DataType) -> str:
    """'numeric' for int, bigint, float and double; 'categorical' for string;
    'other' for every other type."""
    if isinstance(data_type, NUMERIC_TYPES):
        return "numeric"
    if isinstance(data_type, T.StringType):
        return "categorical"
    return "other"


def columns_by_type(df: DataFrame):
    """(numeric names, categorical names), in column order."""
    kinds = [(f.name, column_kind(f.dataType)) for f in df.schema.fields]
    return [n for n, k in kinds if k == "numeric"], [n for n, k in kinds if k == "categorical"]


def encode_label(c, benign, code=1):
    """0 where the text equals ``benign`` exactly, otherwise ``code`` (NULL and
    other spellings included). ``benign`` and ``code`` may be columns."""
    c = F.col(c) if isinstance(c, str) else c
    benign = benign if not isinstance(benign, str) else F.lit(benign)
    code = code if not isinstance(code, int) else F.lit(code)
    return F.when(c == benign, F.lit(0)).otherwise(code).cast("int")


def fill_missing(df: DataFrame, values: dict) -> DataFrame:
    """Replace NULL per column."""
    return df.fillna(values)


def type_by_position(df: DataFrame, schema) -> DataFrame:
    """Give the columns the (name, type) pairs of ``schema`` by position,
    ignoring their current names. Text parses strictly: a value that does not
    have the type's form becomes NULL and the row is kept."""
    schema = list(schema)
    if len(schema) != len(df.columns):
        raise ValueError(f"schema has {len(schema)} fields, table has {len(df.columns)}")
    out = []
    for field, (name, type_name) in zip(df.schema.fields, schema):
        source = col(field.name)
        if isinstance(field.dataType, T.StringType):
            expr = parse_as(source, type_name)
        elif field.dataType.simpleString() == type_name:
            expr = source
        else:
            expr = source.try_cast(type_name)
        out.append(expr.alias(name))
    return df.select(*out)


def union_checked(frames) -> DataFrame:
    """UNION ALL of frames whose column names and order are identical; fails
    otherwise. Types are not compared."""
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to union")
    first = frames[0].columns
    for i, f in enumerate(frames[1:], start=1):
        if f.columns != first:
            raise ValueError(f"frame {i} has columns {f.columns}, expected {first}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
