"""A transformation learned once, stored, and applied to records it has not seen.

What the batch stages learn is small: the columns that pruning keeps, the final
label of each history, and the order of every category. Applying it is one
projection. Nothing is learned from the new records; a category that was unknown
then gets 0 in all its indicators.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift import config as C
from netsift.models.isolation_forest import IsolationForestModel, fit_isolation_forest
from netsift.operators.columns import col
from netsift.operators.encode import CategoryModel
from netsift.operators.history import CollapseModel, FlagRules, ReductionModel
from netsift.operators.sampling import detector_sets
from netsift.plans import stages
from netsift.session import local_table, work_dir
from netsift.sources.files import store_partitioned, stored, write_parquet


def _tuples(value):
    """Lists as tuples, at any depth, as the models hold them."""
    return tuple(_tuples(v) for v in value) if isinstance(value, list) else value


@dataclass(frozen=True)
class FittedTransformation:
    """The kept columns (typed names), the history labels and the category order."""

    columns: tuple[str, ...]
    history: ReductionModel
    categories: CategoryModel

    def encode(self, merged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Served columns of merged records, then the columns in ``keep``.

        ``keep`` names typed columns or further columns that ``merged`` ends
        with. Rows with NULL in a feature are left out; duplicates stay.
        """
        further = merged.dtypes[len(C.TYPED_CONN_SCHEMA) :]
        return self.encode_typed(stages.type_connections(merged, [*C.TYPED_CONN_SCHEMA, *further]), keep)

    def encode_typed(self, typed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """The same for records that are typed already."""
        kept = [F.struct(*[col(c) for c in keep]).alias("_kept")] if keep else []
        features = stages.complete_rows(
            stages.transform_features(typed.select(*[col(c) for c in self.columns], *kept), self.history)
        )
        ints, texts = stages.served_layout(features)
        indicators = [e for t in texts for e in self.categories.indicators(t)]
        return features.select(*[col(c) for c in ints], *indicators, *(["_kept.*"] if keep else []))

    def save(self, spark: SparkSession, path: str) -> None:
        write_parquet(local_table(spark, [(json.dumps(asdict(self)),)], "transformation string"), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedTransformation:
        stored = {k: _tuples(v) for k, v in json.loads(spark.read.parquet(path).first()[0]).items()}
        history = {k: _tuples(v) for k, v in stored["history"].items()}
        collapse = history.pop("collapse")
        rules = FlagRules(**{k: _tuples(v) for k, v in collapse.pop("rules").items()})
        categories = CategoryModel(_tuples(stored["categories"]["columns"]))
        return cls(stored["columns"], ReductionModel(CollapseModel(rules, **collapse), **history), categories)


def fit_transformation(merged: DataFrame) -> FittedTransformation:
    """Learn the transformation from merged records."""
    return fit_typed(stored(stages.type_connections(merged), "typed"))


def fit_typed(typed: DataFrame) -> FittedTransformation:
    """Learn the transformation from typed records. They are read several times, so
    they should be stored."""
    return fit_and_serve(typed)[0]


def fit_and_serve(typed: DataFrame) -> tuple[FittedTransformation, DataFrame]:
    """The transformation learned from typed records, and their served rows without
    duplicates. The features are computed once and stored for both."""
    cleaned = stages.clean_typed(typed).table
    features = stages.engineer_features(cleaned)
    served = stages.serve_features(stored(features.table, "features"))
    return FittedTransformation(tuple(cleaned.columns), features.history, served.categories), served.table


@dataclass(frozen=True)
class Detector:
    """A transformation and the isolation forest fitted on its benign rows."""

    transformation: FittedTransformation
    forest: IsolationForestModel

    def judge(self, merged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """label, ``keep``, score and prediction (-1 for malicious) of merged records
        without NULL in a feature. A record's verdict depends on its features alone."""
        return self.forest.predict(self.transformation.encode(merged, keep), (C.LABEL, *keep))

    def save(self, spark: SparkSession, path: str) -> None:
        self.transformation.save(spark, f"{path}/transformation")
        self.forest.save(spark, f"{path}/forest")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Detector:
        return cls(FittedTransformation.load(spark, f"{path}/transformation"), IsolationForestModel.load(spark, f"{path}/forest"))


def fit_detector(merged: DataFrame, seed: int, contamination: float = 0.1) -> Detector:
    """Learn the transformation, serve the records once, and fit the forest on
    the benign training set drawn from them."""
    return fit_typed_detector(stored(stages.type_connections(merged), "typed"), seed, contamination)


def fit_typed_detector(typed: DataFrame, seed: int, contamination: float = 0.1) -> Detector:
    """The same for records that are typed already. They should be stored."""
    transformation, served = fit_and_serve(typed)
    served = store_partitioned(served, work_dir(typed.sparkSession, "served"), C.LABEL)
    train = detector_sets(served, seed).where(F.col("set") == "train")
    return Detector(transformation, fit_isolation_forest(train, served.columns[1:], contamination=contamination))
