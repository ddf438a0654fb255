"""Detector evaluation: confusion matrices and classification reports.

Both work on counts: the confusion matrix is one aggregate, and every
metric is an expression over its (at most four) cells per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsift.operators.columns import col

CLASSES = (-1, 1)


def confusion_matrix(df: DataFrame, truth: str = "truth", prediction: str = "prediction", by=()) -> DataFrame:
    """Rows (by..., truth, prediction, n) with at least one row."""
    return df.groupBy(*[col(b) for b in by], col(truth), col(prediction)).agg(F.count(F.lit(1)).alias("n"))


def _ratio(a: Column, b: Column) -> Column:
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b)


def classification_report(cm: DataFrame, truth: str = "truth", prediction: str = "prediction", by=(),
                          classes=CLASSES) -> DataFrame:
    """Per group: precision, recall, f1 and support for each class, then
    'accuracy' (f1 = correct / all), 'macro avg' and 'weighted avg'. A 0/0
    ratio is 0.0."""
    by = list(by)
    t, p, n = col(truth), col(prediction), F.col("n")
    cells = []
    for k in classes:
        cells += [
            F.sum(F.when((t == k) & (p == k), n).otherwise(0)).alias(f"tp{k}"),
            F.sum(F.when((t != k) & (p == k), n).otherwise(0)).alias(f"fp{k}"),
            F.sum(F.when((t == k) & (p != k), n).otherwise(0)).alias(f"fn{k}"),
            F.sum(F.when(t == k, n).otherwise(0)).alias(f"sup{k}"),
        ]
    agg = cm.groupBy(*[col(b) for b in by]).agg(
        *cells, F.sum(F.when(t == p, n).otherwise(0)).alias("correct"), F.sum(n).alias("total")
    )
    per = {}
    for k in classes:
        prec = _ratio(F.col(f"tp{k}"), F.col(f"tp{k}") + F.col(f"fp{k}"))
        rec = _ratio(F.col(f"tp{k}"), F.col(f"tp{k}") + F.col(f"fn{k}"))
        f1 = F.when(prec + rec == 0, F.lit(0.0)).otherwise(2 * prec * rec / (prec + rec))
        per[k] = (prec, rec, f1, F.col(f"sup{k}"))
    total = F.col("total")
    rows = [F.struct(F.lit(str(k)).alias("metric"), per[k][0].alias("precision"), per[k][1].alias("recall"),
                     per[k][2].alias("f1"), per[k][3].cast("bigint").alias("support")) for k in classes]
    rows.append(F.struct(F.lit("accuracy").alias("metric"), F.lit(None).cast("double").alias("precision"),
                         F.lit(None).cast("double").alias("recall"), _ratio(F.col("correct"), total).alias("f1"),
                         total.cast("bigint").alias("support")))
    m = len(classes)
    rows.append(F.struct(F.lit("macro avg").alias("metric"),
                         *[(sum(per[k][i] for k in classes) / m).alias(nm) for i, nm in enumerate(("precision", "recall", "f1"))],
                         total.cast("bigint").alias("support")))
    rows.append(F.struct(F.lit("weighted avg").alias("metric"),
                         *[_ratio(sum(per[k][i] * per[k][3] for k in classes), total).alias(nm)
                           for i, nm in enumerate(("precision", "recall", "f1"))],
                         total.cast("bigint").alias("support")))
    return agg.select(*[col(b) for b in by], F.inline(F.array(*rows)))
