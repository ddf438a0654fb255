"""Licence notices in texts: a trained paragraph classifier whose finds are
confirmed against notice templates.

The classifier is a sparse logistic regression on word n-grams with a class
for every licence family and one for other text. It learns from the notice
templates and from ordinary paragraphs of the corpus. A paragraph counts as a
licence if its licence probability passes a bound that ordinary paragraphs
almost never reach, and if it holds most of a template of that family.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsift.llm.storage import stored
from netsift.session import local_table

# Notices by licence family, as authors put them into files and pages.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "SPDX-License-Identifier: MIT",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the Apache License.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "Released under the GPL version 2 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "SPDX-License-Identifier: GPL-2.0-only",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "SPDX-License-Identifier: LGPL-3.0-only",
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "SPDX-License-Identifier: ISC",
    ],
    "BSD": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC0": [
        "Released under CC0 1.0 into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    ],
}
OTHER = "other"
SAMPLE = 2_000  # documents whose paragraphs stand for other text, at most
SIMILARITY = 0.7  # share of a template's n-grams that a notice holds
FALSE_FINDS = 0.001  # share of ordinary paragraphs that may pass the probability bound


def words_of(text: str) -> Column:
    return F.array_remove(F.split(F.lower(text), "[^a-z0-9]+"), "")


def paragraphs(docs: DataFrame) -> DataFrame:
    """doc_id, line number, text and words of every line that has words, and the
    text of the next line."""
    lines = F.split("text", "\n")
    pairs = docs.select("doc_id", lines.alias("paragraph"), F.slice(lines, 2, 1_000_000_000).alias("next"))
    exploded = pairs.select("doc_id", F.posexplode(F.arrays_zip("paragraph", "next")).alias("line", "pair"))
    return exploded.select("doc_id", "line", "pair.*").withColumn("words", words_of("paragraph")).where(F.size("words") > 0)


def ngrams(words: Column) -> Column:
    """Distinct single words and word pairs."""
    following = F.concat(F.slice(words, 2, 1_000_000_000), F.array(F.lit("")))
    pairs = F.zip_with(words, following, lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, pairs))


def templates(docs: DataFrame) -> DataFrame:
    """family and n-grams of every notice template."""
    rows = [(0, notice, family) for family, notices in NOTICES.items() for notice in notices]
    table = local_table(docs.sparkSession, rows, "doc_id long, text string, family string")
    words = paragraphs(table).drop("line").join(table.select(F.col("text").alias("paragraph"), "family"), "paragraph")
    return words.select("family", ngrams(F.col("words")).alias("grams"))


@dataclass
class LicenceModel:
    """The fitted classifier, its classes and the bound on the probability of
    other text; ``cues`` are the words that speak for a licence."""

    vectors: CountVectorizerModel
    regression: LogisticRegressionModel
    families: list[str]
    cues: list[str]
    bound: float
    grams: dict[str, list[list[str]]]

    def probabilities(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with ``grams``) and the class probabilities as an array ``p``."""
        scored = self.regression.transform(self.vectors.transform(rows))
        return scored.withColumn("p", vector_to_array("probability")).drop(
            "features", "rawPrediction", "probability", "prediction"
        )


def fit_licences(docs: DataFrame, sample: int = SAMPLE) -> LicenceModel:
    """Fit on the templates and on paragraphs of at most ``sample`` documents,
    chosen by a hash of their id. A third of these sets the bound."""
    notices = templates(docs)
    known = {family: [] for family in NOTICES}
    for row in notices.collect():
        known[row["family"]].append(row["grams"])
    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    other = paragraphs(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).select("doc_id", ngrams(F.col("words")).alias("grams"))
    other = stored(other, "sample-paragraphs")
    # Half a template may be a line of a wrapped notice: no example of other text.
    every = F.array(*[F.array(*map(F.lit, g)) for grams in known.values() for g in grams])
    other = stored(other.where(~F.exists(every, lambda t: _share(t, F.col("grams")) >= SIMILARITY / 2)), "other-paragraphs")

    families = [OTHER, *sorted(NOTICES)]
    label = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    held = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) == 0
    rows = notices.unionByName(other.where(~held).select(F.lit(OTHER).alias("family"), "grams"))
    # The templates weigh as much as the far more numerous ordinary paragraphs.
    n_other, n_notices = rows.where(F.col("family") == OTHER).count(), sum(map(len, known.values()))
    weight = F.when(F.col("family") == OTHER, 1.0).otherwise(max(1.0, n_other / n_notices))
    vectors = CountVectorizer(inputCol="grams", outputCol="features", binary=True, minDF=1).fit(notices)
    regression = LogisticRegression(
        labelCol="label", weightCol="weight", family="multinomial", regParam=1e-3, elasticNetParam=0.5, maxIter=60
    ).fit(vectors.transform(rows.withColumn("label", label.cast("double")).withColumn("weight", weight)))
    coefficients = regression.coefficientMatrix.toArray()
    useful = np.flatnonzero((coefficients[1:] > coefficients[0]).any(axis=0))
    cues = sorted({w for i in useful for w in vectors.vocabulary[i].split()})
    model = LicenceModel(vectors, regression, families, cues, 0.5, known)
    usual = model.probabilities(other.where(held)).select(F.percentile_approx(1 - F.col("p")[0], 1 - FALSE_FINDS))
    model.bound = max(0.5, usual.first()[0] or 0.0)
    return model


def _share(template: Column, grams: Column) -> Column:
    """Share of a template's n-grams among ``grams``."""
    return F.size(F.array_intersect(template, grams)) / F.size(template)


def licence_notices(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """The licence notices of all texts: doc_id, line (from 0), family,
    probability, similarity to the family's nearest template, paragraph, and lines.

    A line is judged alone and together with the next one, as notices are often
    wrapped; the two together count (``lines`` is 2) where neither is a notice alone.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null
    and empty texts have no notice; repeated rows repeat their notices.
    Paragraphs without any cue word cannot score for a licence and are left
    out before the classifier.
    """
    cued = paragraphs(docs).where(F.arrays_overlap("words", F.array(*map(F.lit, model.cues))))
    alone = F.struct(F.lit(1).alias("lines"), "paragraph", "words")
    both, both_words = F.concat_ws("\n", "paragraph", "next"), F.concat("words", words_of("next"))
    wrapped = F.struct(F.lit(2).alias("lines"), both.alias("paragraph"), both_words.alias("words"))
    # A last line, and one before a line without words, stands alone.
    units = F.when(F.size(words_of("next")) > 0, F.array(alone, wrapped)).otherwise(F.array(alone))
    judged = cued.select("doc_id", "line", F.inline(units))
    scored = model.probabilities(judged.withColumn("grams", ngrams(F.col("words"))))
    best = F.array_max(F.slice("p", 2, len(model.families)))
    family = F.array(*map(F.lit, model.families))[F.array_position("p", best).cast("int") - 1]
    found = scored.where(1 - F.col("p")[0] > model.bound).withColumn("family", family).withColumn("probability", best)
    similarity = F.lit(0.0)
    for name, grams in model.grams.items():
        shares = F.greatest(*[_share(F.array(*map(F.lit, g)), F.col("grams")) for g in grams])
        similarity = F.when(F.col("family") == name, shares).otherwise(similarity)
    fewest = F.min("lines").over(Window.partitionBy("doc_id").orderBy("line").rangeBetween(0, 1))
    return (
        found.withColumn("similarity", similarity)
        .where(F.col("similarity") >= SIMILARITY)
        .withColumn("fewest", fewest)
        .where("lines = fewest")
        .select("doc_id", "line", "family", "probability", "similarity", "paragraph", "lines")
    )
