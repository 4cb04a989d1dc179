"""Propensity models kept in storage, to score creators long after the fit.

A stored model is a small JSON text: the coefficients, the category values that
they belong to, and the names and types of the columns that the model reads.
Scoring needs nothing else, so it runs in any later session, over any number of rows.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.plans.features import PROPENSITY_NUMERIC, SEGMENTS, encode_features, segment_levels
from creatorlens.plans.lineage import reusable
from creatorlens.plans.logistic import LogisticFit, fit_logistic, probability
from creatorlens.sources.sinks import write_text


@dataclass(frozen=True)
class StoredModel:
    """A logistic regression and all that is needed to apply it."""

    inputs: dict[str, str]
    levels: dict[str, list[str | None]]
    coefficients: list[float]
    intercept: float

    @property
    def num_cols(self) -> list[str]:
        return [c for c in self.inputs if c not in self.levels]


def fit_to_store(features: DataFrame, label: str, cat_cols: Sequence[str] = SEGMENTS, num_cols: Sequence[str] = PROPENSITY_NUMERIC) -> StoredModel:
    """Fit the propensity model on all rows of `features`.

    Rows of one label only can't tell creators apart: the model then gives
    everyone the share of label 1, with half a row of each label added.
    """
    rows = reusable(features, spread=True)
    levels = segment_levels(rows, cat_cols)
    inputs = {c: rows.schema[c].dataType.simpleString() for c in (*cat_cols, *num_cols)}
    n, ones = rows.agg(F.count(label), F.coalesce(F.sum(label), F.lit(0))).first()
    if 0 < ones < n:
        encoded = encode_features(rows.where(F.col(label).isNotNull()), levels, num_cols)
        fit = fit_logistic(encoded.withColumn("_label", F.col(label).cast("double")), "features", "_label")
        return StoredModel(inputs, levels, fit.coefficients.tolist(), fit.intercept)
    width = sum(map(len, levels.values())) + len(num_cols)
    return StoredModel(inputs, levels, [0.0] * width, math.log((ones + 0.5) / (n - ones + 0.5)))


def save_model(spark: SparkSession, model: StoredModel, path: str) -> None:
    """Store a model as a new folder `path`, or in place of the model there."""
    write_text(spark, [json.dumps(asdict(model))], path)


def load_model(spark: SparkSession, path: str) -> StoredModel:
    """The model that `save_model` stored."""
    return StoredModel(**json.loads(spark.read.text(path).first().value))


def score(df: DataFrame, model: StoredModel, score_col: str) -> DataFrame:
    """Add the model's probability of label 1 to each row.

    Category values that the fit never saw contribute nothing. Raises a
    ValueError if a column that the model reads is missing or has another type.
    """
    found = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    wrong = [f"{c} is {found.get(c, 'missing')}, not {kind}" for c, kind in model.inputs.items() if found.get(c) != kind]
    if wrong:
        raise ValueError(f"the model can't score these rows: {'; '.join(wrong)}")
    fit = LogisticFit(model.coefficients, model.intercept, 0, 0.0)
    encoded = encode_features(df, model.levels, model.num_cols)
    return encoded.withColumn(score_col, probability("features", fit)).drop("features")
