"""Generalized linear models with group effects per route, member or other high-cardinality key.

Training examples are first aggregated by feature values, so the iterative fit runs on a table whose
size doesn't grow with the data. Each grouping then takes one more pass. Models are saved as
ordinary tables and scored with an expression and a join.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachyard.operators.joins import allow_skew_split
from coachyard.sources.releases import Release
from coachyard.sources.scratch import materialize
from coachyard.sources.station import Station


class Family(NamedTuple):
    """A GLM family: its inverse link from ``score`` to ``prediction`` and its variance function."""

    name: str
    mean: str
    variance: str
    penalty: float


LINEAR = Family("gaussian", "score", "1", 1e-2)
LOGISTIC = Family(
    "binomial", "1 / (1 + exp(-score))", "prediction * (1 - prediction)", 1e-5
)


class Feature(NamedTuple):
    """A SQL feature, either categorical (0 to ``levels`` - 1) or low-cardinality numeric."""

    name: str
    sql: str
    levels: int | None = None

    @property
    def terms(self) -> list[str]:
        if self.levels is None:
            return [self.name]
        return [f"{self.name} = {level}" for level in range(self.levels)]


class ModelSpec(NamedTuple):
    """A model definition.

    ``groups`` maps each grouping to its key columns. Group effects are shrunk towards 0, with
    ``shrinkage`` as the weight of that prior. Unseen groups have an effect of 0.
    """

    name: str
    family: Family
    features: Sequence[Feature]
    groups: Mapping[str, Sequence[str]]
    shrinkage: float

    def fit(self, release: Release, examples: DataFrame) -> None:
        """Fit the model on examples with ``label`` and ``weight`` columns, and save it."""
        weights = self._fit_weights(examples)
        weight_rows = F.inline(
            F.arrays_zip(F.lit(list(weights)), F.lit(list(weights.values())))
        )
        weights_df = (
            release.spark.range(1, numPartitions=1)
            .select(weight_rows)
            .toDF("term", "weight")
        )
        release.replace(f"{self.name}_weights", weights_df)

        scored = self._scored(examples, weights)
        for group, keys in self.groups.items():
            precision_sql = f"sum(weight * ({self.family.variance})) + {self.shrinkage}"
            effect = F.expr(
                f"sum(weight * (label - prediction)) / ({precision_sql}) AS effect"
            )
            effects = self._predicted(scored).groupBy(*keys).agg(effect)
            scored = _add_group_effects(
                scored, release.replace(self._effects_table(group), effects), keys
            )

    def predict(self, station: Station, df: DataFrame) -> DataFrame:
        """Add ``score`` and ``prediction`` columns using the model saved in ``station``."""
        scored = self._scored(df, self.weights(station))
        for group, keys in self.groups.items():
            scored = _add_group_effects(
                scored, station[self._effects_table(group)], keys
            )
        return self._predicted(scored)

    def weights(self, station: Station) -> dict[str, float]:
        """Load the intercept and the weight of each feature term."""
        return dict(station[f"{self.name}_weights"].collect())

    def _effects_table(self, group: str) -> str:
        return f"{self.name}_{group}_effects"

    def _fit_weights(self, examples: DataFrame) -> dict[str, float]:
        terms = [term for feature in self.features for term in feature.terms]
        aggregated = materialize(
            examples.groupBy(*(F.expr(f.sql).alias(f.name) for f in self.features)).agg(
                F.expr("double(sum(label * weight) / sum(weight)) AS label"),
                F.expr("double(sum(weight)) AS weight"),
            )
        )
        min_label, max_label = aggregated.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return {
                "intercept": self._constant_score(min_label),
                **dict.fromkeys(terms, 0.0),
            }
        vector = array_to_vector(
            F.expr(f"array({', '.join(f'double({t})' for t in terms)})")
        )
        model = GeneralizedLinearRegression(
            family=self.family.name,
            weightCol="weight",
            regParam=self.family.penalty,
            tol=1e-3,
        ).fit(aggregated.withColumn("features", vector))
        return {
            "intercept": model.intercept,
            **dict(zip(terms, map(float, model.coefficients))),
        }

    def _constant_score(self, label: float | None) -> float:
        """Return the intercept to use when the label is constant or there are no examples."""
        if label is None or self.family is LINEAR:
            return label or 0.0
        probability = min(max(label, 1e-6), 1 - 1e-6)
        return math.log(probability / (1 - probability))

    def _scored(self, df: DataFrame, weights: Mapping[str, float]) -> DataFrame:
        def score_feature(feature: Feature) -> Column:
            if feature.levels is None:
                return F.expr(feature.sql) * weights[feature.name]
            level_weights = ", ".join(f"{weights[term]!r}D" for term in feature.terms)
            return F.expr(f"get(array({level_weights}), int({feature.sql}))")

        return df.withColumn(
            "score", sum(map(score_feature, self.features), F.lit(weights["intercept"]))
        )

    def _predicted(self, scored: DataFrame) -> DataFrame:
        return scored.withColumn("prediction", F.expr(self.family.mean))


def _add_group_effects(
    scored: DataFrame, effects: DataFrame, keys: Sequence[str]
) -> DataFrame:
    joined = allow_skew_split(scored.join(effects, list(keys), "left"), *keys)
    return joined.withColumn("score", F.expr("score + zeroifnull(effect)")).drop(
        "effect"
    )
