"""Binary classification on categorical features of any cardinality, using smoothed target encoding.

Each feature level (e.g. one vendor) is encoded as its positive rate, shrunk toward the base rate (empirical Bayes).
The less a feature's levels vary beyond sampling noise, the stronger the shrinkage. A logistic regression then
weights the features' log-odds. Per-level counts stay in a DataFrame; only per-feature statistics are collected.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from plumbline.functions import Sql
from plumbline.operators.frames import select_columns, with_columns, aggregate_by
from plumbline.operators.joins import lookup
from plumbline.session import checkpoint_dataframe

# Select a feature only if its chi-square statistic exceeds its expected value by this many standard deviations.
EVIDENCE_SIGMAS = 2.0
# The fit converges when an iteration changes the loss by less than this. It fails if it reaches MAX_ITERATIONS.
TOLERANCE = 1e-8
MAX_ITERATIONS = 500
# Round the weights so that scores do not depend on task completion order.
WEIGHT_PLACES = 4


class ConvergenceError(ArithmeticError):
    """Raised when the logistic regression does not converge within the iteration limit."""


@dataclass(frozen=True)
class OddsModel:
    """A fitted binary classifier. `prior_rows` maps each selected feature to its prior strength as a pseudo-count."""

    features: Mapping[str, Sql]
    level_counts: DataFrame
    base_rate: float
    prior_rows: Mapping[str, float]
    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, train_df: DataFrame, label_expr: Sql, features: Mapping[str, Sql]
    ) -> OddsModel:
        """Fit the model on labeled rows. If the training set is empty, every predicted probability is 0.5."""
        labeled_df = checkpoint_dataframe(
            select_columns(
                train_df, label=f"double({label_expr})", **_feature_levels(features)
            )
        )
        levels = labeled_df.unpivot(
            "label", list(_feature_levels(features)), "feature", "level"
        )
        level_counts = checkpoint_dataframe(
            aggregate_by(
                levels, ["feature", "level"], seen="count(*)", hits="sum(label)"
            )
        )
        feature_stats = aggregate_by(
            level_counts,
            "feature",
            levels="count(*)",
            seen="sum(seen)",
            hits="sum(hits)",
            seen_squared="sum(double(seen) * seen)",
            hits_by_rate="sum(hits * hits / seen)",
        ).collect()

        num_rows, num_positives = (
            (feature_stats[0].seen, feature_stats[0].hits) if feature_stats else (0, 0)
        )
        base_rate = (num_positives + 0.5) / (num_rows + 1)
        priors = {
            stats.feature.removeprefix("level_"): _estimate_prior_strength(stats)
            for stats in sorted(feature_stats)
        }
        selected = {
            name: strength for name, strength in priors.items() if strength is not None
        }
        model = cls(
            features,
            level_counts,
            base_rate,
            selected,
            _logit(base_rate),
            dict.fromkeys(selected, 1.0),
        )
        return model._reweighted(labeled_df) if len(selected) > 1 else model

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability as `output_col`. Levels unseen in training do not affect the log-odds."""
        encoded_df = self._with_evidence(
            with_columns(df, **_feature_levels(self.features))
        )
        log_odds = " + ".join(
            [
                f"{self.intercept!r}D",
                *(f"{w!r}D * evidence_{f}" for f, w in self.weights.items()),
            ]
        )
        return select_columns(
            encoded_df, *df.columns, **{output_col: f"1 / (1 + exp(-({log_odds})))"}
        )

    def _with_evidence(
        self, df: DataFrame, own_rows: Sql = "0", own_hits: Sql = "0"
    ) -> DataFrame:
        """Add each feature's log-odds offset, subtracting `own_rows` and `own_hits` for leave-one-out encoding."""
        for feature, prior in self.prior_rows.items():
            level_col = f"level_{feature}"
            counts = self.level_counts.filter(f"feature = '{level_col}'").selectExpr(
                f"level AS {level_col}", "seen", "hits"
            )
            positives = f"coalesce(hits, 0) - {own_hits} + {prior * self.base_rate!r}D"
            negatives = f"coalesce(seen - hits, 0) - ({own_rows} - {own_hits}) + {prior * (1 - self.base_rate)!r}D"
            offset = (
                f"ln(({positives}) / ({negatives})) - ({_logit(self.base_rate)!r}D)"
            )
            df = with_columns(
                lookup(df, counts, level_col), **{f"evidence_{feature}": offset}
            ).drop("seen", "hits")
        return df

    def _reweighted(self, labeled_df: DataFrame) -> OddsModel:
        """Fit feature weights with logistic regression so that correlated features are not double-counted."""
        names = list(self.weights)
        encoded_df = self._with_evidence(labeled_df, own_rows="1", own_hits="label")
        vector = array_to_vector(F.array(*(f"evidence_{name}" for name in names)))
        regression = LogisticRegression(
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
            lowerBoundsOnCoefficients=Matrices.dense(1, len(names), [0.0] * len(names)),
            upperBoundsOnCoefficients=Matrices.dense(1, len(names), [2.0] * len(names)),
        ).fit(
            checkpoint_dataframe(encoded_df.select("label", vector.alias("features")))
        )
        if regression.summary.totalIterations >= MAX_ITERATIONS:
            raise ConvergenceError(
                f"the weights of {', '.join(names)} did not settle in {MAX_ITERATIONS} iterations"
            )
        weights = [
            round(float(weight), WEIGHT_PLACES) for weight in regression.coefficients
        ]
        intercept = round(regression.intercept, WEIGHT_PLACES)
        return replace(
            self, intercept=intercept, weights=dict(zip(names, weights, strict=True))
        )


def _feature_levels(features: Mapping[str, Sql]) -> dict[str, Sql]:
    """Convert each feature to a non-null string expression, treating null as its own level."""
    return {
        f"level_{name}": f"coalesce(concat('=', string({expr})), '')"
        for name, expr in features.items()
    }


def _logit(rate: float) -> float:
    return math.log(rate / (1 - rate))


def _estimate_prior_strength(stats: Row) -> float | None:
    """Estimate a feature's beta prior strength by the method of moments; None if levels do not differ significantly."""
    rate = stats.hits / stats.seen
    if stats.levels < 2 or rate in (0, 1):
        return None
    chi_square = (stats.hits_by_rate - stats.hits * rate) / (rate * (1 - rate))
    degrees_of_freedom = stats.levels - 1
    if chi_square - degrees_of_freedom <= EVIDENCE_SIGMAS * math.sqrt(
        2 * degrees_of_freedom
    ):
        return None
    intraclass_correlation = (chi_square - degrees_of_freedom) / (
        stats.seen - stats.seen_squared / stats.seen
    )
    return round(max(1 / intraclass_correlation - 1, 1.0), WEIGHT_PLACES)
