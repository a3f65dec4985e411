"""Single-pass elastic-net regression.

Squared error depends on the data only through its means and covariances. Spark aggregates
those once; any number of models can then be fitted and evaluated on a matrix whose size depends
only on the number of features.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from millrace.functions.sql import identifier, literal
from millrace.operators.projection import extend, summarize
from millrace.storage import Location

_MAX_SWEEPS = 100_000
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariances of the features and label (label last)."""

    features: tuple[str, ...]
    n: int
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    weights: dict[str, float]

    def prediction(self) -> str:
        """Return the prediction as a SQL expression over the feature columns."""
        terms = [
            f"{literal(weight)} * {identifier(name)}"
            for name, weight in self.weights.items()
        ]
        return f"({' + '.join([literal(self.intercept), *terms])})"

    def save(self, file: Location) -> None:
        file.write_text(json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, file: Location) -> LinearModel:
        return cls(**json.loads(file.read_text()))


def compute_moments(df: DataFrame, features: Sequence[str], label: str) -> Moments:
    """Compute the moments of the features and label, which must not contain nulls."""
    columns = [*features, label]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    covariances = (f"covar_pop({columns[i]}, {columns[j]})" for i, j in pairs)
    stats = summarize(
        df,
        n="count(*)",
        means=f"array({', '.join(f'avg({column})' for column in columns)})",
        covariances=f"array({', '.join(covariances)})",
    ).first()
    mean = np.zeros(len(columns))
    covariance = np.zeros((len(columns), len(columns)))
    if stats.n:
        mean[:] = stats.means
        for (i, j), value in zip(pairs, stats.covariances):
            covariance[i, j] = covariance[j, i] = value
    return Moments(tuple(features), stats.n, mean, covariance)


def fit_elastic_net(moments: Moments, alpha: float, l1_ratio: float) -> LinearModel:
    """Fit by coordinate descent on unscaled features, with an unpenalized intercept.

    The objective is half the mean squared error, plus ``alpha * l1_ratio * sum(|w|)``, plus
    ``alpha * (1 - l1_ratio) * sum(w * w) / 2``.
    """
    gram = moments.covariance[:-1, :-1]
    label_cov = moments.covariance[:-1, -1]
    l1_penalty = alpha * l1_ratio
    curvature = gram.diagonal() + alpha * (1 - l1_ratio)
    weights = np.zeros(len(moments.features))
    for _ in range(_MAX_SWEEPS):
        prev_weights = weights.copy()
        for j in np.flatnonzero(curvature):
            rho = label_cov[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = (rho - np.clip(rho, -l1_penalty, l1_penalty)) / curvature[j]
        if np.allclose(weights, prev_weights, rtol=_TOLERANCE, atol=_TOLERANCE):
            break
    else:
        raise ArithmeticError(
            "the fit does not converge; raise alpha or lower l1_ratio"
        )
    intercept = moments.mean[-1] - moments.mean[:-1] @ weights
    return LinearModel(float(intercept), dict(zip(moments.features, weights.tolist())))


def regression_metrics(
    df: DataFrame, label: str, models: Sequence[LinearModel]
) -> DataFrame:
    """Compute ``n``, ``rmse``, ``mae`` and ``r2`` per ``model_no`` in a single pass."""
    errors = {
        f"_error{i}": f"{label} - {model.prediction()}"
        for i, model in enumerate(models)
    }
    metric_exprs = (
        f"""named_struct(
            'n', count(*), 'rmse', sqrt(avg({error} * {error})), 'mae', avg(abs({error})),
            'r2', 1 - try_divide(avg({error} * {error}), var_pop({label})))"""
        for error in errors
    )
    metrics = summarize(
        extend(df, **errors), scores=f"array({', '.join(metric_exprs)})"
    )
    by_model = metrics.selectExpr("posexplode(scores) AS (model_no, score)")
    return by_model.selectExpr("model_no", "score.*")
