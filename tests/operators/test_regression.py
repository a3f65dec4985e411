import numpy as np
import pytest

from millrace.operators.regression import (
    LinearModel,
    fit_elastic_net,
    compute_moments,
    regression_metrics,
)
from tests.support import create_df, rows

FEATURES = ["strong", "wide", "twin", "noise", "constant"]


@pytest.fixture(scope="module")
def sample():
    rng = np.random.default_rng(7)
    signal, high_variance, noise, error = rng.normal(size=(4, 400)) * [
        [10],
        [800],
        [0.1],
        [3],
    ]
    x = np.column_stack(
        [signal, high_variance + 1e6, signal + noise, noise, np.ones(400)]
    )
    return x, 5 + 2 * signal - 0.01 * high_variance + error


@pytest.fixture(scope="module")
def table(spark, sample):
    schema = ", ".join(f"{name} double" for name in [*FEATURES, "label"])
    return create_df(spark, schema, np.column_stack(sample).tolist())


@pytest.mark.parametrize(("alpha", "l1_ratio"), [(0.5, 0.5), (0.1, 0.1), (2.0, 0.0)])
def test_elastic_net_fit_satisfies_kkt_conditions(sample, table, alpha, l1_ratio):
    x, y = sample
    model = fit_elastic_net(compute_moments(table, FEATURES, "label"), alpha, l1_ratio)
    weights = np.array(list(model.weights.values()))
    residual = y - x @ weights - model.intercept
    neg_gradient = (x - x.mean(axis=0)).T @ residual / len(y) - alpha * (
        1 - l1_ratio
    ) * weights
    active = weights != 0
    assert residual.mean() == pytest.approx(0, abs=1e-6)
    assert neg_gradient[active] == pytest.approx(
        alpha * l1_ratio * np.sign(weights[active]), abs=1e-6
    )
    assert np.all(np.abs(neg_gradient[~active]) <= alpha * l1_ratio + 1e-6)


def test_regression_metrics_for_saved_model(sample, table, folder):
    x, y = sample
    LinearModel(5.0, {"strong": 2.0}).save(folder / "model.json")
    residual = y - 5 - 2 * x[:, 0]
    [actual] = rows(
        regression_metrics(table, "label", [LinearModel.load(folder / "model.json")])
    )
    mse = (residual**2).mean()
    assert actual == pytest.approx(
        (0, 400, mse**0.5, abs(residual).mean(), 1 - mse / y.var())
    )
