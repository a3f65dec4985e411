"""Flight arrival delay prediction using elastic-net regression."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.sql import literal, struct
from millrace.operators.decoding import Field, decode_delimited
from millrace.operators.projection import extend, project
from millrace.operators.regression import (
    LinearModel,
    Moments,
    fit_elastic_net,
    compute_moments,
    regression_metrics,
)
from millrace.plans.lake.flights import FLIGHT_FIELDS, extract_flight_lines
from millrace.sinks.tables import AppendTable
from millrace.sources.tables import Tables
from millrace.storage import Location
from millrace.streaming.job import Job, Workspace

FEATURES = ("day_of_week", "dep_delay", "distance", "taxi_in", "taxi_out")
LABEL = "arr_delay"

# Hold out every fourth line for testing. Unlike a random split, this is deterministic across runs.
_IS_TEST_ROW = "pmod(line_no, 4) = 0"


def _split_train_test(job: Job) -> tuple[Moments, DataFrame]:
    """Split the flights and return the training set's moments along with the test set."""
    lines = extract_flight_lines(job.raw_table("landed_files"), job.data)
    numeric_fields = [Field(field.name, "bigint") for field in FLIGHT_FIELDS]
    flights = decode_delimited(lines, "line", numeric_fields, ragged=True)
    complete_rows = flights.dropna(subset=[*FEATURES, LABEL])
    return compute_moments(
        complete_rows.filter(f"NOT {_IS_TEST_ROW}"), FEATURES, LABEL
    ), complete_rows.filter(_IS_TEST_ROW)


def _save_model(job: Job, model: LinearModel) -> Location:
    model_file = job.folder / "models" / f"{uuid.uuid4().hex}.json"
    model.save(model_file)
    return model_file


def flight_delay_model_runs(
    spark: SparkSession,
    data: Tables,
    workspace: Workspace | None = None,
    *,
    settings: Sequence[tuple[float, float]] = ((0.5, 0.5), (0.2, 0.2), (0.1, 0.1)),
) -> DataFrame:
    """Fit and save a model for each ``(alpha, l1_ratio)`` pair and record its test metrics."""
    job = Job(spark, data, workspace, "flight_delay_model_runs")
    train_moments, test_df = _split_train_test(job)
    models = [
        fit_elastic_net(train_moments, alpha, l1_ratio) for alpha, l1_ratio in settings
    ]
    run_structs = (
        struct(
            alpha=literal(float(alpha)),
            l1_ratio=literal(float(l1_ratio)),
            n_train=f"{train_moments.n}L",
            n_test="n",
            intercept=literal(model.intercept),
            **{f"w_{name}": literal(weight) for name, weight in model.weights.items()},
            model_file=literal(_save_model(job, model).path),
        )
        for (alpha, l1_ratio), model in zip(settings, models)
    )
    metrics = extend(
        regression_metrics(test_df, LABEL, models),
        run=f"array({', '.join(run_structs)})[model_no]",
    )
    runs = AppendTable(job.folder / "runs")
    saved_runs = runs.append(
        metrics.selectExpr("run.*", "rmse", "mae", "r2"), runs.next_batch_id()
    )
    return saved_runs.drop("model_file")


def flight_delay_predictions(
    spark: SparkSession,
    data: Tables,
    workspace: Workspace | None = None,
    *,
    alpha: float = 0.5,
    l1_ratio: float = 0.5,
) -> DataFrame:
    """Fit, save and reload a model, then use it to score the test set."""
    job = Job(spark, data, workspace, "flight_delay_predictions")
    train_moments, test_df = _split_train_test(job)
    model = LinearModel.load(
        _save_model(job, fit_elastic_net(train_moments, alpha, l1_ratio))
    )
    label_expr = f"try_cast({LABEL} AS int) AS {LABEL}"
    return project(
        test_df, "file_path", "line_no", label_expr, predicted_delay=model.prediction()
    )
