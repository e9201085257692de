"""Reference implementations of feature encoding, metrics and the logistic objective."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row

from gatelag.schema import TARGET


def encode(
    df: pd.DataFrame, train: pd.DataFrame
) -> dict[tuple[str, str | None], pd.Series]:
    """Impute, standardise and one-hot encode features using statistics from `train` only."""
    features = train.drop(columns=["flight_id", TARGET])
    columns = {}
    for name in features.select_dtypes("number"):
        median = train[name].median()
        imputed = train[name].fillna(median)
        columns[name, None] = (df[name].fillna(median) - imputed.mean()) / (
            imputed.std(ddof=0) or 1
        )
    for name in features.select_dtypes(exclude="number"):
        filled = df[name].fillna(train[name].mode().min())
        for category in sorted(train[name].dropna().unique()):
            columns[name, category] = (filled == category).astype(float)
    return columns


def confusion_matrix(predictions: pd.DataFrame) -> np.ndarray:
    """Return counts by actual class (rows) and predicted class (columns)."""
    cell_indices = predictions["actual_class"] * 3 + predictions["predicted_class"]
    return np.bincount(cell_indices, minlength=9).reshape(3, 3)


def scores(predictions: pd.DataFrame) -> dict[str, float]:
    """Return accuracy and macro and weighted precision, recall and F1. Every class must occur."""
    matrix = confusion_matrix(predictions)
    true_positives = matrix.diagonal()
    support = matrix.sum(axis=1)
    predicted = matrix.sum(axis=0)
    per_class = {
        "precision": true_positives / predicted.clip(min=1),
        "recall": true_positives / support,
        "f1": 2 * true_positives / (support + predicted),
    }
    summary = {"accuracy": true_positives.sum() / support.sum()}
    for name, values in per_class.items():
        summary[f"{name}_macro"] = values.mean()
        summary[f"{name}_weighted"] = np.average(values, weights=support)
    return summary


def majority_baseline_f1(support: list[int]) -> float:
    """Return the macro F1 of always predicting the majority class."""
    return 2 * max(support) / (max(support) + sum(support)) / len(support)


def assert_logistic_optimum(terms: list[Row], train: pd.DataFrame) -> None:
    """Assert the coefficients give the reported objective, within 0.1% of the Newton optimum."""
    columns = {("intercept", None): np.ones(len(train)), **encode(train, train)}
    inputs = np.column_stack(list(columns.values()))
    labels = np.eye(3)[train[TARGET]]
    weights = labels @ (len(train) / 3 / labels.sum(axis=0))
    penalty_mask = np.arange(len(columns)) > 0

    def predict_proba(coefficients):
        exp_logits = np.exp(inputs @ coefficients.T)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def objective(coefficients):
        loss = -weights @ np.log((predict_proba(coefficients) * labels).sum(axis=1))
        return loss + (coefficients[:, penalty_mask] ** 2).sum() / 2

    def newton_step(coefficients):
        p = predict_proba(coefficients)
        gradient = ((p - labels).T * weights) @ inputs + coefficients * penalty_mask
        blocks = [
            [
                (inputs.T * (weights * p[:, a] * ((a == b) - p[:, b]))) @ inputs
                for b in range(3)
            ]
            for a in range(3)
        ]
        hessian = np.block(blocks) + np.diag(np.tile(penalty_mask, 3) + 1e-6)
        return coefficients - np.linalg.solve(hessian, gradient.ravel()).reshape(3, -1)

    reported = {tuple(row[:3]): row.coefficient for row in terms}
    fitted = np.array(
        [[reported[class_id, *term] for term in columns] for class_id in range(3)]
    )
    assert len(terms) == fitted.size
    assert fitted[:, 0].sum() == pytest.approx(0, abs=1e-9)
    assert terms[0].objective == pytest.approx(objective(fitted), rel=1e-6)
    optimum = newton_step(newton_step(newton_step(fitted)))
    assert 1 - 1e-9 <= objective(fitted) / objective(optimum) <= 1.001
