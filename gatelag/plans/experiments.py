"""Experiments that evaluate model variants on held-out flights. Nothing is saved."""

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, Row

from gatelag.operators import metrics
from gatelag.operators.classifiers import DelayModel, Settings, TrainingSet
from gatelag.operators.encoding import unseen_categories
from gatelag.operators.features import get_id_column, with_route
from gatelag.operators.frames import aggregate, create_small_frame, repartition_if_small
from gatelag.operators.sampling import fit_split
from gatelag.schema import DELAY_CLASSES, TARGET, get_target_classes, build_ddl
from gatelag.session import run_concurrently

_BACKTEST_METRICS = ("accuracy", "recall_macro", "f1_macro", "f1_weighted")
# One year's trees can train on the cores that another year's small jobs leave idle. Concurrency is
# capped because each running year holds its models in memory.
_MAX_CONCURRENT_YEARS = 2


def evaluate_target(table: DataFrame, target: str, settings: Settings) -> DataFrame:
    """Train on an alternative target column and return per-class metrics on the test set."""
    split = fit_split(table, get_id_column(table), target)
    model = TrainingSet.prepare(split.train(table), target).fit(settings)
    classes = get_target_classes(target)
    evaluation = metrics.evaluate(
        model.score_labelled(split.test(table)), classes=classes
    )
    return metrics.get_per_class_metrics(evaluation, classes=classes).withColumnRenamed(
        "delay_class", target
    )


def evaluate_route_feature(table: DataFrame, settings: Settings) -> DataFrame:
    """Train a model with and without the route feature, and return one row per variant.

    Both use the same split, settings and row order, so the route is the only difference.
    """
    spark = table.sparkSession
    split = fit_split(table, get_id_column(table), TARGET)
    train = split.train(with_route(table))
    test = split.test(with_route(table))
    route_set = TrainingSet.prepare(train)
    base_set = replace(route_set, encoder=route_set.encoder.without("route"))
    variants = {"base": base_set, "with_route": route_set}

    base_model, unseen_route_rows = run_concurrently(
        spark,
        lambda: base_set.fit(settings),
        lambda: _count_unseen_route_rows(train, test),
    )
    results = run_concurrently(
        spark,
        lambda: _evaluate_model(base_model, test),
        lambda: _evaluate_model(route_set.fit(settings), test),
    )
    records = (
        (
            variant,
            route_set.row_count,
            scores.scored_rows,
            len(training_set.encoder.terms),
            unseen_route_rows,
            scores.accuracy,
            scores.f1_macro,
            scores.f1_weighted,
            scores.f1_macro - results[0].f1_macro,
        )
        for (variant, training_set), scores in zip(
            variants.items(), results, strict=True
        )
    )
    return create_small_frame(
        spark,
        records,
        "variant string, train_rows bigint, test_rows bigint, encoded_features int, "
        "unseen_route_rows bigint, accuracy double, f1_macro double, f1_weighted double, "
        "f1_macro_gain double",
    )


def backtest(table: DataFrame, models: Sequence[Settings]) -> DataFrame:
    """Run an expanding-window backtest: test each model on each year, trained on all prior years.

    A year is tested only if the prior years contain every class. Rows without a year are excluded.
    """
    dated = table.filter("year IS NOT NULL")
    class_counts: dict[int, Counter] = defaultdict(Counter)
    for year, label, count in aggregate(
        dated, ["year", TARGET], n="count(*)"
    ).collect():
        class_counts[year][label] = count

    def backtest_model(
        training_set: TrainingSet, settings: Settings, year: int
    ) -> tuple:
        scores = _evaluate_model(
            training_set.fit(settings), dated.filter(f"year = {year}")
        )
        majority = max(training_set.class_sizes, key=training_set.class_sizes.get)
        num_correct = class_counts[year][majority]
        labels = class_counts[year].keys() | {majority}
        majority_f1 = 2 * num_correct / (num_correct + scores.scored_rows) / len(labels)
        row_counts = (training_set.row_count, scores.scored_rows)
        metric_values = (
            scores[name] for name in ("confusion_matrix", *_BACKTEST_METRICS)
        )
        return year, settings.key, *row_counts, *metric_values, majority_f1

    def backtest_year(year: int) -> list[tuple]:
        training_set = TrainingSet.prepare(dated.filter(f"year < {year}"))
        model_jobs = (
            partial(backtest_model, training_set, settings, year) for settings in models
        )
        return run_concurrently(table.sparkSession, *model_jobs)

    year_jobs, seen_classes = [], set()
    for year in sorted(class_counts):
        if seen_classes >= set(DELAY_CLASSES):
            year_jobs.append(partial(backtest_year, year))
        seen_classes |= class_counts[year].keys()
    yearly_results = run_concurrently(
        table.sparkSession, *year_jobs, at_once=_MAX_CONCURRENT_YEARS
    )
    return create_small_frame(
        table.sparkSession,
        chain.from_iterable(yearly_results),
        "test_year bigint, model_key string, train_rows bigint, test_rows bigint, "
        f"confusion_matrix array<array<bigint>>, {build_ddl(_BACKTEST_METRICS, 'double')}, "
        "majority_f1_macro double",
    )


def _evaluate_model(model: DelayModel, test: DataFrame) -> Row:
    return metrics.evaluate(model.score_labelled(repartition_if_small(test))).first()


def _count_unseen_route_rows(train: DataFrame, test: DataFrame) -> int:
    unseen = unseen_categories(test, train, ["route"])
    return unseen.selectExpr("coalesce(sum(flights), 0)").first()[0]
