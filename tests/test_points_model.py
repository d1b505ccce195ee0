"""The next-gameweek points model: held-out error against the form baseline, and
no use of rows at or after the held-out gameweek."""

import pytest
from pyspark.sql import functions as F

from snapform import SCOPE
from snapform.jobs import players
from snapform.plans.models import Models
from snapform.plans.players import filled_metric_base, with_rolling_means, with_value_rates, with_weekly_deltas
from snapform.plans.points_model import examples, next_gameweek_points

KEY = [*SCOPE, "player_id", "gameweek"]


def metrics_of(spark, raw_dir):
    base = filled_metric_base(Models(spark, raw_dir).staged_gameweeks)
    return with_value_rates(with_rolling_means(with_weekly_deltas(base)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_held_out_error_within_bound_of_form(spark, scale, sf001, odd):
    raw_dir = sf001 if scale == "sf0.01" else odd
    pred = players.next_gameweek_points_model(spark, raw_dir)
    assert pred.columns == [*KEY, "predicted_points"]
    ex = examples(metrics_of(spark, raw_dir))
    held = ex.where((F.col("gameweek") == F.col("h")) & F.col("label").isNotNull()).join(pred, KEY)
    r = held.agg(
        F.avg(F.abs(F.col("predicted_points") - F.col("label"))).alias("model"),
        F.avg(F.abs(F.col("baseline") - F.col("label"))).alias("form"),
        F.count(F.lit(1)).alias("n"),
    ).collect()[0]
    assert r["n"] > 0
    assert r["model"] <= 1.05 * r["form"]
    # one finite prediction per metric row of the two latest gameweeks
    want = ex.where((F.col("gameweek") == F.col("h")) | (F.col("gameweek") == F.col("top"))).select(KEY)
    assert pred.count() == want.count() == pred.select(KEY).distinct().count()
    assert pred.where(F.isnan("predicted_points") | F.col("predicted_points").isNull()).count() == 0


def test_later_rows_do_not_change_held_out_predictions(spark, sf001):
    metrics = metrics_of(spark, sf001)
    top = metrics.groupBy(*SCOPE).agg(F.max("gameweek").alias("top"))
    # made-up points for the last gameweek only: they are labels of the held-out
    # rows and must not reach the fit
    changed = metrics.join(top, list(SCOPE)).withColumn(
        "points", F.when(F.col("gameweek") == F.col("top"), F.lit(25)).otherwise(F.col("points"))
    ).drop("top")
    a = next_gameweek_points(metrics)
    b = next_gameweek_points(changed)
    ex = examples(metrics).select(*SCOPE, "h").distinct()
    at_h = lambda df: {tuple(r[:-1]): round(r[-1], 9) for r in df.join(ex, list(SCOPE)).where(
        F.col("gameweek") == F.col("h")).select(*KEY, "predicted_points").collect()}
    assert at_h(a) == at_h(b)
