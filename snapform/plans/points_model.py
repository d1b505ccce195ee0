"""Next-gameweek points model: a linear model per scope, fitted to minimise the
absolute error of predicting a player's points in his next metric row.

Fitting is least absolute deviations by iteratively reweighted least squares.
Each pass is one grouped aggregation of the weighted normal equations (X'WX and
X'Wy, a fixed k x k + k sums per scope, partially aggregated map-side), so the
rows never leave their tasks; only one row of sums per scope is solved, in an
Arrow-batched pandas function over that tiny table, and the coefficients are
checkpointed so the next pass does not recompute earlier ones.

Examples are metric rows with the following row's points as label. The held-out
gameweek h of a scope is its second-greatest gameweek; fitting uses only rows
below h. The last gameweek below h is first used to validate the model against
the form baseline: a scope whose model does not beat form there predicts form.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapform import SCOPE
from snapform.session import shared_dir

# Model inputs, each a finite double (NULL, NaN and infinities become 0).
FEATURES = ("form", "xpoints_next", "points", "points_last_3", "minutes_last_3", "points_gw", "cost")
RIDGE = 1e-3
PASSES = 8
MIN_RESIDUAL = 0.25


def _finite(c: Column) -> Column:
    d = c.cast("double")
    return F.when(d.isNull() | F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), F.lit(0.0)).otherwise(d)


def examples(metrics: DataFrame) -> DataFrame:
    """(scope, player_id, gameweek, x, label, baseline, h, top): x is the feature
    array with a leading 1; label the next row's points (NULL on a player's last
    row); baseline the form prediction; h and top the scope's second-greatest
    and greatest gameweeks."""
    per_player = Window.partitionBy(*SCOPE, "player_id").orderBy("gameweek")
    weeks = metrics.select(*SCOPE, "gameweek").distinct()
    ranked = weeks.withColumn(
        "r", F.row_number().over(Window.partitionBy(*SCOPE).orderBy(F.col("gameweek").desc()))
    )
    marks = ranked.groupBy(*SCOPE).agg(
        F.max(F.when(F.col("r") == 2, F.col("gameweek"))).alias("h"),
        F.max(F.when(F.col("r") == 1, F.col("gameweek"))).alias("top"),
    )
    x = F.array(F.lit(1.0), *[_finite(F.col(c)) for c in FEATURES])
    rows = metrics.select(
        *SCOPE,
        "player_id",
        "gameweek",
        x.alias("x"),
        F.lead(F.col("points"), 1).over(per_player).cast("double").alias("label"),
        F.lead(F.col("gameweek"), 1).over(per_player).alias("label_gameweek"),
        _finite(F.col("form")).alias("baseline"),
    )
    return rows.join(marks, list(SCOPE))


def _normal_sums(train: DataFrame, coef: DataFrame | None, k: int) -> DataFrame:
    """Per scope: weighted sums of x_i*x_j and x_i*y, weights 1/|residual|."""
    if coef is None:
        w = F.lit(1.0)
        rows = train
    else:
        rows = train.join(coef, list(SCOPE))
        fit = F.aggregate(F.zip_with("x", "beta", lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
        w = F.lit(1.0) / F.greatest(F.abs(F.col("label") - fit), F.lit(MIN_RESIDUAL))
    rows = rows.select(*SCOPE, "x", "label", w.alias("w"))
    xi = [F.col("x")[i] for i in range(k)]
    sums = [F.sum(F.col("w") * xi[i] * xi[j]).alias(f"a_{i}_{j}") for i in range(k) for j in range(i, k)]
    sums += [F.sum(F.col("w") * xi[i] * F.col("label")).alias(f"b_{i}") for i in range(k)]
    return rows.groupBy(*SCOPE).agg(*sums)


def _solver(k: int):
    def solve(sums: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, r in sums.iterrows():
            a = np.zeros((k, k))
            for i in range(k):
                for j in range(i, k):
                    a[i, j] = a[j, i] = r[f"a_{i}_{j}"]
            b = np.array([r[f"b_{i}"] for i in range(k)])
            scale = max(np.trace(a) / k, 1.0)
            beta = np.linalg.solve(a + RIDGE * scale * np.eye(k), b)
            out.append({**{c: r[c] for c in SCOPE}, "beta": beta.tolist()})
        return pd.DataFrame(out, columns=[*SCOPE, "beta"])

    return solve


COEF_SCHEMA = T.StructType(
    [
        T.StructField("competition", T.StringType()),
        T.StructField("season_year", T.IntegerType()),
        T.StructField("beta", T.ArrayType(T.DoubleType())),
    ]
)


def fit(train: DataFrame, passes: int = PASSES) -> DataFrame:
    """Per-scope coefficients minimising absolute error over `train`
    (rows with scope, x and a non-null label)."""
    k = len(FEATURES) + 1
    train = train.select(*SCOPE, "x", "label")
    coef = None
    for _ in range(passes):
        sums = _normal_sums(train, coef, k)
        coef = sums.groupBy(*SCOPE).applyInPandas(_solver(k), COEF_SCHEMA).checkpoint()
    return coef


def next_gameweek_points(metrics: DataFrame) -> DataFrame:
    """Predicted next-gameweek points for every metric row of gameweeks h and top."""
    shared_dir(metrics.sparkSession)
    # The examples feed sixteen fitting passes: cut their lineage once.
    ex = examples(metrics).checkpoint()
    labelled = ex.where(F.col("label").isNotNull())
    last_train = labelled.where(F.col("label_gameweek") < F.col("h")).groupBy(*SCOPE).agg(
        F.max("gameweek").alias("v")
    )
    staged = labelled.join(last_train, list(SCOPE))
    # Validate: fit below the last training gameweek, score on it against form.
    early = fit(staged.where(F.col("label_gameweek") < F.col("v")))
    scored = staged.where(F.col("gameweek") == F.col("v")).join(early, list(SCOPE))
    fitted = F.aggregate(F.zip_with("x", "beta", lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
    verdict = scored.groupBy(*SCOPE).agg(
        (F.avg(F.abs(fitted - F.col("label"))) <= F.avg(F.abs(F.col("baseline") - F.col("label")))).alias(
            "use_model"
        )
    )
    final = fit(labelled.where(F.col("label_gameweek") < F.col("h")))
    target = ex.where((F.col("gameweek") == F.col("h")) | (F.col("gameweek") == F.col("top")))
    out = target.join(final, list(SCOPE), "left").join(verdict, list(SCOPE), "left")
    model_value = F.when(F.col("beta").isNotNull(), fitted)
    use = F.coalesce(F.col("use_model"), F.lit(False)) & model_value.isNotNull()
    value = F.when(use, model_value).otherwise(F.col("baseline"))
    return out.select(*SCOPE, "player_id", "gameweek", _finite(value).alias("predicted_points"))
