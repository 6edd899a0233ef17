"""What drives subscription churn: one logistic model of plan, billing, country
and referral source together, so that each is weighed with the others equal.

The rows that share all four values and the flag are counted once; the model is
fitted to these counts by Newton's method.  Each step is one distributed
aggregation.  What reaches the Spark driver is one number per pair of values
that occur together, which the lists of plans, countries and so on bound, not
the number of subscriptions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from churnlens.sources.workspace import shared_dir

FACTORS = ("plan_tier", "billing_frequency", "country", "referral_source")
"""The columns weighed against each other; the first two are the
subscription's own, the others its account's."""


def _step_sums(cells: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Loss, gradient and curvature of the likelihood at ``weights``.

    ``cells.places`` lists the places of a cell's weights, the intercept's 0
    included.
    """
    each = F.lit([float(w) for w in weights])
    score = F.aggregate("places", F.lit(0.0), lambda total, place: total + F.get(each, place))
    # log(1 + e^score) and 1 / (1 + e^-score), written so that neither overflows.
    loss = F.col("subscriptions") * (F.greatest(score, F.lit(0.0)) + F.log1p(F.exp(-F.abs(score)))) - F.col("churned") * score
    expected = 1 / (1 + F.exp(-score))
    sums = (
        cells.select(
            "places", F.explode("places").alias("i"), loss.alias("loss"),
            (F.col("subscriptions") * expected - F.col("churned")).alias("excess"),
            (F.col("subscriptions") * expected * (1 - expected)).alias("curvature"),
        )
        .select("i", F.explode("places").alias("j"), "loss", "excess", "curvature")
        .groupBy("i", "j").agg(F.sum("loss").alias("loss"), F.sum("excess").alias("excess"), F.sum("curvature").alias("curvature"))
        .toPandas()
    )
    gradient, curvature = np.zeros(len(weights)), np.zeros((len(weights), len(weights)))
    curvature[sums.i, sums.j] = sums.curvature
    own = sums[sums.i == sums.j]
    gradient[own.i] = own.excess
    return float(own.loss[own.i == 0].iloc[0]), gradient, curvature


def fit_weights(cells: DataFrame, size: int, rate: float, max_steps: int = 100) -> np.ndarray:
    """The intercept, then one weight per value, that minimise the negative
    log-likelihood plus half the squared weights, the intercept's excluded."""
    penalty = np.ones(size)
    penalty[0] = 0.0
    best, step, lowest = np.zeros(size), np.zeros(size), np.inf
    best[0] = np.log(rate / (1 - rate))
    for _ in range(max_steps):
        weights = best + step
        loss, gradient, curvature = _step_sums(cells, weights)
        loss += 0.5 * float(penalty @ weights**2)
        if loss > lowest + 1e-9 * abs(lowest):
            step = step / 2  # too far: the loss is convex, so a shorter step lowers it
            continue
        best, lowest = weights, loss
        step = -np.linalg.solve(curvature + np.diag(penalty), gradient + penalty * weights)
        if np.abs(step).max() < 1e-10:
            break
    return best + step


def churn_drivers(subscriptions: DataFrame, accounts: DataFrame) -> DataFrame:
    """The odds of churn that go with each value of the four ``FACTORS``:
    ``factor, value, subscriptions, churned, odds_ratio``.

    Above 1 means more churn than the factor's (geometric) average.  NULL is a
    value of its own.  The ratio is NULL where all subscriptions churned or none.
    """
    known = subscriptions.filter(F.col("churn_flag").isNotNull()).select(
        "account_id", "plan_tier", "billing_frequency", F.col("churn_flag").cast("long").alias("flag")
    )
    shared_dir(subscriptions.sparkSession)  # sets the checkpoint folder where none is set
    groups = (
        known.join(accounts.select("account_id", "country", "referral_source"), "account_id")
        .groupBy(*FACTORS).agg(F.count("*").alias("subscriptions"), F.sum("flag").alias("churned"))
        .checkpoint()
    )
    named = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("value")) for f in FACTORS])
    # One row per value, so the window is as short as the lists of values.
    values = (
        groups.select(F.explode(named).alias("v"), "subscriptions", "churned")
        .groupBy("v.factor", "v.value").agg(F.sum("subscriptions").alias("subscriptions"), F.sum("churned").alias("churned"))
        .withColumn("place", F.row_number().over(Window.orderBy("factor", "value")))
        .checkpoint()
    )
    total = values.filter(F.col("factor") == FACTORS[0]).agg(F.sum("subscriptions").alias("n"), F.sum("churned").alias("churned")).first()

    def result(odds_ratio: Column) -> DataFrame:
        return values.select("factor", "value", "subscriptions", "churned", odds_ratio.alias("odds_ratio"))

    if not total.churned or total.churned == total.n:
        return result(F.lit(None).cast("double"))
    cells = groups
    for f in FACTORS:
        of_factor = values.filter(F.col("factor") == f).select(F.col("value").alias(f"{f}_value"), F.col("place").alias(f"{f}_place"))
        cells = cells.join(of_factor, F.col(f).eqNullSafe(F.col(f"{f}_value")))
    cells = cells.select("subscriptions", "churned", F.array(F.lit(0), *[F.col(f"{f}_place") for f in FACTORS]).alias("places")).checkpoint()
    weights = fit_weights(cells, values.count() + 1, total.churned / total.n)
    return result(F.exp(F.get(F.lit([float(w) for w in weights]), F.col("place"))))
