"""Platt scaling: logistic calibration that converts class-weighted scores to probabilities of default.

All groups are fitted together with Newton's method. Each iteration runs one aggregation over the counts
per distinct score and collects only six sums per group to the driver.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.decisions import log_loss, sigmoid
from riskframe.operators.metrics import SCORE_COL, count_by_score
from riskframe.runtime import collect_small, create_local_table, materialize

_LOWEST, _HIGHEST = 0.000001, 0.999999
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7
_LOSS_NOISE = 1e-12


def calibrate(scored: DataFrame, group_col: str) -> DataFrame:
    """Fit each group's ``intercept`` and ``slope`` on the log-odds of the score and report its ``log_loss``.

    All three are null when no finite optimum exists: a class is missing, or the classes are separable.
    """
    clipped = F.least(F.greatest(SCORE_COL, F.lit(_LOWEST)), F.lit(_HIGHEST))
    counts = materialize(
        count_by_score(scored, [group_col]).select(
            F.col(group_col).alias("name"),
            F.log(clipped / (1 - clipped)).alias("x"),
            "positives",
            "negatives",
        )
    )
    groups = collect_small(_summarize_groups(counts), "groups to calibrate")
    fits = {group.name: _Fit.start(group) for group in groups if group.overlap}

    aggregates = _newton_aggregates()
    for _ in range(_MAX_ITERATIONS):
        active_fits = {name: fit for name, fit in fits.items() if not fit.converged}
        if not active_fits:
            break
        trials = counts.join(
            F.broadcast(_trial_points(scored.sparkSession, active_fits)), "name"
        )
        for sums in collect_small(
            trials.groupBy("name").agg(*aggregates), "groups to calibrate"
        ):
            fits[sums.name].update(sums)
    else:
        raise ArithmeticError(
            f"calibration did not converge in {_MAX_ITERATIONS} steps"
        )

    null_result = (None, None, None)
    rows = [
        (
            g.name,
            g.rows,
            *(fits[g.name].result(g.rows) if g.name in fits else null_result),
        )
        for g in groups
    ]
    schema = f"{group_col} string, row_count bigint, intercept double, slope double, log_loss double"
    return create_local_table(scored.sparkSession, rows, schema)


@dataclass
class _Fit:
    """Solver state for one group's linear predictor ``level + tilt * z`` (intercept and slope).

    ``z`` is the standardised x, which keeps the fit well conditioned when scores are tightly clustered.
    """

    centre: float
    spread: float
    level: float
    tilt: float = 0.0
    step: tuple[float, float] = (0.0, 0.0)
    loss: float = math.inf
    converged: bool = False

    @classmethod
    def start(cls, group: Row) -> "_Fit":
        return cls(
            group.centre,
            group.spread,
            math.log(group.positives / (group.rows - group.positives)),
        )

    @property
    def trial(self) -> tuple[float, float]:
        return self.level + self.step[0], self.tilt + self.step[1]

    def update(self, sums: Row) -> None:
        """Accept the trial point and compute the next Newton step, or halve the step if it overshot."""
        determinant = sums.weight * sums.weight_zz - sums.weight_z**2
        if sums.loss > self.loss * (1 + _LOSS_NOISE) or determinant <= 0:
            self.step = (self.step[0] / 2, self.step[1] / 2)
            return
        (self.level, self.tilt), self.loss = self.trial, sums.loss
        self.step = (
            (sums.weight_zz * sums.residual - sums.weight_z * sums.residual_z)
            / determinant,
            (sums.weight * sums.residual_z - sums.weight_z * sums.residual)
            / determinant,
        )
        self.converged = math.hypot(*self.step) <= _TOLERANCE * (
            1 + math.hypot(self.level, self.tilt)
        )

    def result(self, row_count: int) -> tuple[float, float, float]:
        intercept, slope = self.trial
        return (
            intercept - slope * self.centre / self.spread,
            slope / self.spread,
            self.loss / row_count,
        )


def _summarize_groups(counts: DataFrame) -> DataFrame:
    positive_logit, negative_logit = (
        F.when(F.col(name) > 0, F.col("x")) for name in ("positives", "negatives")
    )
    has_overlap = (F.max(positive_logit) > F.min(negative_logit)) & (
        F.max(negative_logit) > F.min(positive_logit)
    )
    return counts.groupBy("name").agg(
        F.sum(F.col("positives") + F.col("negatives")).alias("rows"),
        F.sum("positives").alias("positives"),
        F.avg("x").alias("centre"),
        F.stddev_pop("x").alias("spread"),
        has_overlap.alias("overlap"),
    )


def _trial_points(spark: SparkSession, fits: dict[str, _Fit]) -> DataFrame:
    rows = [(name, fit.centre, fit.spread, *fit.trial) for name, fit in fits.items()]
    return create_local_table(
        spark,
        rows,
        "name string, centre double, spread double, level double, tilt double",
    )


def _newton_aggregates() -> list[Column]:
    """Return aggregates for the loss, negative gradient and Hessian at a trial point."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    z = (F.col("x") - F.col("centre")) / F.col("spread")
    margin = F.col("level") + F.col("tilt") * z
    residual = positives * sigmoid(-margin) - negatives * sigmoid(margin)
    weight = (positives + negatives) * sigmoid(margin) * sigmoid(-margin)
    return [
        F.sum(positives * log_loss(margin) + negatives * log_loss(-margin)).alias(
            "loss"
        ),
        F.sum(residual).alias("residual"),
        F.sum(residual * z).alias("residual_z"),
        F.sum(weight).alias("weight"),
        F.sum(weight * z).alias("weight_z"),
        F.sum(weight * z * z).alias("weight_zz"),
    ]
