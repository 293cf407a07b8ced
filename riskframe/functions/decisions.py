"""Decision rules for probabilities and statistics. All rules operate on unrounded values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.policy import DECISION_THRESHOLD, DRIFT_Z_SCORE, MATCH_TOLERANCE


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-margin))


def log_loss(margin: Column) -> Column:
    """Compute a numerically stable ``-ln(sigmoid(margin))``, finite even if the probability would underflow."""
    return F.greatest(-margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))


def predicted_class(
    probability: Column, threshold: float = DECISION_THRESHOLD
) -> Column:
    """Return 1 if the probability is at or above the threshold, and 0 if it is below."""
    return (probability >= threshold).cast("int")


def risk_level(probability: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """Return ``high`` at or above the threshold, ``low`` below it, and null for a null probability."""
    return F.when(probability >= threshold, "high").when(probability < threshold, "low")


def scores_match(
    left: Column, right: Column, tolerance: float = MATCH_TOLERANCE
) -> Column:
    """Check whether two probabilities differ by strictly less than the tolerance."""
    return F.abs(left - right) < tolerance


def z_score(current: Column, mean: Column, std_dev: Column) -> Column:
    """Compute the absolute z-score against the baseline, without scaling by sample size."""
    return F.try_divide(F.abs(current - mean), std_dev)


def has_drifted(z: Column, threshold: float = DRIFT_Z_SCORE) -> Column:
    """Check whether a z-score is strictly above the threshold; return false if it is null."""
    return F.coalesce(z > threshold, F.lit(False))


def round_report(value: Column, scale: int) -> Column:
    """Round a value for reporting, using half-even rounding on its decimal representation."""
    return F.bround(value, scale)
