"""Registered models and batch scoring of portfolios."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import total
from riskframe.functions.decisions import risk_level
from riskframe.operators import ensembles
from riskframe.operators.cleaning import FillValues
from riskframe.operators.encoding import (
    FEATURES,
    FeatureLayout,
    KeptCategories,
    stress_vector,
)
from riskframe.operators.history import build_gold, build_silver
from riskframe.policy import APPLICANT_KEY, LABEL_COL, PROBABILITY_COL, REQUEST_WIDTH
from riskframe.runtime import limit_arrow_batch_size


@dataclass(frozen=True)
class StoredModel:
    """A registered model. If ``features`` is None, the model uses the baseline's feature list."""

    version: int
    name: str
    ensemble: ensembles.Ensemble
    fills: FillValues
    features: Sequence[str] | None = None
    kept_categories: KeptCategories = field(default_factory=dict)

    @property
    def width(self) -> int:
        """The number of features in a valid request."""
        return REQUEST_WIDTH if self.features is None else len(self.features)

    def required_fills(self) -> FillValues:
        """Return the imputation values needed to score raw applications. Raise if an external model has none."""
        if all(fill_value is None for fill_value in self.fills.values()):
            raise ValueError(
                f"model {self.name!r} was registered without fills, so it cannot take raw applications"
            )
        return self.fills

    def reading(self, feature_names: Sequence[str]) -> "StoredModel":
        """Return a copy of the model aligned to ``feature_names``. Unlisted features are treated as missing.

        For an indicator, missing is equivalent to 0: trees trained by this package send both down the same branch.
        """
        if self.features is None:
            return replace(self, features=feature_names)
        positions = {name: position for position, name in enumerate(feature_names)}
        reindexed_ensemble = self.ensemble.renumbered(
            [positions.get(name) for name in self.features]
        )
        return replace(self, ensemble=reindexed_ensemble, features=feature_names)

    def probability(self, vector: Column) -> Column:
        """Return the probability of default for a feature vector, or null for a null vector."""
        return ensembles.probability(vector, self.ensemble)


def score_applications(
    applications_df: DataFrame, credits_df: DataFrame, model: StoredModel
) -> DataFrame:
    """Return Gold with ``features``, probability and risk level, using the model's fill values and feature order."""
    if model.features is None:
        raise ValueError(
            f"model {model.name!r} has no feature list; give it the baseline's with reading()"
        )
    limit_arrow_batch_size(applications_df.sparkSession)
    gold_df = build_gold(
        *build_silver(applications_df, credits_df, model.required_fills())
    )
    layout = replace(
        FeatureLayout.from_names(model.features, gold_df),
        kept_categories=model.kept_categories,
    )
    return (
        gold_df.withColumn(FEATURES, layout.vector())
        .withColumn(PROBABILITY_COL, model.probability(F.col(FEATURES)))
        .withColumn("risk_level", risk_level(F.col(PROBABILITY_COL)))
    )


def compare_scores(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return each application's two probabilities and its ``level_change``: ``to_high``, ``to_low`` or ``none``."""
    old_level = risk_level(F.col("probability_before"))
    new_level = risk_level(F.col("probability_after"))
    return (
        before_df.select(
            APPLICANT_KEY, F.col(PROBABILITY_COL).alias("probability_before")
        )
        .join(
            after_df.select(
                APPLICANT_KEY, F.col(PROBABILITY_COL).alias("probability_after")
            ),
            APPLICANT_KEY,
        )
        .withColumn(
            "level_change",
            F.when(old_level == new_level, "none").otherwise(
                F.concat(F.lit("to_"), new_level)
            ),
        )
    )


def aggregate_portfolio_risk(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate predicted risk, observed default rate and credit exposure per group of scored applications."""
    is_high_risk = F.col("risk_level") == "high"
    return scored_df.groupBy(*group_cols).agg(
        F.count("*").alias("application_count"),
        F.count_if(is_high_risk).alias("high_count"),
        F.avg(PROBABILITY_COL).alias("mean_probability"),
        F.avg(LABEL_COL).alias("default_rate"),
        total("amt_credit").alias("credit_total"),
        total(F.when(is_high_risk, F.col("amt_credit"))).alias("high_credit_total"),
    )


def build_review_queue(
    scored_df: DataFrame, group_cols: Sequence[str], top_n: int
) -> DataFrame:
    """Return the ``top_n`` high-risk applications per group, ranked by descending probability in ``queue_no``.

    Spark applies the limit in every task before the shuffle, so skewed groups are not a problem.
    """
    window = Window.partitionBy(*group_cols).orderBy(
        F.desc(PROBABILITY_COL), APPLICANT_KEY
    )
    ranked_df = scored_df.filter(F.col("risk_level") == "high").withColumn(
        "queue_no", F.row_number().over(window)
    )
    return ranked_df.filter(F.col("queue_no") <= top_n)


def aggregate_risk_migration(
    scored_df: DataFrame, from_col: str, to_col: str, *aggregates: Column
) -> DataFrame:
    """Group by the risk levels of two probability columns and compute ``aggregates`` and mean probabilities."""
    return scored_df.groupBy(
        *(risk_level(F.col(name)).alias(f"{name}_level") for name in (from_col, to_col))
    ).agg(
        *aggregates, *(F.avg(name).alias(f"{name}_mean") for name in (from_col, to_col))
    )


def compute_stress_migration(scored_df: DataFrame, model: StoredModel) -> DataFrame:
    """Compute risk level migration under the stress scenario for the output of ``score_applications``."""
    stressed_probability = model.probability(
        stress_vector(F.col(FEATURES), model.features)
    )
    comparison_df = scored_df.select(
        F.col(PROBABILITY_COL).alias("base"), stressed_probability.alias("stressed")
    )
    return aggregate_risk_migration(
        comparison_df, "base", "stressed", F.count("*").alias("application_count")
    )
