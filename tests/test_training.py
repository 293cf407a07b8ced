"""Tests for model training, persistence, export, registration and comparison experiments."""

import json
import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from riskframe.functions.tokens import vector_to_payload
from riskframe.operators.cleaning import column_medians
from riskframe.operators.encoding import stress_vector
from riskframe.operators.scoring import StoredModel, score_applications
from riskframe.plans.features_sql import ORGANIZATION_GROUPS
from riskframe.plans.layers import build_gold_table
from riskframe.policy import PROBABILITY_COL
from riskframe.sources import models
from riskframe.sources.tables import read_table
from tests.support import parse_utc, rows, table


def with_learnable_target(applications_df):
    """Set a synthetic target that even a few trees can learn well enough to pass the quality gate."""
    return applications_df.withColumn(
        "target", F.when(F.col("ext_source_2") < 0.4, 1).otherwise(0)
    )


def compute_rank_auc(scores_df):
    scores_pdf = scores_df.select("target", PROBABILITY_COL).toPandas()
    default_count = scores_pdf.target.sum()
    u_statistic = (
        scores_pdf[PROBABILITY_COL].rank()[scores_pdf.target == 1].sum()
        - default_count * (default_count + 1) / 2
    )
    return u_statistic / (default_count * (len(scores_pdf) - default_count))


def test_load_model_rejects_partially_saved_model(spark, tmp_path):
    # The truncated JSON is synthetic.
    (tmp_path / "fitted.json").write_text('{"medians": {')
    with pytest.raises(models.ModelNotFoundError):
        models.load_model(spark, str(tmp_path))
