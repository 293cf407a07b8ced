"""Feature engineering plans that turn the Gold table into model training matrices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import total
from riskframe.functions.tokens import feature_position
from riskframe.jobs.training import TrainingRun
from riskframe.operators import encoding, splitting
from riskframe.operators.baselines import compare_categories
from riskframe.operators.cleaning import clean_applications
from riskframe.operators.encoding import FEATURES
from riskframe.operators.frames import categorical_columns, union_with_source_name
from riskframe.operators.splitting import SPLIT
from riskframe.plans.layers import build_gold_table, create_lake_with_gold
from riskframe.policy import APPLICANT_KEY, LABEL_COL
from riskframe.runtime import workspace
from riskframe.sources.baseline import read_stored_baseline
from riskframe.sources.layers import write_layer
from riskframe.sources.tables import read_table


def collapse_rare_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's organization type and group, collapsing types below 1 percent into ``Other``."""
    organizations_df = read_table(spark, data_dir, "applications").select(
        APPLICANT_KEY, "organization_type"
    )
    return encoding.collapse_rare_categories(
        organizations_df, "organization_type", into="organization_group"
    )


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the sorted categories and one-hot indicator names for each cleaned categorical column."""
    categorical_df = _clean_categories(spark, data_dir)
    return write_layer(
        encoding.category_vocabulary(categorical_df, categorical_df.columns),
        workspace(spark, "vocabulary"),
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories with no indicator in the stored baseline, and indicators that no application uses."""
    categorical_df = _clean_categories(spark, data_dir)
    indicators_df = read_stored_baseline(spark, data_dir).filter(
        F.col("inferred_type") == "String"
    )
    return compare_categories(categorical_df, indicators_df, categorical_df.columns)


def encode_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the Gold table as a sparse matrix, with one row per application and null or nonzero feature."""
    return encoding.sparse_feature_entries(build_gold_table(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 train/test split of the applications, stratified to preserve the default rate."""
    return splitting.stratified_split(
        read_table(spark, data_dir, "applications").select(APPLICANT_KEY, LABEL_COL)
    )


def preprocess_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the headerless train and test matrices, then read them back and summarize them by split and label."""
    run = TrainingRun(
        spark, create_lake_with_gold(spark, data_dir, "preprocess").root, "initial"
    )
    run.preprocess()
    credit_amount = F.get(FEATURES, feature_position(run.layout().names, "amt_credit"))
    return (
        union_with_source_name(
            SPLIT, train=run.matrix("train"), test=run.matrix("test")
        )
        .groupBy(SPLIT, LABEL_COL)
        .agg(
            F.count("*").alias("row_count"),
            F.max(F.size(FEATURES) + 1).alias("field_count"),
            total(credit_amount).alias("amt_credit_total"),
        )
    )


def _clean_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned_df = clean_applications(
        read_table(spark, data_dir, "applications"), medians={}
    )
    return cleaned_df.select(*categorical_columns(cleaned_df))
