"""Parse bureau deliveries (raw lines of CSV files with varying schemas) and upsert them into the credit history.

Input rows have ``file_path``, ``line_no`` (1 is the header), ``delivered_at`` and ``line``. Fields are never quoted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.tokens import (
    is_missing,
    parse_integer_token,
    parse_number_token,
)
from riskframe.operators.frames import with_columns_evaluated_once
from riskframe.operators.joins import join_lookup, filter_by_keys
from riskframe.policy import APPLICANT_KEY, CREDIT_KEY
from riskframe.runtime import materialize
from riskframe.schemas import BUREAU_CREDITS

# Source delivery of a stored credit. Its sort order determines precedence between deliveries; null for the base history.
DELIVERY_COL = "_delivery"
DELIVERY_TYPE = "struct<delivered_at: timestamp, file_path: string, line_no: bigint>"
_TYPE_WIDENING_ORDER = ["int", "bigint", "double", "string"]


def parse_feed(lines_df: DataFrame) -> DataFrame:
    """Parse each data line into typed credit columns, or set ``reject_reason`` if it is invalid.

    Fields are mapped case-insensitively using each file's header. Unknown columns are ignored and
    missing columns are null.
    """
    header_names = F.split(F.lower("line"), ",")
    layouts_df = lines_df.filter(F.col("line_no") == 1).select(
        "file_path",
        F.size(header_names).alias("width"),
        *(
            (F.array_position(header_names, name) - 1).cast("int").alias(f"{name}_at")
            for name in BUREAU_CREDITS
        ),
    )
    data_lines_df = join_lookup(
        lines_df.filter(F.col("line_no") > 1),
        materialize(layouts_df),
        ["file_path"],
        "left",
    )

    raw_cols = {
        f"{name}_text": F.get("fields", F.col(f"{name}_at")) for name in BUREAU_CREDITS
    }
    typed_cols = {
        name: _cast_token(F.col(f"{name}_text"), data_type)
        for name, data_type in BUREAU_CREDITS.items()
    }
    parsed_df = with_columns_evaluated_once(
        with_columns_evaluated_once(
            data_lines_df.withColumn("fields", F.split("line", ",")), **raw_cols
        ),
        **typed_cols,
    )

    numeric_cols = [
        name for name, data_type in BUREAU_CREDITS.items() if data_type != "string"
    ]
    has_parse_error = F.greatest(
        *(
            F.col(name).isNull() & ~is_missing(F.col(f"{name}_text"))
            for name in numeric_cols
        )
    )
    reject_reason = (
        F.when(~F.size("fields").eqNullSafe(F.col("width")), "field_count")
        .when(has_parse_error, "bad_value")
        .when(F.col(APPLICANT_KEY).isNull() | F.col(CREDIT_KEY).isNull(), "no_key")
    )
    is_accepted = F.col("reject_reason").isNull()
    return with_columns_evaluated_once(parsed_df, reject_reason=reject_reason).select(
        *lines_df.columns,
        "reject_reason",
        *(F.when(is_accepted, F.col(name)).alias(name) for name in BUREAU_CREDITS),
    )


def filter_accepted_credits(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted rows from ``parse_feed``, without their raw text."""
    return parsed_df.filter(F.col("reject_reason").isNull()).drop(
        "line", "reject_reason"
    )


def infer_feed_schema(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, per file and header field.

    Data lines are aggregated by field count before they are joined to the headers. The join excludes lines
    whose field count differs from the header's, and involves only a few rows for even the largest file.
    """

    def explode_fields(df: DataFrame) -> DataFrame:
        split_df = df.select("file_path", F.split("line", ",").alias("fields"))
        with_width_df = split_df.withColumn("width", F.size("fields"))
        return with_width_df.select(
            "file_path",
            "width",
            F.posexplode_outer("fields").alias("field_pos", "token"),
        )

    token = F.col("token")
    type_rank = (
        F.when(parse_integer_token(token, "int").isNotNull(), 0)
        .when(parse_integer_token(token, "bigint").isNotNull(), 1)
        .when(parse_number_token(token).isNotNull(), 2)
        .when(~is_missing(token), 3)
    )
    join_keys = ["file_path", "width", "field_pos"]
    field_stats_df = (
        explode_fields(lines_df.filter(F.col("line_no") > 1))
        .withColumn("type_no", type_rank)
        .groupBy(*join_keys)
        .agg(F.max("type_no").alias("widest"), F.count("type_no").alias("value_count"))
    )
    return (
        explode_fields(lines_df.filter(F.col("line_no") == 1))
        .join(field_stats_df, join_keys, "left")
        .select(
            "file_path",
            "field_pos",
            F.lower(token).alias("column_name"),
            F.coalesce(
                F.get(F.lit(_TYPE_WIDENING_ORDER), F.col("widest")), F.lit("string")
            ).alias("inferred_type"),
            F.coalesce("value_count", F.lit(0)).alias("value_count"),
        )
    )


def get_latest_corrections(accepted_df: DataFrame) -> DataFrame:
    """Return the latest delivered version of each credit. Partial aggregation reduces hot keys before the shuffle."""
    delivery = F.struct("delivered_at", "file_path", "line_no").cast(DELIVERY_TYPE)
    latest_record = F.max_by(
        F.struct(*BUREAU_CREDITS, delivery.alias(DELIVERY_COL)), delivery
    )
    return (
        accepted_df.groupBy(CREDIT_KEY)
        .agg(latest_record.alias("credit"))
        .select("credit.*")
    )


def get_replaced_credits(credits_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    """Return the rows of ``credits_df`` that are superseded by a correction."""
    return filter_by_keys(credits_df, corrections_df.select(CREDIT_KEY))


def apply_corrections(credits_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    """Upsert corrections into ``credits_df``: each replaces all rows with its credit ID, and new IDs are inserted."""
    return join_lookup(
        credits_df, corrections_df.select(CREDIT_KEY), [CREDIT_KEY], "left_anti"
    ).unionByName(corrections_df)


def filter_newer_corrections(
    corrections_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return the corrections delivered after their credit's rows in ``stored_df``, with an ``origin`` column.

    ``origin`` is ``updated`` or ``inserted``. A credit first added by a delivery remains ``inserted``.
    """
    stored_versions_df = stored_df.groupBy(CREDIT_KEY).agg(
        F.max(DELIVERY_COL).alias("stored_delivery"),
        F.bool_or(F.col("origin") != "inserted").alias("in_base"),
    )
    return (
        corrections_df.join(stored_versions_df, CREDIT_KEY, "left")
        .filter(
            F.isnull("stored_delivery")
            | (F.col(DELIVERY_COL) > F.col("stored_delivery"))
        )
        .select(
            *corrections_df.columns,
            F.when(F.col("in_base"), "updated").otherwise("inserted").alias("origin"),
        )
    )


def _cast_token(token: Column, data_type: str) -> Column:
    if data_type == "string":
        return F.when(token != "", token)
    return (
        parse_number_token(token)
        if data_type == "double"
        else parse_integer_token(token, data_type)
    )
