"""Feature encoding for the Gold table: vocabularies, indicator features and feature vectors.

Features are the numeric columns, followed by the one-hot encoded string columns with the first
category of each dropped. Categories are matched exactly and sorted by code point.
"""

import math
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import (
    column_array,
    constant,
    quote_identifier,
    string_array_literal,
)
from riskframe.functions.tokens import feature_position
from riskframe.operators.frames import categorical_columns, numeric_columns
from riskframe.operators.joins import join_lookup
from riskframe.operators.running_totals import add_row_numbers
from riskframe.policy import (
    APPLICANT_KEY,
    LABEL_COL,
    RARE_CATEGORY,
    RARE_CATEGORY_THRESHOLD,
    STRESS_FACTOR,
    STRESSED_FEATURES,
)
from riskframe.runtime import TooLargeError, collect_small, materialize

FEATURES = "features"
NON_FEATURE_COLUMNS = (APPLICANT_KEY, LABEL_COL)
MAX_FEATURES_SETTING = "spark.riskframe.maxFeatures"
_MAX_FEATURES = 1_000_000
_MAX_INLINE_CATEGORIES = 10_000

KeptCategories = Mapping[str, Sequence[str]]


class Feature(NamedTuple):
    """A numeric column, or the indicator for one category of a categorical column."""

    column: str
    category: str | None = None

    @property
    def name(self) -> str:
        return (
            self.column if self.category is None else f"{self.column}_{self.category}"
        )


@dataclass(frozen=True)
class FeatureLayout:
    """The ordered features of a model, fitted once and saved so that downstream jobs encode consistently.

    For columns in ``kept_categories``, any unlisted value, whether rare or unseen, is mapped to ``Other``.
    """

    features: tuple[Feature, ...]
    kept_categories: KeptCategories = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        gold_df: DataFrame,
        max_categories: int | None = None,
        kept_categories: KeptCategories | None = None,
    ) -> Self:
        """Fit a layout on all columns except the key and label. By default, no categories are collapsed."""
        kept_categories = kept_categories or {}
        collapsed_df = gold_df.withColumns(
            {
                column: _replace_rare(column, categories)
                for column, categories in kept_categories.items()
            }
        )
        counts_df = category_counts(
            collapsed_df, categorical_columns(gold_df, NON_FEATURE_COLUMNS)
        )
        return replace(
            cls.from_vocabulary(counts_df, gold_df, max_categories),
            kept_categories=kept_categories,
        )

    @classmethod
    def fit_subsets(
        cls, gold_df: DataFrame, group_col: str, subsets: Sequence[Sequence[int]]
    ) -> list[Self]:
        """Fit one layout per subset of ``group_col`` values in a single scan. ``group_col`` is not a feature."""
        ungrouped_df = gold_df.drop(group_col)
        unpivoted_df = unpivot_categories(
            gold_df, categorical_columns(ungrouped_df, NON_FEATURE_COLUMNS), [group_col]
        ).dropna(subset="category")
        categories_df = materialize(
            unpivoted_df.select(group_col, "column_name", "category").distinct()
        )
        vocabularies = (
            categories_df.filter(F.col(group_col).isin(list(subset)))
            .drop(group_col)
            .distinct()
            for subset in subsets
        )
        return [
            cls.from_vocabulary(vocabulary_df, ungrouped_df)
            for vocabulary_df in vocabularies
        ]

    @classmethod
    def union(cls, layouts: Sequence["FeatureLayout"]) -> Self:
        """Merge layouts and deduplicate their features. All layouts must have the same ``kept_categories``."""
        kept_categories = layouts[0].kept_categories
        if any(layout.kept_categories != kept_categories for layout in layouts):
            raise ValueError(
                "layouts that keep different categories cannot share their features"
            )
        features = {feature for layout in layouts for feature in layout.features}
        sorted_features = sorted(
            features, key=lambda feature: (feature.category is not None, feature)
        )
        return cls(tuple(sorted_features), kept_categories)

    @classmethod
    def from_vocabulary(
        cls,
        vocabulary_df: DataFrame,
        gold_df: DataFrame,
        max_categories: int | None = None,
    ) -> Self:
        """Build a layout from the columns of ``gold_df`` and a saved ``category_vocabulary``."""
        limit = max_categories or max_features(gold_df.sparkSession)
        vocabulary_rows = collect_small(
            vocabulary_df,
            f"categories; raise {MAX_FEATURES_SETTING} or group the rare ones",
            limit,
        )
        features = [
            Feature(name) for name in numeric_columns(gold_df, NON_FEATURE_COLUMNS)
        ]
        for column in categorical_columns(gold_df, NON_FEATURE_COLUMNS):
            categories = sorted(
                row.category for row in vocabulary_rows if row.column_name == column
            )
            features += [Feature(column, category) for category in categories[1:]]
        return cls(tuple(features))

    @classmethod
    def from_names(cls, names: Sequence[str], gold_df: DataFrame) -> Self:
        """Build a layout by resolving feature names against the columns of ``gold_df``."""
        numeric_cols = numeric_columns(gold_df)
        cols_longest_first = sorted(categorical_columns(gold_df), key=len, reverse=True)

        def resolve(name: str) -> Feature:
            if name in numeric_cols:
                return Feature(name)
            for column in cols_longest_first:
                if name.startswith(f"{column}_"):
                    return Feature(column, name.removeprefix(f"{column}_"))
            raise ValueError(f"no column provides the feature {name!r}")

        return cls(tuple(map(resolve, names)))

    @classmethod
    def from_document(cls, document: Mapping) -> Self:
        """Deserialize a layout from the output of ``to_document``, ignoring extra keys."""
        features = tuple(
            Feature(entry["column"], entry["category"])
            for entry in document["features"]
        )
        return cls(features, document.get("kept_categories", {}))

    def to_document(self) -> dict:
        """Return the layout as a JSON-serializable dict."""
        features = [
            {"name": feature.name, **feature._asdict()} for feature in self.features
        ]
        return {"features": features, "kept_categories": dict(self.kept_categories)}

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    @property
    def width(self) -> int:
        return len(self.features)

    def without(self, columns: Collection[str]) -> "FeatureLayout":
        """Return a layout without the features derived from ``columns``."""
        return replace(
            self,
            features=tuple(
                feature for feature in self.features if feature.column not in columns
            ),
        )

    def renamed(self, column_mapping: Mapping[str, str]) -> "FeatureLayout":
        """Return a layout with its source columns renamed according to ``column_mapping``."""
        features = tuple(
            Feature(column_mapping.get(column, column), category)
            for column, category in self.features
        )
        return FeatureLayout(
            features,
            {
                column_mapping.get(name, name): categories
                for name, categories in self.kept_categories.items()
            },
        )

    def positions_in(self, superset_layout: "FeatureLayout") -> list[int]:
        """Return the index of each feature in ``superset_layout``, which must contain all of them."""
        positions = {
            feature: position
            for position, feature in enumerate(superset_layout.features)
        }
        return [positions[feature] for feature in self.features]

    def category(self, column: str) -> Column:
        """Return the category to encode for ``column``, collapsing rare values if configured."""
        categories = self.kept_categories.get(column)
        return (
            F.col(quote_identifier(column))
            if categories is None
            else _replace_rare(column, categories)
        )

    def vector(self) -> Column:
        """Assemble the features into an array of doubles. Numeric nulls are kept; null and unseen categories encode as zeros."""
        groups = groupby(self.features, lambda feature: feature.category is None)
        blocks = [
            (
                _numeric_vector(list(group))
                if is_numeric
                else _indicator_vector(list(group), self.category)
            )
            for is_numeric, group in groups
        ]
        return F.concat(*blocks) if blocks else _numeric_vector([])


def max_features(spark: SparkSession) -> int:
    """Return the session-configurable feature limit, which bounds the memory of per-feature lists held on one machine."""
    return int(spark.conf.get(MAX_FEATURES_SETTING, str(_MAX_FEATURES)))


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot categorical columns into rows of ``column_no``, ``column_name`` and ``category``."""
    exploded_df = df.select(
        *keep,
        F.posexplode(column_array(columns, "string")).alias("column_no", "category"),
    )
    return exploded_df.withColumn(
        "column_name", string_array_literal(columns)[F.col("column_no")]
    )


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``application_count`` for each non-null category of ``columns`` in a single scan."""
    unpivoted_df = unpivot_categories(df, columns).filter(F.col("category").isNotNull())
    return unpivoted_df.groupBy("column_no", "column_name", "category").agg(
        F.count("*").alias("application_count")
    )


def category_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a DataFrame of each column's indexed categories and indicator names, with no cardinality limit."""
    category_no = F.col("row_no").cast("int")
    return add_row_numbers(
        category_counts(df, columns), ["column_no"], "category"
    ).select(
        "column_name",
        "category",
        category_no.alias("category_no"),
        "application_count",
        F.when(category_no > 0, F.concat_ws("_", "column_name", "category")).alias(
            "indicator"
        ),
    )


def feature_matrix(
    gold_df: DataFrame, layout: FeatureLayout, keep: Sequence[str] = NON_FEATURE_COLUMNS
) -> DataFrame:
    """Select the ``keep`` columns and the assembled ``features`` vector."""
    return gold_df.select(*keep, layout.vector().alias(FEATURES))


def vector_to_columns(
    df: DataFrame, names: Sequence[str], vector_col: str = FEATURES
) -> DataFrame:
    """Replace a vector column with one column per name. Out-of-range positions are null."""
    other_cols = (quote_identifier(name) for name in df.columns if name != vector_col)
    return df.selectExpr(
        *other_cols,
        *(
            f"get({vector_col}, {pos}) AS {quote_identifier(name)}"
            for pos, name in enumerate(names)
        ),
    )


def one_hot(
    gold_df: DataFrame, layout: FeatureLayout, keep: Sequence[str] = NON_FEATURE_COLUMNS
) -> DataFrame:
    """Return the feature matrix with one named column per feature, for tools that require a flat table.

    Indicator names that differ only in case are ambiguous unless ``spark.sql.caseSensitive`` is enabled.
    """
    return vector_to_columns(feature_matrix(gold_df, layout, keep), layout.names)


def sparse_feature_entries(
    gold_df: DataFrame, max_categories: int = _MAX_INLINE_CATEGORIES
) -> DataFrame:
    """Return the feature matrix in sparse form: one row per application and null or non-zero feature.

    Vocabularies of up to ``max_categories`` are inlined in the query plan. Larger ones are joined as a lookup table.
    """
    try:
        return _vector_entries(gold_df, FeatureLayout.fit(gold_df, max_categories))
    except TooLargeError:
        numeric_layout = FeatureLayout(
            tuple(
                Feature(name) for name in numeric_columns(gold_df, NON_FEATURE_COLUMNS)
            )
        )
        return _vector_entries(gold_df, numeric_layout).unionByName(
            _joined_indicator_entries(gold_df, numeric_layout.width)
        )


def frequent_categories(
    df: DataFrame, column: str, min_frequency: float = RARE_CATEGORY_THRESHOLD
) -> list[str]:
    """Return the sorted values with a relative frequency of at least ``min_frequency`` (at most ``1 / min_frequency`` values)."""
    min_count = math.ceil(Fraction(str(min_frequency)) * df.count())
    frequent_df = (
        df.select(column)
        .dropna()
        .groupBy(column)
        .count()
        .filter(F.col("count") >= min_count)
    )
    return sorted(
        row[column]
        for row in collect_small(
            frequent_df, "frequent values", math.ceil(1 / min_frequency)
        )
    )


def collapse_rare_categories(
    df: DataFrame,
    column: str,
    into: str,
    min_frequency: float = RARE_CATEGORY_THRESHOLD,
) -> DataFrame:
    """Add ``into``, a copy of ``column`` with values outside ``frequent_categories`` set to ``Other``, and a ``was_rare`` flag."""
    kept_categories = frequent_categories(df, column, min_frequency)
    return df.withColumns(
        {
            into: _replace_rare(column, kept_categories),
            "was_rare": _is_rare(column, kept_categories),
        }
    )


def stress_vector(
    vector: Column,
    feature_names: Sequence[str],
    stressed_features: Collection[str] = STRESSED_FEATURES,
    factor: float = STRESS_FACTOR,
) -> Column:
    """Multiply ``stressed_features`` in the vector by ``factor``. Raises if any is missing from ``feature_names``."""
    slices, offset = [], 0
    for position in sorted(
        {feature_position(feature_names, name) for name in stressed_features}
    ):
        slices += [
            F.slice(vector, offset + 1, position - offset),
            F.array(F.get(vector, position) * factor),
        ]
        offset = position + 1
    return F.concat(*slices, F.slice(vector, offset + 1, len(feature_names) - offset))


def _is_rare(column: str, kept_categories: Sequence[str]) -> Column:
    return F.col(column).isNotNull() & ~F.col(column).isin(list(kept_categories))


def _replace_rare(column: str, kept_categories: Sequence[str]) -> Column:
    return F.when(_is_rare(column, kept_categories), RARE_CATEGORY).otherwise(
        F.col(column)
    )


def _numeric_vector(features: Sequence[Feature]) -> Column:
    return column_array([feature.column for feature in features], "double")


def _indicator_vector(
    features: Sequence[Feature], get_category: Callable[[str], Column]
) -> Column:
    """One-hot encode each column by slicing a zero-padded template so that its single 1 is at the category's index.

    Whole-stage codegen would put all blocks in one method too large for the JVM to compile. Spark excludes
    projections with a lambda from it and compiles the rest as small methods, so one empty block has a no-op lambda.
    """
    blocks = [F.transform(_numeric_vector([]), lambda value: value)]
    for column, group in groupby(features, lambda feature: feature.column):
        size = len(categories := [feature.category for feature in group])
        template = constant([0.0] * (size - 1) + [1.0] + [0.0] * size, "array<double>")
        category_pos = F.coalesce(
            F.array_position(
                string_array_literal(categories), get_category(column)
            ).cast("int"),
            F.lit(0),
        )
        blocks.append(F.slice(template, size + 1 - category_pos, size))
    return F.concat(*blocks)


def _vector_entries(gold_df: DataFrame, layout: FeatureLayout) -> DataFrame:
    # With a non-outer explode, Spark would evaluate every vector a second time to check that it is not empty.
    exploded_features = F.posexplode_outer(FEATURES).alias(
        "feature_pos", "feature_value"
    )
    entries_df = (
        feature_matrix(gold_df, layout)
        .select(*NON_FEATURE_COLUMNS, exploded_features)
        .dropna(subset="feature_pos")
    )
    feature_name = string_array_literal(layout.names)[F.col("feature_pos")]
    return entries_df.filter(~F.col("feature_value").eqNullSafe(0.0)).select(
        APPLICANT_KEY,
        "feature_pos",
        feature_name.alias("feature"),
        "feature_value",
        LABEL_COL,
    )


def _joined_indicator_entries(gold_df: DataFrame, start_position: int) -> DataFrame:
    columns = categorical_columns(gold_df, NON_FEATURE_COLUMNS)
    sort_key = F.struct(
        F.array_position(string_array_literal(columns), F.col("column_name")),
        "category_no",
    )
    indicators_df = (
        category_vocabulary(gold_df, columns)
        .dropna(subset="indicator")
        .withColumn("order", sort_key)
    )
    positions_df = add_row_numbers(indicators_df, [], "order").select(
        "column_name",
        "category",
        (start_position + F.col("row_no")).cast("int").alias("feature_pos"),
        F.col("indicator").alias("feature"),
    )
    matched_df = join_lookup(
        unpivot_categories(gold_df, columns, NON_FEATURE_COLUMNS),
        positions_df,
        ["column_name", "category"],
        "inner",
    )
    return matched_df.select(
        APPLICANT_KEY,
        "feature_pos",
        "feature",
        F.lit(1.0).alias("feature_value"),
        LABEL_COL,
    )
