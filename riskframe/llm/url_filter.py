"""URL filtering with native DataFrame functions: explicit rules first, then boosted trees on lexical features."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import safe_ratio
from riskframe.llm.steps import Stored, hash_sample, store, unwrap_rows, wrap_rows

ALLOW, BLOCK = "allow", "block"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_SUFFIXES = ("host_suffix", "file_suffix")
_PRIOR_URLS = 20


class Rule(NamedTuple):
    """An allow or block rule that matches a host and its subdomains when the URL path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees as SQL expressions that sum to the log-odds of blocking, plus the suffix statistics they use."""

    trees: tuple[str, ...]
    block_rate: float
    suffix_statistics: tuple[Stored, ...]

    def with_features(self, parsed_urls: DataFrame) -> DataFrame:
        """Add all features from the ``url_parts`` columns. Unseen suffixes fall back to the overall block rate."""
        features = parsed_urls.withColumns(lexical_features())
        for suffix, statistics in zip(_SUFFIXES, self.suffix_statistics):
            defaults = {f"{suffix}_rate": self.block_rate, f"{suffix}_urls": 0}
            features = statistics.lookup(features, [suffix], "left").fillna(defaults)
        return features

    def probability(self) -> Column:
        """Return the block probability from the feature columns, or the overall block rate if there are no trees."""
        if not self.trees:
            return F.lit(self.block_rate)
        return 1 / (1 + F.exp(-sum(map(F.expr, self.trees))))


def url_parts(url: Column) -> dict[str, Column]:
    """Parse the components after the first ``://``, ASCII-lowercasing the host. All are empty if null or no ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _URL_PARTS_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )
    path = F.regexp_extract(url, _URL_PARTS_PATTERN, 2)
    return {
        "url": url,
        "host": host,
        "path": path,
        "query": F.regexp_extract(url, _URL_PARTS_PATTERN, 3),
        "host_suffix": F.regexp_extract(host, r"\.([a-z-]{1,24})(?::\d+)?$", 1),
        "file_suffix": F.lower(F.regexp_extract(path, r"\.(\w{1,8})$", 1)),
    }


def lexical_features() -> dict[str, Column]:
    """Return the feature expressions that depend only on the ``url_parts`` columns."""

    def count_matches(column: str, pattern: str) -> Column:
        return F.regexp_count(column, F.lit(pattern))

    return {
        "url_length": F.length("url"),
        "host_length": F.length("host"),
        "query_length": F.length("query"),
        "host_depth": count_matches("host", r"[^.]+"),
        "path_depth": count_matches("path", r"[^/]+"),
        "parameters": count_matches("query", r"[^&]+"),
        "valued_parameters": count_matches("query", r"=[^&]+"),
        "host_hyphens": count_matches("host", "-"),
        "digit_ratio": safe_ratio(count_matches("url", "[0-9]"), F.length("url")),
        "host_digit_ratio": safe_ratio(
            count_matches("host", "[0-9]"), F.length("host")
        ),
        "url_entropy": entropy(F.col("url")),
        "host_entropy": entropy(F.col("host")),
    }


def entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of ``text``, in bits."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        frequency = 1 - F.length(F.replace(text, character)) / F.length(text)
        return acc - frequency * F.log2(frequency)

    return F.aggregate(
        F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0)),
        F.lit(0.0),
        add_entropy_term,
    )


def fit_url_model(
    labelled_urls: DataFrame,
    num_trees: int = 20,
    max_depth: int = 4,
    max_rows: int = 100_000,
) -> UrlModel:
    """Train a URL classifier on a DataFrame with a ``url`` column and a boolean or 0/1 ``blocked`` label.

    Rows with nulls are dropped and the rest deduplicated. Suffix statistics use all remaining rows; the
    trees use a sample of at most ``max_rows``. Single-class input always predicts that class, and empty input 0.
    """
    examples = (
        labelled_urls.select("url", F.col("blocked").cast("double").alias("label"))
        .dropna()
        .distinct()
    )
    examples = store(examples).table
    block_rate = examples.agg(F.avg("label")).first()[0] or 0.0
    parsed_urls = examples.withColumns(url_parts(F.col("url")))
    smoothed_rate = (F.sum("label") + _PRIOR_URLS * block_rate) / (
        F.count("*") + _PRIOR_URLS
    )
    statistics = tuple(
        store(
            parsed_urls.groupBy(suffix).agg(
                smoothed_rate.alias(f"{suffix}_rate"),
                F.count("*").alias(f"{suffix}_urls"),
            )
        )
        for suffix in _SUFFIXES
    )
    constant_model = UrlModel((), block_rate, statistics)
    if block_rate in (0, 1):
        return constant_model

    feature_cols = [
        *lexical_features(),
        *(f"{suffix}_{stat}" for suffix in _SUFFIXES for stat in ("rate", "urls")),
    ]
    sample = constant_model.with_features(
        hash_sample(examples, max_rows).withColumns(url_parts(F.col("url")))
    )
    sample = store(sample.select("label", *feature_cols)).table
    train_df = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        sample
    )
    gbt_model = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.2,
        minInstancesPerNode=3,
        seed=0,
    ).fit(train_df)
    # MLlib's margin is half the log-odds.
    expressions = (
        f"{2 * weight!r}D * ({_tree_to_sql(iter(tree.toDebugString.splitlines()[1:]), feature_cols)})"
        for tree, weight in zip(gbt_model.trees, gbt_model.treeWeights)
    )
    return UrlModel(tuple(expressions), block_rate, statistics)


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each row's ``url``, adding ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The longest matching rule applies, with block rules taking precedence in a tie. If none matches, ``rule`` is null
    and the model blocks at or above ``threshold``. A null URL is treated as empty and matches no rule. All rows are
    kept and classified independently, regardless of URL length or duplicates. Empty input gives an empty result.
    """
    features = model.with_features(wrap_rows(pages, **url_parts(F.col("url"))))
    scored = features.withColumns(
        {"fitting": _match_rule(rules), "probability": model.probability()}
    )
    model_verdict = F.when(F.col("probability") >= threshold, BLOCK).otherwise(ALLOW)
    return unwrap_rows(
        scored,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("fitting.rule"),
        verdict=F.coalesce("fitting.verdict", model_verdict),
        block_probability=F.col("probability"),
    )


def _match_rule(rules: Sequence[Rule]) -> Column:
    host, path = F.col("host"), F.col("path")
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (
                -len(rule.host + rule.path),
                rule.verdict != BLOCK,
                rule.host,
            ),
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _tree_to_sql(lines: Iterator[str], feature_cols: Sequence[str]) -> str:
    """Convert the ``If``/``Else`` lines of an MLlib tree's debug string to nested SQL ``if`` expressions."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return line.removeprefix("Predict: ") + "D"
    feature_idx, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines, feature_cols)
    next(lines)
    return f"if({feature_cols[int(feature_idx)]} <= {threshold}D, {left_sql}, {_tree_to_sql(lines, feature_cols)})"
