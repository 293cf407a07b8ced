"""Document quality classification with co-training (Blum and Mitchell, "Combining labeled and unlabeled data", 1998).

One logistic model uses text content features and another uses page metadata. In each round, each model
pseudo-labels its highest-confidence unlabelled documents as training data for the other. Held-out labelled
documents are used to calibrate both models and to fit their weights in the combined score.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import safe_ratio
from riskframe.llm.linear import LinearModel, fit_logistic, sample_labelled_documents
from riskframe.llm.ragged import Ragged, hash_strings, shingle_hashes, split_words
from riskframe.llm.steps import store, unwrap_rows, wrap_rows
from riskframe.llm.tasks import make_text_udf, sanitize_text
from riskframe.operators.frames import union_parts
from riskframe.runtime import create_local_table, collect_small_arrow

VIEWS = ("content", "metadata")
_WORD_PATTERNS = {
    "letters only": r"^\pL+$",
    "capitalised": r"^\p{Lu}\p{Ll}",
    "shouted": r"\p{Lu}{2}",
    "without letters": r"^\PL+$",
    "with digits": r"\pN",
    "ending a sentence": r"\pL[.!?]$",
    "ending a clause": r"\pL[,;:]$",
    "with symbols": r"[^\pL\pM\pN.,;:!?'\"()-]",
    "with a run of marks": r"[^\pL\pM\pN]{2}",
    "short": r"^.{1,3}$",
    "long": r"^.{14}",
}
_REPEAT_NGRAM_SIZES = (1, 3, 8)
_WORD_BINS = 32
_SOURCE_BINS, _LANGUAGE_BINS = 32, 8
_HOLDOUT_MODULUS = 4
_PSEUDO_LABEL_WEIGHT = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view models, the model that combines them, and the pseudo-label count each view received."""

    views: dict[str, LinearModel]
    combination: LinearModel
    pseudo_labels: dict[str, int]


def content_features(texts: pa.Array) -> pa.ListArray:
    """Extract word-pattern ratios, repeated n-gram ratios, hashed word frequencies and word-count features."""
    vocabulary, words = split_words(texts)
    word_counts = np.maximum(words.lengths, 1)
    hashes = hash_strings(pc.utf8_lower(vocabulary))
    masks = (
        pc.match_substring_regex(vocabulary, pattern).to_numpy(False)
        for pattern in _WORD_PATTERNS.values()
    )
    ratios = [words.sums(mask[words.values]) / word_counts for mask in masks]
    for ngram_size in _REPEAT_NGRAM_SIZES:
        ngrams = shingle_hashes(Ragged(hashes[words.values], words.offsets), ngram_size)
        ratios.append((ngrams.lengths - ngrams.distinct_counts()) / word_counts)
    bin_indices = (
        words.owners * _WORD_BINS
        + (hashes % np.uint64(_WORD_BINS)).astype(np.int64)[words.values]
    )
    bin_freqs = (
        np.bincount(bin_indices, minlength=len(texts) * _WORD_BINS).reshape(
            -1, _WORD_BINS
        )
        / word_counts[:, None]
    )
    features = np.column_stack(
        [*ratios, bin_freqs, np.log(word_counts) / 10, 1 / np.sqrt(word_counts)]
    ).astype(np.float32)
    return Ragged(
        features.ravel(), np.arange(len(texts) + 1) * features.shape[1]
    ).to_lists()


def metadata_features() -> Column:
    """Build features from the page's source, language, recorded size and line layout, without using its words."""
    text = sanitize_text()
    line_count = F.size(F.split(text, "\n"))
    char_count = F.greatest(F.col("n_chars"), F.lit(0))
    log_sizes = [
        F.log1p(size) / 10
        for size in (
            char_count,
            line_count,
            safe_ratio(F.octet_length(text), line_count),
        )
    ]
    null_flags = [
        F.isnull(name).cast("double") for name in ("source", "lang", "n_chars")
    ]

    def one_hot(name: str, num_bins: int) -> Column:
        bin_index = F.pmod(F.xxhash64(name), F.lit(num_bins)).cast("int")
        zeros = F.array_repeat(F.lit(0.0), num_bins - 1)
        return F.array_insert(zeros, bin_index + 1, 1.0)

    numeric_features = F.array(
        *log_sizes, *(log_size * log_size for log_size in log_sizes), *null_flags
    )
    return F.concat(
        numeric_features,
        one_hot("source", _SOURCE_BINS),
        one_hot("lang", _LANGUAGE_BINS),
    ).cast("array<float>")


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    rounds: int = 3,
    per_round: int = 1_000,
    min_confidence: float = 0.9,
    max_rows: int = 20_000,
    ridge: float = 0.03,
) -> QualityModel:
    """Train on ``docs`` (doc_id, text, lang, source, n_chars) and ``labels`` (doc_id, quality 0/1) for a subset.

    At most ``max_rows`` labelled documents are used; the rest are candidates for pseudo-labelling. In each round,
    each view selects its ``per_round`` most confident predictions, stratified by class, whose calibrated
    probability is at least ``min_confidence``. Ties go to the smaller id. Without labels, every score is 0.5.
    """
    features = store(
        docs.select(
            "doc_id",
            *(
                column.alias(name)
                for name, column in _build_feature_views(docs).items()
            ),
        )
    ).table
    labelled = sample_labelled_documents(features, labels, ["quality"], max_rows)
    held_out = (
        F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(_HOLDOUT_MODULUS)) == 0
    )
    labelled = labelled.select(
        "doc_id", *VIEWS, F.col("labels")[0].alias("label"), held_out.alias("held_out")
    )
    labelled = collect_small_arrow(labelled, "labelled documents", max_rows).sort_by(
        "doc_id"
    )
    if not labelled.num_rows:
        neutral_model = LinearModel(np.zeros(0), 0.0)
        return QualityModel(
            dict.fromkeys(VIEWS, neutral_model), neutral_model, dict.fromkeys(VIEWS, 0)
        )

    num_positives = round(per_round * pc.mean(labelled["label"]).as_py())
    pseudo_labels: dict[str, list[pa.Table]] = {view: [] for view in VIEWS}
    labelled_ids = set(labelled["doc_id"].to_pylist())
    models = {view: _fit_view(view, labelled, [], ridge) for view in VIEWS}
    for _ in range(rounds):
        labelled_ids_df = create_local_table(
            docs.sparkSession, ((doc_id,) for doc_id in labelled_ids), "doc_id long"
        )
        unlabelled = features.filter(F.isnotnull("doc_id")).join(
            F.broadcast(labelled_ids_df), "doc_id", "left_anti"
        )
        new_labels = [
            _select_pseudo_labels(
                unlabelled, view, models[view], label, count, min_confidence
            )
            for view in VIEWS
            for label, count in ((1, num_positives), (0, per_round - num_positives))
        ]
        new_labels = collect_small_arrow(
            union_parts(*new_labels), "pseudo-labels", len(VIEWS) * per_round
        ).sort_by("doc_id")
        if not new_labels.num_rows:
            break
        labelled_ids.update(new_labels["doc_id"].to_pylist())
        for view in VIEWS:
            pseudo_labels[view].append(
                new_labels.filter(pc.not_equal(new_labels["teacher"], view))
            )
            models[view] = _fit_view(view, labelled, pseudo_labels[view], ridge)

    margins = np.column_stack(
        [models[view].margins(_to_matrix([labelled], view)) for view in VIEWS]
    )
    pseudo_label_counts = {
        view: sum(table.num_rows for table in tables)
        for view, tables in pseudo_labels.items()
    }
    return QualityModel(models, _fit_held_out(margins, labelled), pseudo_label_counts)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``content_score``, ``metadata_score``, the combined ``quality_score`` and a ``keep`` flag to each row.

    Scores are probabilities of good quality; ``keep`` is true when ``quality_score >= threshold``. Texts are not
    truncated. Null text is treated as empty and null metadata as missing. Rows are scored independently without a
    shuffle, so duplicates get identical scores and empty input produces an empty result.
    """
    features = wrap_rows(docs, **_build_feature_views(docs)).select(
        "row", F.inline(F.array(F.struct(*VIEWS)))
    )
    margins = features.select(
        "row", *(_margin(model.views[view], view).alias(view) for view in VIEWS)
    )
    combined_score = _probability(
        _margin(model.combination, f"array({', '.join(VIEWS)})")
    )
    view_scores = {f"{view}_score": _probability(F.col(view)) for view in VIEWS}
    return unwrap_rows(
        margins,
        **view_scores,
        quality_score=combined_score,
        keep=combined_score >= threshold,
    )


def _build_feature_views(docs: DataFrame) -> dict[str, Column]:
    content_udf = make_text_udf(docs.sparkSession, content_features, "array<float>")
    return {"content": content_udf("text"), "metadata": metadata_features()}


def _fit_view(
    view: str, labelled: pa.Table, pseudo_labels: list[pa.Table], ridge: float
) -> LinearModel:
    """Fit on the training labels and the other view's pseudo-labels, then apply Platt scaling on the held-out set."""
    features = _to_matrix([labelled, *pseudo_labels], view)
    targets = np.concatenate(
        [table["label"].to_numpy() for table in (labelled, *pseudo_labels)]
    )
    sample_weights = np.full(len(targets), _PSEUDO_LABEL_WEIGHT)
    sample_weights[: labelled.num_rows] = ~labelled["held_out"].to_numpy()
    base_model = fit_logistic(features, targets, sample_weights, ridge)
    calibrator = _fit_held_out(
        base_model.margins(features[: labelled.num_rows])[:, None], labelled
    )
    return LinearModel(
        base_model.weights * calibrator.weights[0],
        base_model.bias * calibrator.weights[0] + calibrator.bias,
    )


def _fit_held_out(margins: np.ndarray, labelled: pa.Table) -> LinearModel:
    """Fit on the held-out labels, falling back to all labels if the held-out set is missing a class."""
    targets = labelled["label"].to_numpy()
    held_out = labelled["held_out"].to_numpy()
    sample_mask = (
        held_out if len(set(targets[held_out])) == 2 else np.ones_like(held_out)
    )
    return fit_logistic(margins, targets, sample_mask, ridge=1.0)


def _select_pseudo_labels(
    df: DataFrame,
    view: str,
    model: LinearModel,
    label: int,
    count: int,
    min_confidence: float,
) -> DataFrame:
    scored = df.withColumn("sureness", _margin(model, view) * (1 if label else -1))
    candidates = scored.filter(
        F.col("sureness") >= math.log(min_confidence / (1 - min_confidence))
    )
    top_candidates = candidates.orderBy(F.desc("sureness"), "doc_id").limit(count)
    return top_candidates.select(
        "doc_id", *VIEWS, F.lit(label).alias("label"), F.lit(view).alias("teacher")
    )


def _to_matrix(tables: list[pa.Table], view: str) -> np.ndarray:
    values = np.concatenate(
        [pc.list_flatten(table[view]).to_numpy() for table in tables], dtype=np.float64
    )
    return values.reshape(sum(table.num_rows for table in tables), -1)


def _margin(model: LinearModel, features_expr: str) -> Column:
    terms = (
        f" + {weight!r}D * {features_expr}[{index}]"
        for index, weight in enumerate(model.weights.tolist())
    )
    return F.expr(f"{float(model.bias)!r}D{''.join(terms)}")


def _probability(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))
