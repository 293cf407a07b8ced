"""Multi-label toxicity classification (Read et al., "Classifier chains for multi-label classification", 2011).

Each classifier in the chain is a logistic regression on term presence and the probabilities from preceding
classifiers. Training uses their out-of-fold probabilities to match the errors seen at inference time.
Feature selection runs in Spark for each fold, excluding that fold's labels to avoid leakage.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.linear import (
    LinearModel,
    SparseMatrix,
    fit_logistic,
    sample_labelled_documents,
    sigmoid,
)
from riskframe.llm.ragged import (
    Ragged,
    dictionary_encode,
    distinct,
    hash_strings,
    split_words,
)
from riskframe.llm.steps import store, with_struct_fields
from riskframe.llm.tasks import make_text_udf
from riskframe.runtime import collect_small, collect_small_arrow

_STEM_LENGTHS = (5, 7)
_SEPARATORS = r"[^\pL\pM\pN]+"
# Chi-squared critical value for one degree of freedom at p = 0.001.
_G_TEST_CRITICAL_VALUE = 10.83


@dataclass(frozen=True)
class CategoryClassifier:
    """Binary classifier for one category. Weights cover ``terms`` first, then the preceding categories."""

    category: str
    terms: np.ndarray
    model: LinearModel


@dataclass(frozen=True)
class ClassifierChain:
    """Per-category classifiers in prediction order."""

    links: tuple[CategoryClassifier, ...]

    def probabilities(self, texts: pa.Array) -> pa.StructArray:
        """Return a struct array with one ``<category>_probability`` field per classifier."""
        vocabulary = distinct(
            np.concatenate([classifier.terms for classifier in self.links])
        )
        term_hashes = extract_term_hashes(texts, vocabulary)
        predictions = []
        for classifier in self.links:
            predictions.append(
                sigmoid(
                    classifier.model.margins(
                        _design(term_hashes, classifier.terms, predictions)
                    )
                )
            )
        return pa.StructArray.from_arrays(predictions, self.columns)

    @property
    def columns(self) -> list[str]:
        return [f"{classifier.category}_probability" for classifier in self.links]


def extract_term_hashes(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> Ragged:
    """Return the distinct hashes of each text's lowercase words and stems, restricted to ``vocabulary`` if given."""
    chunks, chunks_by_text = split_words(texts)
    words, words_by_chunk = dictionary_encode(
        pc.split_pattern_regex(pc.utf8_lower(chunks), _SEPARATORS)
    )
    stems = (
        pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, n), "*", "")
        for n in _STEM_LENGTHS
    )
    hashes = np.stack([hash_strings(forms) for forms in (words, *stems)], axis=1).view(
        np.int64
    )
    mask = pc.utf8_length(words).to_numpy()[:, None] > np.array([0, *_STEM_LENGTHS])
    if vocabulary is not None:
        mask &= (
            pc.is_in(hashes.ravel(), value_set=pa.array(vocabulary))
            .to_numpy(False)
            .reshape(hashes.shape)
        )

    terms, term_ids = np.unique(hashes[mask], return_inverse=True)
    by_chunk = words_by_chunk.expand(
        Ragged.of_lengths(term_ids, mask.sum(axis=1)).to_lists()
    )
    by_text = chunks_by_text.expand(by_chunk.to_lists())
    text_ids, term_ids = np.divmod(
        distinct(by_text.owners * len(terms) + by_text.values), max(len(terms), 1)
    )
    return Ragged.of_lengths(
        terms[term_ids], np.bincount(text_ids, minlength=len(texts))
    )


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    num_folds: int = 3,
    max_rows: int = 25_000,
    max_terms: int = 1_000,
    ridge: float = 0.02,
) -> ClassifierChain:
    """Train a classifier chain on ``categories`` (0/1 columns of ``labels``) in the given order.

    Training uses the full text of at most ``max_rows`` labelled documents and at most ``max_terms`` terms
    per classifier. A null label excludes a document from that classifier only. A category with no
    positive examples always gets a probability below 0.5.
    """
    spark = docs.sparkSession
    sample = sample_labelled_documents(
        docs.select("doc_id", "text"), labels, categories, max_rows
    )
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(num_folds))
    sample = store(sample.withColumn("fold", fold)).table

    def with_terms(vocabulary: np.ndarray | None) -> DataFrame:
        terms_udf = make_text_udf(
            spark,
            lambda texts: extract_term_hashes(texts, vocabulary).to_lists(),
            "array<long>",
        )
        return sample.select(
            "doc_id", "fold", "labels", terms_udf("text").alias("terms")
        )

    selected_terms = _select_discriminative_terms(
        with_terms(None), len(categories), num_folds, max_terms
    )
    examples = with_terms(distinct(np.concatenate(list(selected_terms.values()))))
    examples = collect_small_arrow(examples, "labelled documents", max_rows).sort_by(
        "doc_id"
    )
    term_hashes = Ragged.of_lists(examples["terms"].combine_chunks())
    targets = (
        pc.list_flatten(examples["labels"]).to_numpy().reshape(-1, len(categories))
    )
    fold_ids = examples["fold"].to_numpy()

    classifiers, oof_predictions = [], []
    for category_idx, category in enumerate(categories):
        target = targets[:, category_idx]
        predictions = np.zeros(len(targets))
        # Fold ``num_folds`` is empty, so the final fit holds out no documents.
        for held_out in (
            range(num_folds + 1) if category_idx < len(categories) - 1 else [num_folds]
        ):
            design = _design(
                term_hashes, selected_terms[category_idx, held_out], oof_predictions
            )
            is_train = (target >= 0) & (fold_ids != held_out)
            model = (
                fit_logistic(design, target, is_train, ridge)
                if target[is_train].any()
                else _always_negative_model(design)
            )
            predictions[fold_ids == held_out] = sigmoid(model.margins(design))[
                fold_ids == held_out
            ]
        classifiers.append(
            CategoryClassifier(category, selected_terms[category_idx, num_folds], model)
        )
        oof_predictions.append(predictions)
    return ClassifierChain(tuple(classifiers))


def score_toxicity(
    docs: DataFrame,
    chain: ClassifierChain,
    rejecting: Sequence[str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``<category>_probability`` columns and set ``toxic`` if any ``rejecting`` category reaches ``threshold``.

    ``rejecting`` defaults to all categories. Terms are extracted from the full text without truncation.
    Null or empty texts get the base rate for texts with no terms. Rows are scored independently
    without a shuffle, so duplicates get identical scores and empty input gives an empty result.
    """
    scored = with_struct_fields(docs, _predict_probabilities(docs, chain))
    return scored.withColumn(
        "toxic", _is_rejected(F.struct(*chain.columns), chain, rejecting, threshold)
    )


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    rejecting: Sequence[str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` would flag as toxic, leaving the rest unchanged."""
    return docs.filter(
        ~_is_rejected(_predict_probabilities(docs, chain), chain, rejecting, threshold)
    )


def _predict_probabilities(docs: DataFrame, chain: ClassifierChain) -> Column:
    fields = ", ".join(f"{name} double" for name in chain.columns)
    return make_text_udf(docs.sparkSession, chain.probabilities, f"struct<{fields}>")(
        "text"
    )


def _is_rejected(
    scores: Column,
    chain: ClassifierChain,
    rejecting: Sequence[str] | None,
    threshold: float,
) -> Column:
    score_cols = (
        chain.columns
        if rejecting is None
        else [f"{category}_probability" for category in rejecting]
    )
    return F.array_max(F.array(*(scores[name] for name in score_cols))) >= threshold


def _select_discriminative_terms(
    examples: DataFrame, num_categories: int, num_folds: int, max_terms: int
) -> dict[tuple, np.ndarray]:
    """Select the top positively associated terms by G-test for each category and held-out fold, sorted by hash."""
    fit_keys = [
        (category_idx, held_out)
        for category_idx in range(num_categories)
        for held_out in range(num_folds + 1)
    ]
    counts = [
        F.count_if(
            (F.col("labels")[category_idx] == label) & (F.col("fold") != held_out)
        ).alias(f"n_{fit_idx}_{label}")
        for fit_idx, (category_idx, held_out) in enumerate(fit_keys)
        for label in (0, 1)
    ]
    totals = examples.agg(*counts).first()
    g_statistics = [
        _g_statistic(
            F.col(f"n_{fit_idx}_1"),
            F.col(f"n_{fit_idx}_0"),
            totals[f"n_{fit_idx}_1"],
            totals[f"n_{fit_idx}_0"],
        )
        for fit_idx in range(len(fit_keys))
    ]
    rank = F.row_number().over(
        Window.partitionBy("fit").orderBy(F.desc("evidence"), "term")
    )
    top_terms = (
        examples.select("fold", "labels", F.explode_outer("terms").alias("term"))
        .groupBy("term")
        .agg(*counts)
        .select("term", F.posexplode(F.array(*g_statistics)).alias("fit", "evidence"))
        .filter(F.isnotnull("term") & (F.col("evidence") >= _G_TEST_CRITICAL_VALUE))
        .withColumn("rank", rank)
        .filter(F.col("rank") <= max_terms)
        .groupBy("fit")
        .agg(F.sort_array(F.collect_list("term")))
    )
    terms_by_fit = dict(collect_small(top_terms, "sets of terms", len(fit_keys)))
    return {
        key: np.array(terms_by_fit.get(fit_idx, []), np.int64)
        for fit_idx, key in enumerate(fit_keys)
    }


def _g_statistic(
    positives: Column, negatives: Column, total_positives: int, total_negatives: int
) -> Column:
    """Return a term's G-test statistic, or null unless it occurs at a higher rate in positive documents."""

    def log_likelihood(n_pos: Column, n_neg: Column) -> Column:
        return sum(
            F.when(n > 0, n * F.log(F.try_divide(n, n_pos + n_neg))).otherwise(0)
            for n in (n_pos, n_neg)
        )

    alt_ll = log_likelihood(positives, negatives) + log_likelihood(
        total_positives - positives, total_negatives - negatives
    )
    null_ll = log_likelihood(F.lit(total_positives), F.lit(total_negatives))
    return F.when(
        positives * total_negatives > negatives * total_positives,
        2 * (alt_ll - null_ll),
    )


def _design(
    present: Ragged, terms: np.ndarray, earlier: Sequence[np.ndarray]
) -> SparseMatrix:
    """Build the design matrix, one row per text: indicators for the sorted ``terms``, then ``earlier`` probabilities."""
    num_texts = len(present.lengths)
    in_vocabulary = np.isin(present.values, terms)
    rows = [present.owners[in_vocabulary], *(np.arange(num_texts) for _ in earlier)]
    columns = [terms.searchsorted(present.values[in_vocabulary])]
    columns += [
        np.full(num_texts, len(terms) + category_idx)
        for category_idx in range(len(earlier))
    ]
    values = [np.ones(in_vocabulary.sum()), *earlier]
    return SparseMatrix(
        *map(np.concatenate, (rows, columns, values)),
        (num_texts, len(terms) + len(earlier)),
    )


def _always_negative_model(design: SparseMatrix) -> LinearModel:
    return LinearModel(np.zeros(design.shape[1]), -np.inf)
