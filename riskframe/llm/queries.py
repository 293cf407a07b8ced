"""Queries that run the corpus operators with production settings on full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.bpe import BytePairCodec, round_trip_documents
from riskframe.llm.decontamination import flag_contaminated
from riskframe.llm.language import fit_language_model, identify_languages
from riskframe.llm.line_dedup import dedup_lines
from riskframe.llm.near_duplicates import near_duplicate_components
from riskframe.llm.neighbours import build_graph, search_graph
from riskframe.llm.quality import co_train, score_quality
from riskframe.llm.tables import read_corpus_table
from riskframe.llm.token_counts import count_tokens
from riskframe.llm.toxicity import ClassifierChain, fit_chain, score_toxicity
from riskframe.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls, fit_url_model

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
COUNTING_TOKENIZER = "word_bpe_49k.json"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 2048
REJECTED_CATEGORIES = ("toxic",)
HOLDOUT_MODULUS = 5
QUERY_SAMPLE_MODULUS = 20
NEIGHBOURS = 20


def classify_page_urls(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Classify each page's URL with ``URL_RULES``, falling back to a tree model trained on ``labelled_urls``."""
    return filter_urls(
        pages.select("page_id", "url"), fit_url_model(labelled_urls), URL_RULES
    ).drop("url")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    counts = count_tokens(_read_document_texts(spark, data_dir), COUNTING_TOKENIZER)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report the matching benchmark items."""
    return flag_contaminated(
        _read_document_texts(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    ).drop("text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate component and flag the one to keep in each component."""
    return near_duplicate_components(_read_document_texts(spark, data_dir)).drop(
        "text_hash"
    )


def toxicity_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Fit a classifier chain on the two labelled harm categories: junk (low quality), then toxic language."""
    labels = read_corpus_table(spark, data_dir, "labels").withColumn(
        "junk", 1 - F.col("quality")
    )
    return fit_chain(_read_document_texts(spark, data_dir), labels, ["junk", "toxic"])


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and per-category probabilities."""
    scored = score_toxicity(
        _read_document_texts(spark, data_dir),
        toxicity_chain(spark, data_dir),
        REJECTED_CATEGORIES,
    )
    return scored.select("doc_id", "toxic", "toxic_probability", "junk_probability")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``keep`` flag, combined quality score and per-view scores."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, co_train(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id", "keep", "quality_score", "content_score", "metadata_score"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and language spans, excluding the 20% ``held_out`` split from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~F.col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "spans")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate and near-duplicate lines from the documents, keeping the first occurrence."""
    return dedup_lines(_read_document_texts(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the nearest neighbours of every twentieth one, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return search_graph(
        build_graph(embeddings),
        embeddings.filter(F.col("vec_id") % QUERY_SAMPLE_MODULUS == 0),
        NEIGHBOURS,
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    codec = BytePairCodec(spark, TRAINING_TOKENIZER)
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded_text", 256
    ).alias("decoded_sha256")
    return round_trip_documents(
        _read_document_texts(spark, data_dir), codec, packed=True
    ).select("doc_id", "n_tokens", *digests)


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
