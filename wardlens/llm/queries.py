"""Queries that run each operator on a full corpus directory with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm import corpus
from wardlens.llm.batches import get_tokenizer_path
from wardlens.llm.decontamination import find_benchmark_leaks
from wardlens.llm.exact_dedup import find_exact_duplicates
from wardlens.llm.language import fit_languages, identify_languages
from wardlens.llm.mixing import mix_sources
from wardlens.llm.near_dedup import find_near_duplicates
from wardlens.llm.secret_scan import NOVEL, PATTERNS, find_secrets
from wardlens.llm.shingles import JaccardRule
from wardlens.llm.substring_dedup import remove_repeats
from wardlens.llm.token_counts import count_tokens
from wardlens.llm.token_files import read_token_files, write_token_files
from wardlens.llm.toxicity import fit_toxicity, sample_labelled_texts, score_toxicity
from wardlens.scratch import new_result_path

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
TOXIC_FROM = 0.7


def token_shards(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all token ids in ``doc_id`` order and return each document's offset and checksum."""
    folder = folder or new_result_path(spark, "tokens")
    tokenizer_path = get_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    write_token_files(corpus.documents(spark, data_dir), folder, tokenizer_path)
    return read_token_index(spark, folder)


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` for each stored document."""
    tokenized_docs = read_token_files(spark, folder)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigram tokens in each document."""
    docs = corpus.documents(spark, data_dir)
    return count_tokens(docs, get_tokenizer_path(PIECE_VOCABULARY)).select(
        "doc_id", "n_tokens"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id of the document to keep."""
    return find_exact_duplicates(corpus.documents(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by pattern, a digest of those spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_secrets(corpus.documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, PATTERNS),
        F.sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_spans(NOVEL),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out a third of the labels."""
    docs = corpus.documents(spark, data_dir)
    held_out = corpus.in_fold(1, 3)
    model = fit_toxicity(
        sample_labelled_texts(docs, corpus.labels(spark, data_dir).where(~held_out))
    )
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "toxic_spans",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(corpus.documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = corpus.documents(spark, data_dir)
    held_out = corpus.in_fold(2, 4)
    predictions = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in previously seen 20-grams, and hash the remaining text."""
    deduplicated = remove_repeats(corpus.documents(spark, data_dir))
    normalised_text = F.trim(
        F.regexp_replace(corpus.text_or_empty(), corpus.WHITESPACE_PATTERN, " ")
    )
    digest = F.sha2(normalised_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 85% Jaccard similarity over five-word shingles."""
    return find_near_duplicates(
        corpus.documents(spark, data_dir), JaccardRule(percent=85)
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document contains at least half the item."""
    return find_benchmark_leaks(
        corpus.documents(spark, data_dir), corpus.benchmark(spark, data_dir)
    )
