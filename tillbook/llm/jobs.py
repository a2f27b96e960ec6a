"""Jobs that run each corpus operator on a full table with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lit,
    map_from_arrays,
    replace,
    sha2,
    size,
    substring,
    to_json,
    when,
)

from tillbook.llm import bpe, fingerprints, language_id, mixing, quality_classifier
from tillbook.llm.documents import read
from tillbook.llm.domains import DomainModel, fit_domain_model
from tillbook.llm.expressions import let
from tillbook.llm.line_dedup import dedup_lines
from tillbook.llm.near_dedup import near_duplicate_groups
from tillbook.llm.quality_rules import evaluate_document_quality
from tillbook.llm.substring_dedup import remove_repeated_substrings
from tillbook.llm.warc.archives import archive_pages, list_pages
from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import new_scratch_path, stage

LOW_QUALITY = "low_quality"


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprint every document and cluster those within a Hamming distance of three."""
    docs = read(spark, source)
    fingerprinted = stage(
        docs.select("doc_id", fingerprints.simhash("text").alias("fingerprint"))
    )
    clustered = lookup_join(
        fingerprinted,
        fingerprints.cluster_fingerprints(fingerprinted),
        "fingerprint",
        spread_by="doc_id",
    )
    return clustered.select("doc_id", _hex_fingerprint(), "component_id")


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality filter result."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated = evaluate_document_quality(read(spark, source))
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", _round_column("distance")
    )


def repeated_substrings(spark: SparkSession, source: str) -> DataFrame:
    """Remove repeated substrings of 400 bytes or more and summarize the result per document."""
    return remove_repeated_substrings(read(spark, source), min_length=400).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read(spark, source).withColumn("held_out", _assign_fold(4) == 2)
    model = language_id.fit_language_model(docs.filter(~col("held_out")))
    predicted = language_id.identify_languages(docs, model)
    return predicted.select("doc_id", "held_out", "lang_pred", "score")


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document's quality, holding out a fifth of the labels from training."""
    docs = read(spark, source).withColumn("held_out", _assign_fold(5) == 0)
    labels = read(spark, source, "labels").filter(_assign_fold(5) != 0)
    model = quality_classifier.fit_classifier(
        docs, labels.withColumn("label", col("quality"))
    )
    scored = quality_classifier.score_documents(docs, model, label=1, threshold=0.3)
    return scored.select("doc_id", "held_out", "score", "predicted")


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return dedup_lines(read(spark, source)).select("doc_id", "n_removed_lines", "text")


def archived_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to ``target`` (a scratch path by default) and list them."""
    target = target or new_scratch_path(spark)
    archive_pages(read(spark, source, "pages"), target)
    return list_pages(spark, target)


def mixing_rates(spark: SparkSession, source: str) -> DataFrame:
    """Fit per-document sampling rates that flatten the domain and source distributions."""
    model = domain_model(spark, source)
    return mixing.fit_mixture(read(spark, source), model).rates.select(
        "doc_id",
        "source",
        "n_tokens",
        map_from_arrays(lit(model.domains).cast("array<string>"), "posteriors").alias(
            "domains"
        ),
        _round_column("rate"),
        mixing.copies().alias("copies"),
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents whose four-word shingle fingerprints differ by at most four bits."""
    groups = near_duplicate_groups(read(spark, source), shingle_words=4, radius=4)
    return groups.select("doc_id", _hex_fingerprint(), "component_id")


def token_digests(
    spark: SparkSession, source: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning checksums of its token ids and decoded bytes."""
    tokenized = bpe.tokenize(read(spark, source), bpe.read_vocabulary(spark, rank_file))
    # Serializing through JSON avoids allocating a JVM string for every id.
    serialized = replace(to_json("token_ids"), lit(","), lit(" ")).cast("binary")
    ids = let(
        serialized, lambda bracketed: substring(bracketed, 2, length(bracketed) - 2)
    )
    return tokenized.select(
        "doc_id",
        "n_tokens",
        sha2(ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def domain_model(spark: SparkSession, source: str) -> DomainModel:
    """Fit a model on labelled documents, with a domain per language and one for low-quality text."""
    docs = read(spark, source)
    labels = read(spark, source, "labels").select("doc_id", "quality")
    domain = when(col("quality") == 0, LOW_QUALITY).when(
        col("quality") == 1, col("lang")
    )
    labelled = labels.join(docs.select("doc_id", "lang"), "doc_id")
    return fit_domain_model(docs, labelled.select("doc_id", domain.alias("label")))


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _hex_fingerprint() -> Column:
    return fingerprints.to_hex("fingerprint").alias("fingerprint")


def _round_column(name: str) -> Column:
    """Round off the trailing digits, which depend on the order in which task results are summed."""
    return F.round(name, 6).alias(name)
