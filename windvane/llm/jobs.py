"""Predefined corpus jobs, each taking a Spark session and a corpus folder."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, crc32, length, lit, xxhash64

from windvane.llm import (
    decontamination,
    language,
    mixing,
    near_duplicates,
    quality_rules,
    recipe,
    rule_ensemble,
    sharding,
    token_files,
    toxicity,
)
from windvane.llm.corpus import Corpus, in_fold
from windvane.llm.tokenizing import token_count
from windvane.session import generate_workspace_path

TOKEN_FOLDER_CONF_KEY = "spark.windvane.tokenFolder"


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents for the recipe's domain, language and source mixture, one row per draw."""
    documents = Corpus(spark, data_dir).documents()
    return mixing.plan_mixture(
        documents, recipe.build_mixture(), token_count(spark, recipe.load_encoder())
    )


def write_and_audit_tokens(documents: DataFrame) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum.

    Output goes to the new folder set by ``TOKEN_FOLDER_CONF_KEY``, or else to the shared workspace.
    """
    spark = documents.sparkSession
    output_dir = spark.conf.get(TOKEN_FOLDER_CONF_KEY, None) or generate_workspace_path(
        spark, "tokens"
    )
    token_files.write_tokens(
        documents, output_dir, recipe.load_encoder(), recipe.END_ID
    )
    return token_files.read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to bit-packed token files; return offsets, lengths and checksums."""
    return write_and_audit_tokens(Corpus(spark, data_dir).documents())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language and source rules."""
    results = quality_rules.evaluate_documents(Corpus(spark, data_dir).documents())
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.select("doc_id", *metric_cols, "base_failed", "kept", "reason")


def quality_verdicts_sql() -> str:
    """Return the DuckDB SQL equivalent of `quality_verdicts`, over a ``documents`` table."""
    return Path(__file__).with_name("quality_verdicts.sql").read_text(encoding="utf-8")


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts where balance allows.

    ``law`` names the balance guarantee: shard row counts differ by at most one. A row's shard
    thus depends on the other rows, and ``grown_shard``, its shard on a larger ring, is left null.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    documents = Corpus(spark, data_dir).documents()
    metadata = documents.select(
        "doc_id",
        (length(text_bytes).cast("long") + recipe.RECORD_OVERHEAD).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        xxhash64(text_bytes).alias("text_hash"),
    )
    sharded = sharding.assign_shards(
        metadata, sharding.HashRing(recipe.SHARDS), key="text_hash"
    )
    return sharded.drop("text_hash").withColumn("grown_shard", lit(None).cast("int"))


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= recipe.SCORE_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a quarter for testing.

    Labels of 0 are used only to estimate the class prior, never as negative training examples.
    """
    corpus = Corpus(spark, data_dir)
    held_out = in_fold(2, 4)
    documents = corpus.documents()
    labels = corpus.labels().filter(~held_out)
    prior = labels.agg(avg("toxic")).first()[0] or 0.0
    model = toxicity.fit_toxicity(
        documents.filter(~held_out), labels.filter("toxic = 1"), prior
    )
    return _select_predictions(
        documents.select("doc_id", model.score().alias("score")), held_out
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its group of exact and near duplicates."""
    return near_duplicates.find_groups(Corpus(spark, data_dir).documents())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, holding out a fifth for testing."""
    corpus = Corpus(spark, data_dir)
    held_out = in_fold(0, 5)
    labels = (
        corpus.labels()
        .filter(~held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    documents = corpus.documents().select("doc_id", "text")
    model = rule_ensemble.fit_rule_ensemble(documents, labels)
    return _select_predictions(model.score(documents), held_out)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third for testing."""
    documents = Corpus(spark, data_dir).documents()
    held_out = in_fold(1, 3)
    network = language.fit_language_model(documents.filter(~held_out))
    predictions = language.identify_languages(
        documents.select("doc_id", "text"), network
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report its best-matching item."""
    corpus = Corpus(spark, data_dir)
    return decontamination.screen_documents(corpus.documents(), corpus.benchmark())
