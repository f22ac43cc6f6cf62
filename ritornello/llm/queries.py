"""Queries that run the LLM data operators with default settings. Each takes a SparkSession and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    octet_length,
    when,
    zeroifnull,
)

from ritornello.llm import (
    embedding_dedup,
    jaccard,
    language_model,
    licenses,
    mixing,
    packing,
    quality,
    sharding,
)
from ritornello.llm.folders import (
    QUALITY_FOLDS,
    is_held_out,
    quality_classifier,
    read_documents,
    read_table,
)
from ritornello.llm.tokens import count_tokens
from ritornello.sources.files import materialize

SOURCE_WEIGHTS = (5, 2, 1)
"""Default mixing weights, assigned round-robin to the sources in name order."""

_LANGUAGE_MODEL_FOLDS = 5
_RECORD_OVERHEAD_BYTES = 16


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the model's token limit."""
    counts = count_tokens(read_documents(spark, data_dir), tokenizer)
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def source_mix(
    spark: SparkSession, data_dir: str, *, rules: mixing.MixRules = mixing.MixRules()
) -> DataFrame:
    """Return the number of words each document contributes to the default mix, with its source's size and target."""
    doc_stats = materialize(
        mixing.measure_documents(read_documents(spark, data_dir), rules.seed)
    )
    plan = mixing.plan_mix(
        doc_stats, mixing.assign_cyclic_weights(doc_stats, SOURCE_WEIGHTS), rules
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    mixed = mixing.with_copies(doc_stats, plan)
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, and flag documents whose labels were held out of training."""
    score = quality_classifier(spark, data_dir).score("text").alias("score")
    scored = read_documents(spark, data_dir).select(
        "doc_id", is_held_out(QUALITY_FOLDS).alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (col("score") >= quality.DEFAULT_QUALITY_THRESHOLD).cast("int")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on 80% of the documents and compute the log10 probability of every document."""
    docs = read_documents(spark, data_dir)
    held_out = is_held_out(_LANGUAGE_MODEL_FOLDS)
    model = language_model.train_language_model(docs.where(~held_out))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the license matches in each document. The `base` columns cover exact phrase matches only.

    `score` is 1 for an exact phrase match, otherwise the highest template containment of any matching block, or 0.
    """

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    phrases = col("phrases")
    notices = col("notices")
    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("bigint").alias("n_base"),
        array_min(phrases["first_word"]).alias("first_word"),
        array_max(phrases["first_word"]).alias("last_word"),
        format_labels(phrases["label"]).alias("base_labels"),
        format_labels(concat(phrases["label"], notices["label"])).alias("labels"),
        when(F.size(phrases) > 0, 1.0)
        .otherwise(zeroifnull(array_max(notices["containment"])))
        .alias("score"),
    )


def packed_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str | None = None,
    rules: packing.PackingRules = packing.PackingRules(),
) -> DataFrame:
    """Assign every token in the corpus to a training batch."""
    return packing.pack_sequences(
        count_tokens(read_documents(spark, data_dir), tokenizer), rules
    )


def near_duplicate_texts(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: jaccard.JaccardRules = jaccard.JaccardRules(),
) -> DataFrame:
    """Cluster exact and near-duplicate documents, returning each one's cluster and degree in the similarity graph."""
    return jaccard.cluster_by_jaccard(read_documents(spark, data_dir), rules)


def near_duplicate_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: embedding_dedup.CosineRules = embedding_dedup.CosineRules(),
) -> DataFrame:
    """Cluster same-label embeddings by cosine similarity, returning each one's connected component and degree."""
    return embedding_dedup.cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), rules
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, *, shards: int = 40
) -> DataFrame:
    """Return each document's shard, slot, stored size and checksum, plus its shard after scaling out by one.

    `law` names the placement strategy: `key` means placement depends only on the key, not on sizes or counts.
    """
    text = coalesce("text", lit(""))
    size = octet_length(text).cast("bigint") + _RECORD_OVERHEAD_BYTES
    checksum = crc32(text).alias("text_crc32")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", size.alias("size"), checksum
    )
    return sharding.assign_shards(docs, sharding.build_balanced_tree(shards)).select(
        *docs.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_for_key(
            "doc_id", sharding.build_balanced_tree(shards + 1)
        ).alias("grown_shard"),
    )
