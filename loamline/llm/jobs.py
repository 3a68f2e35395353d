"""Jobs that run each operator on the corpus tables in a directory, using production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.llm.content_lines import fit_line_model, label_lines
from loamline.llm.corpus import deduplicate_by_id, read_table, store, select_texts
from loamline.llm.cross_entropy import score_cross_entropy
from loamline.llm.decontamination import find_contamination
from loamline.llm.mixing import OTHER_DOMAIN, Mixture, plan_mixture
from loamline.llm.near_duplicates import find_near_duplicates
from loamline.llm.personal_data import PII_KINDS
from loamline.llm.prefix_trie import build_trie
from loamline.llm.quality_classifier import score_quality
from loamline.llm.repeated_lines import remove_repeated_lines
from loamline.llm.repeated_substrings import remove_repeated_substrings
from loamline.llm.sanitisation import sanitise
from loamline.llm.sharding import assign_shards, write_shards
from loamline.llm.spellings import group_spellings, extract_letter_runs
from loamline.llm.token_counts import count_tokens

TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512

N_SHARDS = 40

# Per-document storage overhead in a shard, in addition to the text.
RECORD_BYTES = 16

_SOURCE_NUMBERS = {
    "web": range(0, 10),
    "news": range(10, 15),
    "books": range(15, 19),
    "encyclopedia": range(19, 20),
}

TRAINING_MIXTURE = Mixture(
    domains={
        f"src{number}": domain
        for domain, numbers in _SOURCE_NUMBERS.items()
        for number in numbers
    },
    domain_weights={
        "web": 45,
        "news": 20,
        "books": 20,
        "encyclopedia": 10,
        OTHER_DOMAIN: 5,
    },
    language_weights={"en": 11, "de": 3, "fr": 3, "es": 3},
    max_epochs=2,
)


def read_fitness_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels and flag documents as ``good`` if they are high quality and not toxic."""
    labels = read_table(spark, data_dir, "labels")
    return labels.selectExpr("doc_id", "quality = 1 AND NOT (toxic <=> 1) AS good")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path)
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, long lines and frequent lines, keeping the first occurrence."""
    cleaned = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", _sum_removed("removed.n_lines"), "removed", "text"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier on the labelled documents and score how likely each document is ``good``."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, read_fitness_labels(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share 85% of their 3-word shingles, marking the first as ``kept``."""
    docs = read_table(spark, data_dir, "documents")
    clusters = find_near_duplicates(docs, shingle_words=3, min_percent=85)
    return clusters.withColumn("kept", F.expr("doc_id = component_id"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize benchmark contamination for each document.

    ``closest_item`` is the item with the highest containment, with ties broken by smallest ID.
    """
    docs = deduplicate_by_id(read_table(spark, data_dir, "documents"))
    matches = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    doc_stats = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        F.max("containment").alias("containment"),
        F.expr("min_by(item_id, struct(-containment, item_id)) AS closest_item"),
    )
    return docs.join(doc_stats, "doc_id", "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(containment, 0D) AS containment",
        "closest_item",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 35 or more words, and hash each document's remaining text."""
    docs = read_table(spark, data_dir, "documents")
    cleaned = remove_repeated_substrings(docs, window_words=35)
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", _sum_removed("removed.n_words"), digest)


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference, using those labelled good as the target set."""
    targets = read_fitness_labels(spark, data_dir).filter("good")
    return score_cross_entropy(read_table(spark, data_dir, "documents"), targets)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents and epochs that make up ``TRAINING_MIXTURE``."""
    return plan_mixture(read_table(spark, data_dir, "documents"), TRAINING_MIXTURE)


def content_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark documents as ``kept`` if they are long enough, not repetitive and mostly content."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 1 AS good"
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return label_lines(docs, fit_line_model(docs, labels)).selectExpr(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "content_share",
        "cast(size(boilerplate_lines) AS bigint) AS n_boilerplate_lines",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's PII spans: direct identifiers and terms that indirectly reveal one."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.concat_ws(",", parts)

    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PII_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*PII_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def spelling_variants(
    spark: SparkSession, data_dir: str, min_length: int = 6
) -> DataFrame:
    """Map each spelling variant to a much more frequent spelling at edit distance 1."""
    letter_runs = extract_letter_runs(
        read_table(spark, data_dir, "documents"), min_length
    )
    return group_spellings(letter_runs, min_length)


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List conversation prefixes with the amount of text that sharing each one would save."""
    return build_trie(read_table(spark, data_dir, "conversations")).nodes


def shard_manifest(
    spark: SparkSession, data_dir: str, n_shards: int = N_SHARDS, seed: int = 0
) -> DataFrame:
    """Assign each document a shard and slot, and record its size and checksum for verification.

    ``law`` is always ``rows``, meaning that shards are balanced by row count. Adding a shard
    reassigns all rows, so ``grown_shard`` is null. A null text counts as 0 bytes with checksum 0.
    """
    docs = read_table(spark, data_dir, "documents")
    records = select_texts(docs).selectExpr(
        "doc_id",
        f"octet_length(text) + {RECORD_BYTES}L AS size",
        "crc32(text) AS text_crc32",
    )
    assigned = store(records).join(assign_shards(docs, n_shards, seed), "doc_id")
    return assigned.selectExpr(
        *records.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    n_shards: int = N_SHARDS,
    seed: int = 0,
) -> DataFrame:
    """Write documents to the shards given by ``shard_manifest`` and return per-shard row counts."""
    docs = read_table(spark, data_dir, "documents")
    write_shards(docs, output_dir, n_shards, seed)
    written = spark.read.schema("slot bigint, shard int").parquet(output_dir)
    return written.groupBy("shard").agg(F.count("*").alias("n_docs"))


def _sum_removed(sizes_expr: str) -> Column:
    return F.expr(
        f"aggregate({sizes_expr}, 0L, (total, size) -> total + size) AS n_removed"
    )


TOPICS = {
    "Measuring and scoring": (
        token_counts,
        quality_scores,
        content_shares,
        cross_entropy_scores,
    ),
    "Removing copies": (repeated_lines, near_duplicates, repeated_substrings),
    "Finding what may not be trained on": (benchmark_leaks, personal_data_spans),
    "Words and conversations": (spelling_variants, conversation_prefixes),
    "Mixing and sharding": (source_mixture, shard_manifest, shuffled_shards),
}
