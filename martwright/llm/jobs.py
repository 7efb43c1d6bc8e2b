"""Jobs that run each corpus operator with its production settings on a data directory.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). Each job reports its
operator's results, with digests in place of long values so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.decontamination import find_contamination
from martwright.llm.documents import text_or_empty
from martwright.llm.licenses import scan_licenses
from martwright.llm.line_dedup import remove_repeated_lines
from martwright.llm.mixing import plan_mix, cyclic_weights
from martwright.llm.neighbours import nearest_neighbours
from martwright.llm.quality import labels_to_grades, train_quality_model, with_quality
from martwright.llm.secret_scan import BASE_RULES, find_secrets
from martwright.llm.simhash import near_duplicate_groups
from martwright.llm.substring_dedup import remove_repeated_substrings
from martwright.llm.token_counts import with_token_counts
from martwright.sources.raw_tables import table_path

# Assigned round-robin to the sorted sources.
SOURCE_WEIGHTS = (1, 2, 3)
CONTEXT_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings; report removal counts and a digest of the kept bytes."""
    deduped = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=400
    )
    return deduped.select(
        "doc_id",
        _n_bytes().alias("n_bytes"),
        (_n_bytes() - F.length("kept_bytes")).alias("n_removed"),
        _count(F.col("removed_spans")).alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the license phrases and notices found in each document.

    The ``base`` columns cover phrase matches only. ``score`` is 1 if a phrase matches, otherwise
    the highest containment of a matching template in any block, or 0 if nothing matches.
    """
    starts = F.col("phrases.first_word")
    base_labels = F.col("phrases.label")
    has_phrase = (F.size("phrases") > 0).cast("double")
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _count(starts).alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        _listed(base_labels).alias("base_labels"),
        _listed(F.concat(base_labels, "matches.label")).alias("labels"),
        F.greatest(has_phrase, F.array_max("matches.containment")).alias("score"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line windows that occur earlier in the corpus from each document."""
    deduped = remove_repeated_lines(
        read_table(spark, data_dir, "documents"), window_lines=3
    )
    return deduped.select("doc_id", "n_lines", "n_removed", "text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, capped at three epochs."""
    docs = read_table(spark, data_dir, "documents")
    planned = plan_mix(
        docs, cyclic_weights(SOURCE_WEIGHTS), budget_share=1.0, max_epochs=3
    )
    return planned.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for ids divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, F.col("vec_id") % 20 == 0, k=20)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and report the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        _count(F.col("hit_words")).alias("n_hit"),
        _count(F.col("item_ids")).alias("n_items"),
        F.sha2(_listed(F.col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with a count per base rule."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in base_kinds],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade, probability of being clean, and keep flag."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = with_quality(docs, train_quality_model(docs, labels_to_grades(labels)))
    return scored.select("doc_id", "expected_grade", "tail_probability", "keep")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component.

    Two documents are linked if their fingerprints are within Hamming distance 2.
    """
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed ``CONTEXT_TOKENS``."""
    docs = read_table(spark, data_dir, "documents")
    return with_token_counts(docs, "word_bpe_49k.json", tokenizer_dir).select(
        "doc_id",
        _n_bytes().alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def _listed(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")


def _n_bytes() -> Column:
    return F.octet_length(text_or_empty()).cast("long")


def _count(values: Column) -> Column:
    return F.size(values).cast("long")
