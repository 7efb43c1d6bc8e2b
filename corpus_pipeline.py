"""Five-stage pipeline that turns raw documents into a training mix.

Each stage consumes the output of the previous one. Extra columns pass through unchanged,
regardless of name, and empty input produces empty output. Texts are never truncated on read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.decontamination import drop_contaminated
from martwright.llm.jobs import SOURCE_WEIGHTS, read_table
from martwright.llm.line_dedup import remove_repeated_lines
from martwright.llm.mixing import expand_mix, plan_mix, cyclic_weights
from martwright.llm.quality import drop_rejected, labels_to_grades, train_quality_model
from martwright.llm.simhash import drop_near_duplicates
from martwright.workspace import materialize


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as junk or toxic by a model trained on ``labels``.

    Null texts are graded as empty, and identical texts get the same grade. If there are no labels,
    all rows are kept.
    """
    ratings = labels_to_grades(read_table(spark, sf_dir, "labels"))
    return drop_rejected(docs, train_quality_model(docs, ratings))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line windows and drop documents that become blank.

    ``n_chars`` is recomputed for shortened texts. Null and empty texts pass through unchanged.
    Duplicate rows get the same result and are deduplicated in the next stage.
    """
    packed = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("row")
    )
    cleaned = remove_repeated_lines(packed, window_lines=3)
    is_unchanged = F.col("n_removed") == 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.when(is_unchanged, row["n_chars"]).otherwise(F.length("text"))
        )
    filtered = cleaned.where(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered.select(*[row[name].alias(name) for name in docs.columns])


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate cluster.

    Duplicate rows belong to the same cluster, as do all null and empty texts.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a ``benchmark`` item.

    Each row is checked independently. Rows with null or empty text are kept.
    """
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix, with one row per document for each ``epoch`` it is selected in.

    ``epoch`` starts at 1 and overwrites any input column of that name. A null source is treated as
    its own source, null and empty texts have zero weight, and duplicate rows are selected
    individually.
    """
    packed = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    planned = plan_mix(
        packed, cyclic_weights(SOURCE_WEIGHTS), budget_share=1.0, max_epochs=3
    )
    row = F.col("row").withField("epoch", F.col("epoch"))
    return expand_mix(planned).select(row.alias("row")).select("row.*")


STAGES = [
    ("quality_classifier", quality_classifier),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
