"""Document quality scoring with ordinal regression on hashed text features.

The model is trained on a bounded sample of rated documents. Scoring makes a single pass over the
full text of each document and requires no shuffle.
"""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm import arrays
from martwright.llm.arrays import TextBatch, Words
from martwright.llm.documents import text_or_empty, with_struct_fields
from martwright.llm.ordinal import OrdinalModel, SparseRows, fit_calibrated, fit_ordinal
from martwright.operators.grouping import keep_first, summarize, summarize_non_null_keys
from martwright.operators.joins import pair_up

JUNK, TOXIC, CLEAN = 0, 1, 2
FEATURE_BITS = 20
# Prior standard deviation of a weight, per unit of its feature's univariate score.
PRIOR_STD = 16.0
# Feature associations within this many standard errors of zero are treated as noise.
NOISE_STD_ERRORS = 2.5

# Translation table that keeps only ASCII punctuation, so each punctuation run becomes a token.
_SYMBOL_BYTES = bytes(
    b if 0x20 < b < 0x7F and not chr(b).isalnum() else 0 for b in range(256)
)


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``grade`` derived from the ``quality`` and ``toxic`` flags.

    Low-quality texts are ``JUNK``; high-quality texts are ``TOXIC`` or ``CLEAN``. The grade is null
    if a flag needed to determine it is null.
    """
    quality = F.col("quality").cast("boolean")
    toxic = F.col("toxic").cast("boolean")
    grade = (
        F.when(~quality, JUNK)
        .when(quality & toxic, TOXIC)
        .when(quality & ~toxic, CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 24 << 20,
) -> OrdinalModel:
    """Train a model on the numeric ``grade`` in ``ratings``, joined to ``docs`` on ``doc_id``.

    Distinct rated texts are sampled in hash order, up to ``max_rows`` and ``max_bytes``. Duplicates
    count once, with their lowest grade, and ratings with a null id or grade are ignored. If no
    document is rated, the model has no grades.
    """
    grades = summarize_non_null_keys(
        ratings.dropna(subset="grade"), ["doc_id"], grade=F.min("grade")
    )
    texts = docs.select("doc_id", "text", F.xxhash64(text_or_empty()).alias("draw"))
    texts_with_size = texts.withColumn("n_bytes", F.octet_length(text_or_empty()))
    rated_texts = pair_up(texts_with_size, grades, "doc_id").where(
        F.col("n_bytes") <= max_bytes
    )
    sample_keys = summarize(
        rated_texts, ["draw"], grade=F.min("grade"), n_bytes=F.max("n_bytes")
    )
    sample_keys = sample_keys.orderBy("draw").limit(max_rows).toArrow()
    sample_keys = sample_keys[
        : sum(
            total <= max_bytes
            for total in accumulate(sample_keys["n_bytes"].to_pylist())
        )
    ]

    @F.arrow_udf("columns array<int>, values array<float>")
    def hashed_features(column: pa.Array) -> pa.Array:
        return arrays.map_texts(column, _feature_lists)

    broadcast_keys = F.broadcast(docs.sparkSession.createDataFrame(sample_keys))
    sample = keep_first(texts.join(broadcast_keys, "draw"), ["draw"], "doc_id")
    sample = sample.select("draw", "grade", hashed_features("text").alias("features"))
    features, sample_grades = _collect_training_data(
        sample.select("draw", "grade", "features.*")
    )
    pa.default_memory_pool().release_unused()
    return fit_grades(features, sample_grades)


def fit_grades(features: SparseRows, ratings: np.ndarray) -> OrdinalModel:
    """Fit a model to one rating per ``text_features`` row, calibrating thresholds for unseen texts."""

    def fit(features: SparseRows, ratings: np.ndarray) -> OrdinalModel:
        return fit_ordinal(features, ratings, _compute_prior_stds(features, ratings))

    return fit_calibrated(fit, features, ratings)


def with_quality(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: float = CLEAN,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` and ``keep`` columns to ``docs``.

    ``tail_probability`` is the probability of a grade of at least ``min_grade``, and ``keep`` is true
    unless it falls below ``min_probability``. Existing columns with these names are overwritten.

    Each row is scored independently on its full text, regardless of its id. Null texts are treated
    as empty. A model with no grades produces null scores and keeps every row.
    """
    # Safe to broadcast: model size is bounded by FEATURE_BITS, regardless of corpus size.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_batch(texts: TextBatch) -> pa.Array:
        local_model = OrdinalModel(**broadcast_model.value)
        if not len(local_model.grades):
            expected_grade = tail_probability = pa.nulls(len(texts), pa.float64())
        else:
            probabilities = -np.diff(local_model.tails(text_features(texts)), append=0)
            expected_grade = (probabilities * local_model.grades).sum(axis=1)
            tail_probability = probabilities[:, local_model.grades >= min_grade].sum(
                axis=1
            )
        return arrays.build_struct_array(
            expected_grade=expected_grade, tail_probability=tail_probability
        )

    @F.arrow_udf("expected_grade double, tail_probability double")
    def quality_scores(column: pa.Array) -> pa.Array:
        return arrays.map_texts(column, score_batch)

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a downstream filter.
    scored_docs = with_struct_fields(docs, quality_scores.asNondeterministic()("text"))
    keep = F.coalesce(F.col("tail_probability") >= min_probability, F.lit(True))
    return scored_docs.withColumn("keep", keep)


def drop_rejected(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Filter ``docs`` to the rows that ``with_quality`` keeps, leaving their columns unchanged."""
    packed_docs = docs.select("text", F.struct("*").alias("row"))
    return with_quality(packed_docs, model).where("keep").select("row.*")


def text_features(texts: TextBatch) -> SparseRows:
    """Compute hashed features for each text, weighted as sqrt(feature count / word count).

    The features are words, word prefixes, word shapes (length and whether the word repeats the
    previous one) and punctuation runs. An additional indicator feature, always 1, encodes the order
    of magnitude of the word count.
    """
    words = Words.of(texts)
    symbols = Words.of(texts, _SYMBOL_BYTES)
    word_rows = words.owners()
    hashes = words.hashes()
    n_words = words.counts()
    word_shapes = 2 * np.minimum(
        words.ends - words.starts, 24
    ) + arrays.mark_run_starts(hashes, word_rows)
    families = [
        (word_rows, hashes),
        (word_rows, words.prefixes(4)),
        (word_rows, words.prefixes(5)),
        (word_rows, word_shapes),
        (symbols.owners(), symbols.hashes()),
        (np.arange(len(texts)), np.frexp(n_words)[1]),
    ]
    keys_by_family = [
        rows << FEATURE_BITS | _hash_feature(family, values)
        for family, (rows, values) in enumerate(families)
    ]
    unique_keys, counts = np.unique(np.concatenate(keys_by_family), return_counts=True)
    rows = unique_keys >> FEATURE_BITS
    values = np.sqrt(counts / np.maximum(n_words, 1)[rows]).astype(np.float32)
    values[np.searchsorted(unique_keys, keys_by_family[-1])] = 1
    columns = (unique_keys & (1 << FEATURE_BITS) - 1).astype(np.int32)
    return SparseRows(np.searchsorted(rows, np.arange(len(texts) + 1)), columns, values)


def _hash_feature(family: int, values: np.ndarray) -> np.ndarray:
    salted = values.astype(np.uint64) + np.uint64(family << 56)
    return (arrays.mix64(salted) >> np.uint64(64 - FEATURE_BITS)).view(np.int64)


def _feature_lists(texts: TextBatch) -> pa.Array:
    features = text_features(texts)
    offsets = features.offsets.astype(np.int32)
    return arrays.build_struct_array(
        columns=pa.ListArray.from_arrays(offsets, features.columns),
        values=pa.ListArray.from_arrays(offsets, features.values),
    )


def _collect_training_data(sample: DataFrame) -> tuple[SparseRows, np.ndarray]:
    """Collect the bounded sample's features and grades in deterministic order, copying only once."""
    table = sample.toArrow()
    order = np.argsort(table["draw"]).tolist()
    columns, values = (
        [np.empty(0, dtype), *(table[name][row].values.to_numpy() for row in order)]
        for name, dtype in (("columns", np.int32), ("values", np.float32))
    )
    offsets = np.cumsum(list(map(len, columns)))
    features = SparseRows(offsets, np.concatenate(columns), np.concatenate(values))
    return features, table["grade"].to_numpy()[order]


def _compute_prior_stds(features: SparseRows, ratings: np.ndarray) -> np.ndarray:
    """Scale each weight's prior standard deviation by how well its feature alone separates grades.

    Each grade is compared with the top grade, and all grades up to it with those above it. Without
    this scaling, a few informative words are outweighed by the hundreds of others in a text.
    """
    prior_stds = np.zeros(1 << FEATURE_BITS)
    row_lengths = np.diff(features.offsets)

    def compute_doc_freqs(row_mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            features.columns[np.repeat(row_mask, row_lengths)],
            minlength=len(prior_stds),
        )

    grades = np.unique(ratings)
    if len(grades) < 2:
        return prior_stds
    total_freqs = np.bincount(features.columns, minlength=len(prior_stds))
    active_columns = np.flatnonzero(total_freqs > 1)
    top_grade_freqs = compute_doc_freqs(ratings == grades[-1])[active_columns]
    cumulative_freqs = 0
    shares = (
        np.bincount(np.searchsorted(grades, ratings), row_lengths) / row_lengths.sum()
    )
    for level, grade in enumerate(grades[:-1]):
        grade_freqs = compute_doc_freqs(ratings == grade)[active_columns]
        cumulative_freqs = cumulative_freqs + grade_freqs
        feature_scores = np.maximum(
            _shrunk_log_count_ratio(
                grade_freqs,
                top_grade_freqs,
                shares[level] / (shares[level] + shares[-1]),
            ),
            _shrunk_log_count_ratio(
                cumulative_freqs,
                total_freqs[active_columns] - cumulative_freqs,
                shares[: level + 1].sum(),
            ),
        )
        prior_stds[active_columns] = np.maximum(
            prior_stds[active_columns], PRIOR_STD * feature_scores
        )
    return prior_stds


def _shrunk_log_count_ratio(
    class_counts: np.ndarray, other_counts: np.ndarray, class_share: float
) -> np.ndarray:
    """Return each feature's absolute log-count ratio between two classes, shrunk towards zero.

    ``class_share`` is the fraction of occurrences expected in ``class_counts`` by chance. The ratio
    (Wang and Manning, 2012) is discounted for noise using the likelihood ratio (Dunning, 1993).
    Unlike a standard error, this remains valid for the most informative features: those that never
    occur in one of the classes.
    """
    counts = np.stack([class_counts, other_counts])
    shares = np.array([[class_share], [1 - class_share]])
    expected = shares * np.maximum(class_counts + other_counts, 1)
    deviance = 2 * np.sum(counts * np.log(np.maximum(counts, 1) / expected), axis=0)
    shrinkage_factor = 1 - NOISE_STD_ERRORS / np.sqrt(
        np.maximum(deviance, NOISE_STD_ERRORS**2)
    )
    return np.ptp(np.log1p(counts / shares), axis=0) * shrinkage_factor
