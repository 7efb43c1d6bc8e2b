"""Shared prediction helpers: a time-based train/test split and models that handle null features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.functions import ColumnOrName, as_column
from martwright.functions.times import day_of
from martwright.operators.grouping import summarize_non_null_keys
from martwright.operators.joins import lookup
from martwright.operators.profiling import aggregate_per_column
from martwright.sources.schemas import PURCHASED_AT
from martwright.workspace import checkpointed

# Purchases on or after this date are held out as the test set.
TEST_START_DATE = date(2018, 5, 1)
SEED = 17

# Just enough to keep collinear features and perfectly separable labels from breaking a fit.
_REGULARIZATION = 1e-4
# A group's mean residual gets a weight of 0.5 when the group has this many training rows.
_SMOOTHING_ROWS = 5


def split_by_purchase_date(test_start_date: date) -> Column:
    """Return ``train`` before ``test_start_date``, otherwise ``test`` (including null dates)."""
    return F.when(day_of(PURCHASED_AT) < test_start_date, "train").otherwise("test")


def filter_training_rows(df: DataFrame, label: str) -> DataFrame:
    """Return the rows in the training split with a non-null ``label``."""
    return df.where((F.col("split") == "train") & F.isnotnull(label))


def log_scale(amount: ColumnOrName) -> Column:
    """Return ``log(1 + amount)`` as a double, or null for a negative amount."""
    amount = as_column(amount).cast("double")
    return F.when(amount >= 0, F.log1p(amount))


@dataclass(frozen=True)
class FeatureStats:
    """Training set statistics for a column. All other fields are None when ``n`` is 0."""

    n: int
    low: float | None
    high: float | None
    mean: float | None
    deviation: float | None

    @property
    def varies(self) -> bool:
        """Whether the column has more than one distinct non-null value."""
        return self.n > 0 and self.low < self.high

    def clip(self, value: Column) -> Column:
        """Clip ``value`` to the range seen in training."""
        return F.least(F.greatest(value, F.lit(self.low)), F.lit(self.high))

    def standardize(self, name: str) -> Column:
        """Return the column's z-score after clipping to the training range. Nulls become 0."""
        value = F.coalesce(F.col(name).cast("double"), F.lit(self.mean))
        return (self.clip(value) - self.mean) / self.deviation


def compute_feature_stats(
    train_df: DataFrame, columns: Sequence[str]
) -> dict[str, FeatureStats]:
    """Compute ``FeatureStats`` for ``columns`` in a single pass, collecting one row per column."""
    numeric_df = train_df.select(*[F.col(name).cast("double") for name in columns])
    stats_df = aggregate_per_column(
        numeric_df,
        columns,
        n=F.count,
        low=F.min,
        high=F.max,
        mean=F.avg,
        deviation=F.stddev_pop,
    )
    return {name: FeatureStats(*stats) for name, *stats in stats_df.collect()}


def standardize_features(feature_stats: Mapping[str, FeatureStats]) -> list[Column]:
    """Return a standardized column for each non-constant feature."""
    return [
        stats.standardize(name) for name, stats in feature_stats.items() if stats.varies
    ]


def to_feature_vector(features: Sequence[Column]) -> Column:
    """Assemble columns into the ``features`` vector that Spark ML estimators expect."""
    return array_to_vector(F.array(*features)).alias("features")


def to_sparse_feature_vector(entries: Column, size: int) -> Column:
    """Build a sparse ``features`` vector of length ``size``.

    ``entries`` is an array of ``(place, value)`` structs, ascending by the vector index ``place``.
    """
    # Spark has no function that builds a sparse vector, but it can parse a serialized one.
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        entries["place"].alias("indices"),
        entries["value"].alias("values"),
    )
    schema = StructType().add("features", VectorUDT())
    parsed = F.from_json(F.to_json(F.struct(vector_struct.alias("features"))), schema)
    return parsed["features"].alias("features")


def fit_linear(df: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit a linear regression on ``label`` and return an always-finite prediction expression.

    Predictions are clipped to the range of the training labels. If the label is constant or no
    feature varies, the prediction is the mean label, or 0 if there are no training labels.
    """
    train_df = filter_training_rows(df, label)
    feature_stats = compute_feature_stats(train_df, [*features, label])
    label_stats = feature_stats.pop(label)
    scaled_features = standardize_features(feature_stats)
    if not (scaled_features and label_stats.varies):
        return F.lit(label_stats.mean or 0.0)
    estimator = LinearRegression(
        labelCol=label, solver="normal", regParam=_REGULARIZATION
    )
    return label_stats.clip(_fit_linear_predictor(estimator, train_df, scaled_features))


def fit_probability(df: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit a logistic regression and return each row's probability that ``label`` is true."""
    train_df = filter_training_rows(df, label)
    feature_stats = compute_feature_stats(train_df, [*features, label])
    label_stats = feature_stats.pop(label)
    scaled_features = standardize_features(feature_stats)
    if not (scaled_features and label_stats.varies):
        return F.lit(label_stats.mean or 0.0)
    estimator = LogisticRegression(labelCol=label, regParam=_REGULARIZATION, tol=1e-4)
    return 1 / (1 + F.exp(-_fit_linear_predictor(estimator, train_df, scaled_features)))


def with_group_effects(
    df: DataFrame, group_columns: Sequence[str], label: str, prediction: str
) -> DataFrame:
    """Adjust ``prediction`` by the mean training residual for each of ``group_columns`` in turn.

    Effects shrink towards 0 for small groups. They are held in a lookup table rather than as model
    coefficients, so the columns can have any cardinality.
    """
    residual = F.col(label) - F.col(prediction)
    for column in group_columns:
        effect = F.sum(residual) / (F.count("*") + _SMOOTHING_ROWS)
        effects = checkpointed(
            summarize_non_null_keys(
                filter_training_rows(df, label), [column], effect=effect
            )
        )
        corrected = F.col(prediction) + F.zeroifnull("effect")
        df = (
            lookup(df, effects, column).withColumn(prediction, corrected).drop("effect")
        )
    return df


def _fit_linear_predictor(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    features: Sequence[Column],
) -> Column:
    """Fit ``estimator`` and return its linear predictor, so scoring is plain column arithmetic."""
    label = F.col(estimator.getLabelCol()).cast("double")
    model = estimator.fit(train_df.select(to_feature_vector(features), label))
    terms = zip(model.coefficients.toArray().tolist(), features, strict=True)
    return sum((weight * value for weight, value in terms), F.lit(model.intercept))
