"""Rate category imputation from a record's charges, distance and duration."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, get, lit

from farelens.functions.trip import rate_category, trip_seconds
from farelens.schema import RATE_CATEGORIES
from farelens.sources.workspace import materialize

# The fare identifies flat rates; fare per mile, taxes and fees identify other tariffs. Features are
# deliberately binned coarsely so that records with equal features aggregate into one weighted row.
_FEATURES = {
    "fare": "rint(coalesce(fare_amount, total_amount - zeroifnull(tip_amount)) * 2)",
    "log_miles": "rint(ln(trip_distance) * 5)",
    "log_seconds": "rint(ln(seconds) * 2)",
    "log_fare_per_mile": "rint(ln(fare_amount / trip_distance) * 20)",
    "taxed": "signum(mta_tax)",
    "from_airport": "signum(airport_fee)",
}
# Sentinel for missing features. Actual values are clamped between it and its negation.
_MISSING_SENTINEL = -1e6


def impute_rate_categories(
    training: DataFrame, records: DataFrame, max_depth: int = 7
) -> DataFrame:
    """Add ``predicted_category`` to valid records, ignoring their own rate codes.

    Trains a decision tree on the ``training`` records that have a rate code. If there are none, every record
    defaults to the majority class, ``regular``.
    """
    categories = lit(list(RATE_CATEGORIES))
    label = array_position(categories, rate_category()) - 1.0
    labelled = _with_features(training.dropna(subset="ratecodeid")).withColumn(
        "label", label
    )
    samples = materialize(
        labelled.groupBy(*_FEATURES, "label").agg(F.expr("count(*) AS records"))
    )
    if samples.isEmpty():
        return records.withColumn("predicted_category", lit("regular"))

    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    samples = samples.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "vals": list(RATE_CATEGORIES)}}
    )
    tree = DecisionTreeClassifier(
        weightCol="records", maxDepth=max_depth, maxBins=256, seed=0
    )
    predicted = tree.fit(assembler.transform(samples)).transform(
        assembler.transform(_with_features(records))
    )
    return predicted.select(
        *records.columns,
        get(categories, F.expr("int(prediction)")).alias("predicted_category"),
    )


def _with_features(records: DataFrame) -> DataFrame:
    clamped_features = {
        name: F.expr(
            f"least(greatest(coalesce({expr}, {_MISSING_SENTINEL}D), {_MISSING_SENTINEL}D), {-_MISSING_SENTINEL}D)"
        )
        for name, expr in _FEATURES.items()
    }
    return records.withColumn("seconds", trip_seconds()).withColumns(clamped_features)
