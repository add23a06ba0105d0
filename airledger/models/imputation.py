"""Impute a reading's missing air quality index or pm2_5 from its other values.

Each job returns the readings that need imputation along with the labelled readings from the held-out
test period, so model accuracy can be evaluated directly from the output.
"""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.measures import valid_aqi_or_null
from airledger.functions.times import MONTHS_PER_YEAR
from airledger.models.training import (
    SEED,
    TEST_PERIOD_START,
    concentration_from_log,
    repartition_deterministically,
    predict_linear,
    ridge_coefficients,
    fourier_features,
)
from airledger.operators.matrix_sums import compute_cumulative_moments
from airledger.operators.series import nullify_invalid_concentrations
from airledger.schemas import BEST_INDEX, POLLUTANTS, READINGS, WORST_INDEX

# Concentrations are never negative, so a tree can separate this sentinel from every real value.
_MISSING_FEATURE_VALUE = -1.0


def predict_missing_index(
    readings: DataFrame, test_from: str = TEST_PERIOD_START
) -> DataFrame:
    """Predict the index from concentrations, using a decision tree to learn the source service's thresholds."""
    feature_array = F.array(
        *(F.coalesce(name, F.lit(_MISSING_FEATURE_VALUE)) for name in POLLUTANTS)
    )
    readings = (
        nullify_invalid_concentrations(readings)
        .filter("pm2_5 IS NOT NULL")
        .select(
            *READINGS.key,
            valid_aqi_or_null().alias("actual"),
            feature_array.alias("inputs")
        )
    )
    train_df = readings.filter(_is_training(test_from))
    scoring_df = readings.filter(~_is_training(test_from))
    train_count = train_df.count()
    if train_count == 0:
        return scoring_df.select(
            *READINGS.key,
            "actual",
            F.lit((BEST_INDEX + WORST_INDEX) // 2).alias("predicted")
        )

    features = array_to_vector(F.col("inputs")).alias("features")
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": WORST_INDEX + 1}}
    labelled_df = repartition_deterministically(
        train_df, READINGS.key, train_count
    ).select(
        features, F.col("actual").cast("double").alias("label", metadata=label_metadata)
    )
    model = DecisionTreeClassifier(
        maxDepth=7,
        maxBins=128,
        minInstancesPerNode=5,
        seed=SEED,
        probabilityCol="",
        rawPredictionCol="",
    ).fit(labelled_df)
    predictions = model.transform(scoring_df.select("*", features))
    return predictions.select(
        *READINGS.key, "actual", F.col("prediction").cast("int").alias("predicted")
    )


def impute_missing_pm2_5(
    readings: DataFrame, test_from: str = TEST_PERIOD_START
) -> DataFrame:
    """Predict pm2_5 by ridge regression on the other log-transformed pollutants and seasonal features.

    pm10 is by far the strongest predictor, so readings with and without it get separate models. The model without
    pm10 is the prior for the model with pm10, which deviates from it only as far as its training rows support.
    """
    readings = nullify_invalid_concentrations(readings).withColumnRenamed(
        "pm2_5", "actual"
    )
    train_df = readings.filter(_is_training(test_from))
    scoring_df = readings.filter(~_is_training(test_from))

    features = fourier_features(F.month("date_time"), MONTHS_PER_YEAR, harmonics=1)
    for gas in (name for name in POLLUTANTS if not name.startswith("pm")):
        features += [F.coalesce(F.log1p(gas), F.lit(0.0)), F.isnull(gas).cast("double")]
    log_pm10 = F.coalesce(F.log1p("pm10"), F.lit(0.0))
    columns = [log_pm10, *features, F.log1p("actual"), F.col("actual")]
    pm10_moments, all_moments = compute_cumulative_moments(
        train_df, columns, F.isnull("pm10").cast("int"), stages=2
    )
    intercept, *weights = base_coefs = ridge_coefficients(all_moments.of(slice(1, -1)))
    pm10_coefs = ridge_coefficients(
        pm10_moments.of(slice(-1)), prior=[intercept, 0.0, *weights]
    )

    log_pm2_5 = F.when(
        F.isnull("pm10"), predict_linear(base_coefs, features)
    ).otherwise(predict_linear(pm10_coefs, [log_pm10, *features]))
    baseline = F.lit(float(all_moments.means[-1])).alias("baseline")
    return scoring_df.select(
        *READINGS.key,
        "actual",
        baseline,
        concentration_from_log(log_pm2_5).alias("predicted")
    )


def _is_training(test_from: str) -> Column:
    return F.col("actual").isNotNull() & (
        F.col("date_time") < F.lit(test_from).cast("timestamp_ntz")
    )
