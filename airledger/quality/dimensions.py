"""Validate the province and population dimensions and the referential integrity of the readings."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.geo import has_valid_coordinates
from airledger.operators.dimensions import get_latest_population
from airledger.workspace import checkpoint


def count_dimension_violations(
    provinces: DataFrame, population: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return one row per check with ``checked`` and ``violations`` row counts and a ``passed`` flag."""
    readings_per_id = checkpoint(
        readings.groupBy("province_id").agg(F.count("*").alias("readings"))
    )
    known_ids = _flag_province_ids(provinces, "is_known")
    ids_with_population = _flag_province_ids(
        get_latest_population(population), "is_counted"
    )

    name_checks = _count_violations(
        provinces.groupBy("province_name").agg(F.count("*").alias("namesakes")),
        weight="namesakes",
        name_missing=F.expr("coalesce(province_name, '') = ''"),
        name_repeated=F.expr("province_name IS NOT NULL AND namesakes > 1"),
    )
    province_checks = _count_violations(
        provinces.join(ids_with_population, "province_id", "left").join(
            readings_per_id, "province_id", "left"
        ),
        coordinate_out_of_range=~has_valid_coordinates(),
        latest_population_missing=F.isnull("is_counted"),
        readings_missing=F.isnull("readings"),
    )
    population_checks = _count_violations(
        population.join(known_ids, "province_id", "left"),
        population_invalid=F.expr(
            "num_population IS NULL OR isnan(num_population) OR num_population < 0"
        ),
        population_unknown_province=F.isnull("is_known"),
    )
    reading_checks = _count_violations(
        readings_per_id.join(known_ids, "province_id", "left"),
        weight="readings",
        reading_unknown_province=F.isnull("is_known"),
    )
    checks = reduce(
        DataFrame.unionByName,
        [name_checks, province_checks, population_checks, reading_checks],
    )
    return checks.withColumn("passed", F.expr("checked > 0 AND violations = 0"))


def _flag_province_ids(df: DataFrame, flag_col: str) -> DataFrame:
    return df.select("province_id", F.lit(True).alias(flag_col)).distinct()


def _count_violations(
    df: DataFrame, weight: str = "1", **violation_conditions: Column
) -> DataFrame:
    """Count violations for all checks in a single pass. Each input row represents ``weight`` source rows."""

    def weighted_count_if(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.expr(weight))), F.lit(0))

    violation_counts = [
        weighted_count_if(condition).alias(name)
        for name, condition in violation_conditions.items()
    ]
    return (
        df.agg(weighted_count_if(F.lit(True)).alias("checked"), *violation_counts)
        .unpivot("checked", list(violation_conditions), "check_name", "violations")
        .select("check_name", "checked", "violations")
    )
