"""Population input checks: reconcile totals, fuzzy-match names, audit workbooks and compare editions."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.measures import positive_or_null
from airledger.operators.latest import keep_first, keep_last
from airledger.operators.similar_names import normalize_name, find_similar_pairs
from airledger.plans.population import (
    extract_latest_sheet_counts,
    extract_workbook_counts,
)
from airledger.schemas import POPULATION
from airledger.sinks.rejects import RejectStore
from airledger.sources.cross_tab import (
    ALL_AGES,
    filter_province_rows,
    unpivot_years,
    extract_year,
)
from airledger.sources.workbooks import extract_valid_workbook_rows, decode_workbooks
from airledger.workspace import materialize

# Totals may be off by this many people before they are reported.
TOTAL_TOLERANCE = 0.5
MAX_EDIT_DISTANCE = 2


def reconcile_population_totals(sheet: DataFrame) -> DataFrame:
    """Return cross-tab totals that are missing or differ from the sum of their age bands or provinces."""
    labelled = sheet.na.drop(subset=["province", "age_group"])
    latest = keep_last(labelled, ["province", "age_group"], ["row_order"])
    unpivoted = unpivot_years(latest, "region", "province", "age_group")
    is_total = F.col("age_group") == ALL_AGES

    computed_totals = (
        unpivoted.filter(~is_total | (F.col("region") != F.col("province")))
        .groupBy(
            F.when(is_total, "provinces").otherwise("age_bands").alias("check_name"),
            F.when(is_total, F.col("region"))
            .otherwise(F.col("province"))
            .alias("label"),
            "year",
        )
        .agg(F.coalesce(F.sum("num_population"), F.lit(0.0)).alias("summed"))
    )
    return (
        unpivoted.filter(is_total)
        .selectExpr("province AS label", "year", "num_population AS stated")
        .join(computed_totals, ["label", "year"])
        .selectExpr(
            "check_name",
            "label",
            "year",
            "stated",
            "summed",
            "stated - summed AS difference",
        )
        .filter(F.isnull("stated") | (F.abs("difference") > TOTAL_TOLERANCE))
    )


def match_province_names(
    sheet: DataFrame, provinces: DataFrame, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Suggest the closest province name for each cross-tab name with no exact match, ignoring case and accents."""
    provinces = provinces.select("province_id", "province_name").na.drop()
    unmatched = materialize(
        filter_province_rows(sheet)
        .select("province_name")
        .distinct()
        .join(provinces, "province_name", "left_anti")
        .select(
            F.col("province_name").alias("sheet_name"),
            normalize_name(F.col("province_name")).alias("wanted"),
        )
    )
    candidates = materialize(
        keep_first(
            provinces.withColumn("known", normalize_name(F.col("province_name"))),
            ["known"],
            ["province_id"],
        )
    )
    fuzzy_matches = find_similar_pairs(
        unmatched.select("wanted"), candidates.select("known"), max_edits
    ).join(candidates, "known")
    suggestions = keep_first(fuzzy_matches, ["wanted"], ["distance", "province_id"])
    return unmatched.join(suggestions, "wanted", "left").select(
        "sheet_name", "province_id", "province_name", "distance"
    )


def audit_workbooks(workbooks: DataFrame) -> DataFrame:
    """Report each workbook's row count, year range, any decode error and any earlier workbook it exactly duplicates."""
    years = F.transform("cells", lambda cell: extract_year(cell["header"]))
    workbook_stats = (
        decode_workbooks(workbooks)
        .groupBy("workbook_id")
        .agg(
            F.count("sheet_row").alias("data_rows"),
            F.min(F.array_min(years)).alias("first_year"),
            F.max(F.array_max(years)).alias("last_year"),
            F.max("error").alias("error"),
        )
    )
    file_digests = materialize(
        workbooks.withColumn("digest", F.sha2("content", 256)).drop("content")
    )
    originals = materialize(
        file_digests.groupBy("digest").agg(F.min("workbook_id").alias("original"))
    )
    return (
        file_digests.join(originals, "digest")
        .select(
            "workbook_id",
            "file_path",
            "modified_at",
            F.nullif("original", "workbook_id").alias("copy_of"),
        )
        .join(workbook_stats, "workbook_id", "left")
        .fillna(0, ["data_rows"])
    )


def compare_population_editions(
    sheet: DataFrame, workbooks: DataFrame, provinces: DataFrame, population: DataFrame
) -> DataFrame:
    """Compare each province's yearly population across the stored table, the cross-tab and the workbooks.

    ``disagreement`` is ``(max - min) / max`` over the positive counts, or null if there are fewer than two.
    """
    workbook_rows = extract_valid_workbook_rows(
        workbooks, RejectStore.scratch(workbooks.sparkSession)
    )
    editions = {
        "stored_count": population,
        "sheet_count": extract_latest_sheet_counts(sheet).join(
            provinces, "province_name"
        ),
        "workbook_count": extract_workbook_counts(workbook_rows).join(
            provinces, "province_name"
        ),
    }
    labelled = (
        counts.select(*POPULATION.columns, F.lit(name).alias("edition"))
        for name, counts in editions.items()
    )
    valid_count = positive_or_null("num_population")
    return (
        reduce(DataFrame.unionByName, labelled)
        .groupBy("province_id", "year")
        .agg(
            *(
                F.max(F.when(F.col("edition") == name, F.col("num_population"))).alias(
                    name
                )
                for name in editions
            ),
            F.when(
                F.count(valid_count) > 1,
                (F.max(valid_count) - F.min(valid_count)) / F.max(valid_count),
            ).alias("disagreement"),
        )
    )
