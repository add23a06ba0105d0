"""Change detection, version history and redundancy estimates for the readings feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.measures import nan_as_null
from airledger.operators.groups import GROUP_ROW_LIMIT, dispatch_by_group_size
from airledger.operators.numbering import add_row_number, add_running_total
from airledger.schemas import INDEX, MEASURES, POLLUTANTS, READINGS, TableSpec
from airledger.sources.feed import get_valid_feed_readings
from airledger.workspace import materialize, disable_broadcast

DAILY_FETCHES = TableSpec(
    name="daily_fetches",
    columns={"fetch_day": "date", "deliveries": "bigint", "readings_sketch": "binary"},
    key=("fetch_day",),
)
# A HyperLogLog sketch with 2^14 registers takes 8 KB and has a standard error of 0.8%.
SKETCH_LG_CONFIG_K = 14

_KEY = list(READINGS.key)
_DELIVERY_ORDER = ["valid_from", "record_id"]
_VERSION_COLUMNS = [
    *_KEY,
    "version_no",
    "deliveries",
    "valid_from",
    "valid_to",
    "content",
]


def classify_incoming_changes(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Classify each incoming reading as new, unchanged or corrected, and list the columns an upsert would change."""
    old_values = F.struct(
        INDEX, *(nan_as_null(name).alias(name) for name in POLLUTANTS)
    )
    changed_cols = F.concat_ws(
        ",",
        *(
            F.when(~F.col(name).eqNullSafe(F.col(f"before.{name}")), name)
            for name in MEASURES
        ),
    )
    nulled_count = F.expr(
        " + ".join(
            f"int(before.`{name}` IS NOT NULL AND `{name}` IS NULL)"
            for name in MEASURES
        )
    )
    change_type = (
        F.when(F.isnull("differing"), "new")
        .when(F.col("differing") == "", "unchanged")
        .otherwise("corrected")
    )
    return (
        incoming.join(
            disable_broadcast(existing.select(*_KEY, old_values.alias("before"))),
            _KEY,
            "left",
        )
        .withColumn("differing", F.when(F.col("before").isNotNull(), changed_cols))
        .select(
            *_KEY,
            change_type.alias("change"),
            F.nullif("differing", F.lit("")).alias("changed_columns"),
            nulled_count.alias("values_lost"),
        )
    )


def build_version_history(feed: DataFrame, limit: int = GROUP_ROW_LIMIT) -> DataFrame:
    """Build each reading's SCD Type 2 history, collapsing consecutive deliveries with equal values into one version."""
    deliveries = get_valid_feed_readings(feed).select(
        *_KEY,
        F.col("created_at").alias("valid_from"),
        "record_id",
        F.struct(*MEASURES).alias("content"),
    )
    versions = dispatch_by_group_size(
        deliveries, _KEY, _versions_by_window, _versions_by_numbering, limit
    )
    return (
        versions.withColumn("version_no", F.col("version_no").cast("int"))
        .select("*", "content.*")
        .drop("content")
    )


def summarize_daily_fetches(feed: DataFrame) -> DataFrame:
    """Return the delivery count and a mergeable HyperLogLog sketch of reading keys for each fetch day."""
    sketch = F.hll_sketch_agg(F.xxhash64(*_KEY), SKETCH_LG_CONFIG_K)
    return (
        get_valid_feed_readings(feed)
        .groupBy(F.col("created_at").cast("date").alias("fetch_day"))
        .agg(F.count("*").alias("deliveries"), sketch.alias("readings_sketch"))
    )


def estimate_cumulative_redundancy(summaries: DataFrame) -> DataFrame:
    """Return daily and cumulative delivery counts and approximate distinct reading counts by fetch day."""
    # The window is not partitioned, because there is only one row per calendar day.
    cumulative_window = Window.orderBy("fetch_day")
    return summaries.select(
        "fetch_day",
        "deliveries",
        F.sum("deliveries").over(cumulative_window).alias("deliveries_to_date"),
        F.hll_sketch_estimate("readings_sketch").alias("distinct_readings"),
        F.hll_sketch_estimate(
            F.hll_union_agg("readings_sketch").over(cumulative_window)
        ).alias("distinct_to_date"),
    )


def _content_changed(previous_content: Column) -> Column:
    return ~F.col("content").eqNullSafe(previous_content)


def _versions_by_window(deliveries: DataFrame) -> DataFrame:
    """Build versions with one shuffle and one sort, for keys whose deliveries fit in a single task."""
    key_window = Window.partitionBy(*_KEY).orderBy(*_DELIVERY_ORDER)
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        deliveries.withColumn(
            "is_copy",
            F.lag("record_id").over(key_window).eqNullSafe(F.col("record_id")),
        )
        .filter("NOT is_copy")
        .withColumns(
            {
                "place": F.row_number().over(key_window),
                "count": F.count("*").over(unbounded_window),
                "is_change": _content_changed(F.lag("content").over(key_window)),
            }
        )
        .filter("is_change")
        .withColumns(
            {
                "version_no": F.row_number().over(key_window),
                "deliveries": F.coalesce(
                    F.lead("place").over(key_window), F.col("count") + 1
                )
                - F.col("place"),
                "valid_to": F.lead("valid_from").over(key_window),
            }
        )
        .select(*_VERSION_COLUMNS)
    )


def _versions_by_numbering(deliveries: DataFrame) -> DataFrame:
    """Build versions for skewed keys, using parallel row numbering and self-joins in place of lag and lead."""
    with_totals = add_running_total(
        deliveries.dropDuplicates(["record_id"]), _KEY, _DELIVERY_ORDER, F.lit(1)
    )
    numbered = materialize(
        with_totals.withColumnsRenamed({"so_far": "place", "total": "count"})
    )
    previous = numbered.selectExpr(*_KEY, "place + 1 AS place", "content AS previous")
    changes = (
        numbered.join(previous, [*_KEY, "place"], "left")
        .filter(_content_changed(F.col("previous")))
        .drop("previous")
    )
    versions = add_row_number(changes, ["place"], "version_no", _KEY)
    next_versions = versions.selectExpr(
        *_KEY,
        "version_no - 1 AS version_no",
        "place AS next_place",
        "valid_from AS valid_to",
    )
    return (
        versions.join(next_versions, [*_KEY, "version_no"], "left")
        .withColumn("deliveries", F.expr("coalesce(next_place, count + 1) - place"))
        .select(*_VERSION_COLUMNS)
    )
