"""Shipment data quality report and cleaning.

Cleaning, in order: drop exact duplicate rows, keep one row per shipment id,
canonicalise city and carrier labels, blank out-of-range values, impute (median for
numbers, most frequent label for categories), drop rows without order or expected
delivery date, repair missing delivery dates from the component hours, and recompute
the delay flag, hours and category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanes.functions.num import count_if, rnd
from lanes.functions.order import exact_medians
from lanes.functions.topk import most_frequent

# Lower-cased city spellings (including old aliases) and their canonical names.
CITY_ALIASES = {
    "caldera point": "Caldera Point", "port caldera": "Caldera Point",
    "glenrock": "Glenrock", "glen rock": "Glenrock",
    "aldermoor": "Aldermoor", "alder moor": "Aldermoor",
    "islevane": "Islevane", "isle vane": "Islevane",
}
# Lower-cased carrier spellings and their canonical names.
CARRIER_ALIASES = {
    "carrier a": "Carrier A", "carrier-a": "Carrier A",
    "carrier b": "Carrier B", "carrier_b": "Carrier B",
    "carrier c": "Carrier C",
}
# Valid ranges; values outside are treated as missing.
BOUNDS = {"package_weight": (0.01, 100.0), "distance_km": (1.0, 6000.0), "delay_hours": (0.0, 400.0)}
# Ranges the quality report counts as outliers.
REPORT_BOUNDS = {"package_weight": (0.0, 100.0), "distance_km": (0.0, 6000.0), "delay_hours": (0.0, 400.0)}
MEDIAN_IMPUTED = ["package_weight", "package_volume", "distance_km"]
MODE_IMPUTED = ["weather_condition", "traffic_level", "vehicle_availability", "driver_availability",
                "address_quality", "customer_priority"]
LABEL_COLUMNS = ["origin_city", "destination_city", "carrier"]
COMPONENT_HOURS = ["warehouse_processing_time_hours", "transit_time_hours", "sorting_time_hours",
                   "last_mile_time_hours"]
ON_TIME = "On Time"


def _map_labels(c: Column, aliases: dict[str, str]) -> Column:
    trimmed = F.trim(c)
    mapping = F.create_map(*[x for k, v in aliases.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.element_at(mapping, F.lower(trimmed)), trimmed)


def title_case(c: Column) -> Column:
    """Each run of letters starts upper case, the rest lower (a non-letter starts a new run)."""
    chars = F.split(F.lower(c), "")
    return F.array_join(F.transform(chars, lambda ch, i: F.when(
        (i == 0) | ~F.element_at(chars, i).rlike(r"^\p{L}$"), F.upper(ch)).otherwise(ch)), "")


def quality_report(raw: DataFrame) -> DataFrame:
    """Data-quality metrics of the raw table, one row per (metric, column)."""
    cols = raw.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [count_if(F.col(c).isNull()).alias(f"_miss_{c}") for c in cols]
    outlier_conds = {c: F.col(c).isNotNull() & ~F.col(c).between(lo, hi) for c, (lo, hi) in REPORT_BOUNDS.items()}
    aggs += [count_if(cond).alias(f"_out_{c}") for c, cond in outlier_conds.items()]
    any_out = None
    for cond in outlier_conds.values():
        any_out = cond if any_out is None else (any_out | cond)
    aggs.append(count_if(any_out).alias("_out_rows"))
    aggs.append(F.count_distinct("shipment_id").alias("_ids"))
    one = raw.agg(*aggs)

    distinct_rows = raw.distinct().agg(F.count(F.lit(1))).scalar()
    labels = {}
    for c in LABEL_COLUMNS:
        trimmed = raw.select(F.trim(F.col(c)).alias("v")).filter(F.col("v").isNotNull()).distinct()
        labels[c] = (trimmed.agg(F.count(F.lit(1)).alias("a"), F.count_distinct(title_case(F.col("v"))).alias("b"))
                            .select((F.col("a") - F.col("b")).alias("n")).scalar())

    rows_c = F.col("_rows").cast("double")
    total_missing = sum((F.col(f"_miss_{c}") for c in cols), F.lit(0))
    entries = [("n_records", None, rows_c), ("n_columns", None, F.lit(float(len(cols))))]
    entries += [("missing", c, F.col(f"_miss_{c}").cast("double")) for c in cols]
    entries += [
        ("total_missing_cells", None, total_missing.cast("double")),
        ("duplicate_shipment_ids", None, (F.col("_rows") - F.col("_ids")).cast("double")),
        ("duplicate_full_rows", None, (F.col("_rows") - distinct_rows).cast("double")),
    ]
    entries += [("outliers", c, F.col(f"_out_{c}").cast("double")) for c in REPORT_BOUNDS]
    entries += [
        ("outlier_rows_total", None, F.col("_out_rows").cast("double")),
        ("data_completeness_pct", None,
         rnd(F.lit(100.0) * (F.lit(1.0) - total_missing / (rows_c * F.lit(float(len(cols))))))),
    ]
    entries += [("inconsistent_labels", c, labels[c].cast("double")) for c in LABEL_COLUMNS]
    arr = F.array(*[F.struct(F.lit(m).alias("metric"), F.lit(c).cast("string").alias("column_name"),
                             v.alias("value"), F.lit(i).alias("_o")) for i, (m, c, v) in enumerate(entries)])
    long = one.select(F.explode(arr).alias("r")).select("r.*")
    keep = (F.col("metric") != "missing") | (F.col("value") > 0)
    return long.filter(keep).orderBy("_o").drop("_o")


def one_per_id(raw: DataFrame) -> DataFrame:
    """One row per shipment id.  Rows with the same id are copies of each other, so any of them will do,
    and columns that a report does not use need not be read."""
    return raw.dropDuplicates(["shipment_id"])


def canonical_labels() -> dict[str, Column]:
    return {
        "origin_city": _map_labels(F.col("origin_city"), CITY_ALIASES),
        "destination_city": _map_labels(F.col("destination_city"), CITY_ALIASES),
        "carrier": _map_labels(F.col("carrier"), CARRIER_ALIASES),
    }


def most_frequent_labels(df: DataFrame) -> DataFrame:
    """One row with the most frequent label of each categorical column that is filled, 'Unknown' without labels."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in MODE_IMPUTED]))
    modes = most_frequent(df.select(pairs.alias("p")).select("p.*"), ["c"], F.col("v"), "mode")
    return modes.agg(*[F.coalesce(F.max(F.when(F.col("c") == c, F.col("mode"))), F.lit("Unknown")).alias(c) for c in MODE_IMPUTED])


def _in_range() -> dict:
    return {c: F.when(F.col(c).between(lo, hi), F.col(c)) for c, (lo, hi) in BOUNDS.items()}


def _dated() -> Column:
    return F.col("order_date").isNotNull() & F.col("expected_delivery_date").isNotNull()


def _derived_delivery() -> Column:
    """Pickup date plus the hours of all steps up to the delivery."""
    hours = F.col(COMPONENT_HOURS[0])
    for c in COMPONENT_HOURS[1:]:
        hours = hours + F.col(c)
    return F.timestamp_add("MICROSECOND", F.rint(hours * F.lit(3.6e9)).cast("long"), F.col("pickup_date"))


def clean(raw: DataFrame) -> DataFrame:
    """Cleaned shipments, lazily: a report on a few columns reads only those, and the fill values are
    computed (once, as scalar subqueries) only where a filled column is used."""
    cols = raw.columns
    bounded = one_per_id(raw).withColumns(canonical_labels()).withColumns(_in_range())
    medians = exact_medians(bounded, MEDIAN_IMPUTED).select(F.struct("*")).scalar()
    modes = most_frequent_labels(bounded).select(F.struct("*")).scalar()
    fills = {c: medians[c] for c in MEDIAN_IMPUTED} | {c: modes[c] for c in MODE_IMPUTED}
    imputed = bounded.withColumns({c: F.coalesce(F.col(c), value) for c, value in fills.items()})
    dated = imputed.filter(_dated())
    fixed = dated.withColumn("actual_delivery_date", F.coalesce(F.col("actual_delivery_date"), _derived_delivery()))
    raw_delay = F.timestamp_diff("MICROSECOND", F.col("expected_delivery_date"), F.col("actual_delivery_date")) / F.lit(3.6e9)
    out = fixed.withColumn("_raw", raw_delay).withColumns({
        "delay_flag": F.when(F.col("_raw") > 0, F.lit(1)).otherwise(F.lit(0)),
        "delay_hours": F.when(F.col("_raw").isNotNull(), rnd(F.greatest(F.lit(0.0), F.col("_raw")), 2)),
    }).withColumn("delay_category", F.when(F.col("delay_flag") == 0, F.lit(ON_TIME)).otherwise(F.col("delay_category")))
    return out.select(*cols)


def cleaning_report(raw: DataFrame) -> DataFrame:
    """Rows before and after each cleaning step, and the rows it removed or cells it changed.

    One aggregate over the rows left by the first two steps counts all later ones.
    """
    bounded, filled = _in_range(), MEDIAN_IMPUTED + MODE_IMPUTED
    labels = [count_if(~new.eqNullSafe(F.col(c))) for c, new in canonical_labels().items()]
    outliers = [count_if(F.col(c).isNotNull() & kept.isNull()) for c, kept in bounded.items()]
    # A numeric column without any valid value has no median to fill in.
    nulls = {c: count_if(bounded.get(c, F.col(c)).isNull()) for c in filled}
    nulls |= {c: F.when(F.count(bounded.get(c, F.col(c))) > 0, nulls[c]).otherwise(F.lit(0)) for c in MEDIAN_IMPUTED}
    derived = _dated() & F.col("actual_delivery_date").isNull() & _derived_delivery().isNotNull()
    one = one_per_id(raw).agg(
        F.count(F.lit(1)).alias("ids"), count_if(_dated()).alias("dated"), sum(labels, F.lit(0)).alias("labels"),
        sum(outliers, F.lit(0)).alias("outliers"), sum(nulls.values(), F.lit(0)).alias("imputed"), count_if(derived).alias("derived"))
    rows = raw.agg(F.count(F.lit(1))).scalar()
    distinct = raw.dropDuplicates().agg(F.count(F.lit(1))).scalar()
    one = one.withColumns({"rows": rows, "distinct": distinct})
    steps = [("exact_duplicates", "rows", "distinct", None), ("duplicate_ids", "distinct", "ids", None),
             ("labels", "ids", "ids", "labels"), ("outliers", "ids", "ids", "outliers"), ("imputed", "ids", "ids", "imputed"),
             ("missing_dates", "ids", "dated", None), ("delivery_dates", "dated", "dated", "derived")]
    listed = F.array(*[
        F.struct(F.lit(i).alias("step_no"), F.lit(step).alias("step"), F.col(before).alias("rows_before"), F.col(after).alias("rows_after"),
                 (F.col(changed) if changed else F.col(before) - F.col(after)).cast("bigint").alias("changed"))
        for i, (step, before, after, changed) in enumerate(steps, 1)])
    return one.select(F.explode(listed).alias("s")).select("s.*").orderBy("step_no")
