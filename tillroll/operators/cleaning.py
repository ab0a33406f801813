"""Cleaning of the four raw extracts.

Each cleaner is split into named stages so that the quality log can report the
before and after figures of every step from the very same DataFrames. Every
statistic a later step needs (medians, fences, ranges, the latest sale time)
is a one-row aggregate joined back with a broadcast, so no value ever passes
through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import capitalize_first, parse_day, parse_plain_number, parse_sale_time, strip_space
from ..functions.joins import deal_out
from ..functions.ordering import forward_fill, materialize, store
from ..functions.stats import exact_percentiles
from ..sources.schemas import POS_LINE_COLUMNS

# A row with at least this many missing fields is treated as corrupt (more than 30% of 7 or 8 columns).
SPARSE_NULLS = 3


def null_count(cols: list[str]) -> Column:
    return sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))


def drop_sparse_rows(df: DataFrame, cols: list[str], max_nulls: int = SPARSE_NULLS) -> DataFrame:
    """Drop rows with ``max_nulls`` or more nulls among ``cols``."""
    return df.where(null_count(cols) < max_nulls)


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of an aggregate of at most one row to every row of ``df``.

    The aggregate is broadcast (its size is one row); if it is empty the columns are null.
    """
    return df.join(F.broadcast(one_row), how="left")


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one of each group of rows equal in every column (nulls compare equal)."""
    return df.distinct()


# --------------------------------------------------------------------------- building blocks

def impute_median(df: DataFrame, col: str) -> DataFrame:
    """Fill nulls of ``col`` with the interpolated median of its non-null values (whole column)."""
    med = exact_percentiles(df, col, {"_median": 0.5}, bounded=True)
    return with_scalars(df, med).withColumn(col, F.coalesce(F.col(col), F.col("_median"))).drop("_median")


def impute_constant(df: DataFrame, values: dict) -> DataFrame:
    """Fill nulls of each column with the given constant."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def parse_timestamps(df: DataFrame, col: str) -> DataFrame:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text to TIMESTAMP_NTZ; other text becomes null."""
    return df.withColumn(col, parse_sale_time(col))


def coerce_numeric(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Read text columns as plain numbers of the given type; anything else becomes null.
    Integral types truncate toward zero through double."""
    out = {}
    for c, t in types.items():
        v = parse_plain_number(c) if dict(df.dtypes)[c] == "string" else F.col(c)
        out[c] = v.cast(t)
    return df.withColumns(out)


def fill_missing_dates(df: DataFrame, col: str) -> DataFrame:
    """Every null ``col`` becomes the latest non-null value of the column."""
    latest = df.agg(F.max(col).alias("_latest"))
    return with_scalars(df, latest).withColumn(col, F.coalesce(F.col(col), F.col("_latest"))).drop("_latest")


def cap_outliers_iqr(df: DataFrame, col: str) -> DataFrame:
    """Below Q1 - 1.5 IQR becomes P5, then above Q3 + 1.5 IQR becomes P95; other values untouched."""
    arr = F.percentile(F.col(col), F.array(*[F.lit(p) for p in FENCE_PROBS])).alias("_c")
    fences = df.agg(arr).select(*_fence_columns("c"))
    return with_scalars(df, fences).withColumn(col, _cap(col, "c")).drop(
        *[f"c_{k}" for k in ("q1", "q3", "p05", "p95", "lower", "upper")])


def minmax_normalize(df: DataFrame, col: str, out: str) -> DataFrame:
    """(x - min) / (max - min) into ``out``; 0.0 for a constant column."""
    rng = df.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    span = F.col("_hi") - F.col("_lo")
    return with_scalars(df, rng).withColumn(
        out, F.when(span > 0, (F.col(col) - F.col("_lo")) / span).when(span == 0, F.lit(0.0))).drop("_lo", "_hi")


def standardize_text(df: DataFrame, strip: tuple[str, ...] = (), strip_lower: tuple[str, ...] = (),
                     strip_capitalize: tuple[str, ...] = ()) -> DataFrame:
    """Strip surrounding white space; optionally lower-case, or capitalise the first character
    and lower-case the rest. Nulls stay null."""
    cols = {c: strip_space(c) for c in strip}
    cols.update({c: F.lower(strip_space(c)) for c in strip_lower})
    cols.update({c: capitalize_first(strip_space(c)) for c in strip_capitalize})
    return df.withColumns(cols)


def force_non_negative(df: DataFrame) -> DataFrame:
    """Quantity becomes its absolute value truncated to a whole number; price its absolute value."""
    return df.withColumns({"quantity": F.abs("quantity").cast("bigint"), "unit_price": F.abs("unit_price")})


# --------------------------------------------------------------------------- customers

CUSTOMER_COLUMNS = ["customer_id", "customer_name", "email", "gender", "age", "store_location", "registration_date"]


@dataclass
class CustomerStages:
    raw: DataFrame
    deduped: DataFrame
    dense: DataFrame
    age_median: DataFrame
    parsed: DataFrame
    cleaned: DataFrame


def customer_stages(raw: DataFrame) -> CustomerStages:
    raw = raw.select(*CUSTOMER_COLUMNS)
    deduped = materialize(dedup_rows(raw))
    dense = drop_sparse_rows(deduped, CUSTOMER_COLUMNS)
    age_median = exact_percentiles(dense, "age", {"_age_median": 0.5}, bounded=True)
    filled = with_scalars(dense, age_median).select(
        "customer_id",
        strip_space("customer_name").alias("customer_name"),
        F.lower(strip_space("email")).alias("email"),
        F.coalesce(F.col("gender"), F.lit("Unknown")).alias("gender"),
        F.coalesce(F.col("age"), F.col("_age_median")).cast("bigint").alias("age"),
        strip_space("store_location").alias("store_location"),
        parse_day("registration_date").alias("registration_date"),
    )
    # Registration dates: a missing one takes the nearest earlier date in customer_id order.
    # Work on distinct ids only (a hot id is one row), then join the fill back.
    known = (filled.where(F.col("registration_date").isNotNull())
             .groupBy("customer_id").agg(F.max("registration_date").alias("_d"))
             .withColumn("_tag", F.lit(0)))
    missing = (filled.where(F.col("registration_date").isNull()).select("customer_id").distinct()
               .withColumn("_d", F.lit(None).cast("date")).withColumn("_tag", F.lit(1)))
    keys = known.unionByName(missing)
    filled_keys = forward_fill(keys, [F.col("customer_id").asc_nulls_first(), F.col("_tag").asc()], "_d", "_fill")
    fills = filled_keys.where(F.col("_tag") == 1).select(F.col("customer_id").alias("_cid"), "_fill")
    cleaned = (filled.join(fills, filled["customer_id"].eqNullSafe(fills["_cid"]), "left")
               .withColumn("registration_date", F.coalesce("registration_date", "_fill"))
               .select(*CUSTOMER_COLUMNS))
    return CustomerStages(raw, deduped, dense, age_median, filled, cleaned)


def clean_customers(raw: DataFrame) -> DataFrame:
    """Customer register: drop repeats and sparse rows, fill age (median) and gender
    ('Unknown'), strip text, lower-case e-mail, parse and forward-fill registration days."""
    return customer_stages(raw).cleaned


# --------------------------------------------------------------------------- products

PRODUCT_COLUMNS = ["product_id", "product_name", "category", "cost_price", "retail_price"]


def clean_products(raw: DataFrame) -> DataFrame:
    """Product catalogue: drop repeated rows, strip names, read prices as plain numbers
    (currency signs, decimal commas and tokens such as 'N/A' become null)."""
    d = dedup_rows(raw.select(*PRODUCT_COLUMNS))
    d = standardize_text(d, strip=("product_name",))
    return coerce_numeric(d, {"cost_price": "double", "retail_price": "double"}).select(*PRODUCT_COLUMNS)


# --------------------------------------------------------------------------- inventory

INVENTORY_COLUMNS = ["product_id", "current_stock", "reorder_level", "safety_stock", "lead_time_days",
                     "avg_daily_sales", "cost_price"]


def clean_inventory(raw: DataFrame) -> DataFrame:
    """Stock snapshot: drop repeated rows, fill missing stock figures with zero; the
    inventory cost passes through unchanged."""
    d = dedup_rows(raw.select(*INVENTORY_COLUMNS))
    filled = impute_constant(d, {"current_stock": 0, "reorder_level": 0, "safety_stock": 0, "lead_time_days": 0,
                                 "avg_daily_sales": 0.0})
    return coerce_numeric(filled, {"current_stock": "bigint", "reorder_level": "bigint", "safety_stock": "bigint",
                                   "lead_time_days": "bigint"}).select(*INVENTORY_COLUMNS)


# --------------------------------------------------------------------------- transactions


@dataclass
class TransactionStages:
    raw: DataFrame
    deduped: DataFrame
    dense: DataFrame
    parsed: DataFrame
    fill_stats: DataFrame
    filled: DataFrame
    fences: DataFrame
    capped: DataFrame
    price_range: DataFrame
    cleaned: DataFrame
    #: The cleaned lines whose sale time was read from the feed, not filled in.
    dated: DataFrame
    #: The cleaned lines with ``sent_price``, the price before filling and capping.
    with_sent_price: DataFrame


FENCE_PROBS = [0.25, 0.75, 0.05, 0.95]


def _fence_columns(prefix: str) -> list[Column]:
    """Q1, Q3, P5, P95 and the 1.5 x IQR fences from the percentile array ``_{prefix}``."""
    arr = F.col(f"_{prefix}")
    q1, q3 = arr[0], arr[1]
    return [q1.alias(f"{prefix}_q1"), q3.alias(f"{prefix}_q3"), arr[2].alias(f"{prefix}_p05"),
            arr[3].alias(f"{prefix}_p95"), (q1 - 1.5 * (q3 - q1)).alias(f"{prefix}_lower"),
            (q3 + 1.5 * (q3 - q1)).alias(f"{prefix}_upper")]


def _cap(col: str, prefix: str) -> Column:
    v = F.col(col)
    low = F.when(v < F.col(f"{prefix}_lower"), F.col(f"{prefix}_p05")).otherwise(v)
    return F.when(low > F.col(f"{prefix}_upper"), F.col(f"{prefix}_p95")).otherwise(low)


def _value_counts(seen: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col`` with the sums of their counts ``n`` (null is a value here)."""
    return seen.groupBy(F.col(col).alias("v")).agg(F.sum("n").alias("n"))


def _hist_percentile(v: Column, probs, n: Column) -> Column:
    return F.percentile(v, probs, n)


def dedup_lines(lines: DataFrame) -> DataFrame:
    """Keep one of each group of equal sale lines.

    Few lines repeat, so they are dealt out by content first: to look for repeats in each part of the feed before
    that would hold nearly all its lines in memory, or spill them."""
    return dedup_rows(deal_out(lines, *POS_LINE_COLUMNS))


def transaction_stages(raw: DataFrame) -> TransactionStages:
    lines = raw.select(*POS_LINE_COLUMNS)
    # Read at least twice, for the statistics and for the lines, so repeats are looked for once.
    deduped = store(dedup_lines(lines))
    dense = drop_sparse_rows(deduped, POS_LINE_COLUMNS)
    parsed = parse_timestamps(dense, "transaction_date")

    # All statistics come from one pass over the lines, which counts them by quantity and price and
    # notes the latest sale. The size of that table is set by the catalogue's price points and pack
    # sizes, not by the number of lines, so it is stored: the medians, fences,
    # 5th/95th percentiles and the capped price range are exact and need no other pass.
    seen = materialize(parsed.groupBy("quantity", "unit_price").agg(
        F.count(F.lit(1)).alias("n"), F.max("transaction_date").alias("latest")))
    hq, hp = _value_counts(seen, "quantity"), _value_counts(seen, "unit_price")
    latest = seen.agg(F.max("latest").alias("_latest"))
    med_q = hq.where(F.col("v").isNotNull()).agg(_hist_percentile(F.col("v"), F.lit(0.5), F.col("n")).alias("_med_q"))
    med_p = hp.where(F.col("v").isNotNull()).agg(_hist_percentile(F.col("v"), F.lit(0.5), F.col("n")).alias("_med_p"))
    round1 = with_scalars(with_scalars(latest, med_q), med_p)
    filled = with_scalars(parsed, round1).select(
        "transaction_id",
        F.coalesce("transaction_date", "_latest").alias("transaction_date"),
        F.col("transaction_date").isNotNull().alias("_dated"),
        "customer_id", "product_id",
        F.coalesce(F.col("quantity"), F.col("_med_q")).alias("quantity"),
        F.coalesce(F.col("unit_price"), F.col("_med_p")).alias("unit_price"),
        "store_location", "is_holiday", F.col("unit_price").alias("sent_price"),
    )

    # Second pass, on the histograms: missing values become the median, then interquartile fences.
    probs = F.array(*[F.lit(p) for p in FENCE_PROBS])
    hq_f = with_scalars(hq, med_q).select(F.coalesce("v", "_med_q").alias("v"), "n")
    hp_f = with_scalars(hp, med_p).select(F.coalesce("v", "_med_p").alias("v"), "n")
    fq = hq_f.agg(_hist_percentile(F.col("v"), probs, F.col("n")).alias("_q"))
    fp = hp_f.agg(_hist_percentile(F.col("v"), probs, F.col("n")).alias("_p"))
    fences = with_scalars(fq, fp).select(*_fence_columns("q"), *_fence_columns("p"))
    capped = with_scalars(filled, fences).select(
        "transaction_id", "transaction_date", "_dated", "customer_id", "product_id",
        _cap("quantity", "q").alias("quantity"),
        _cap("unit_price", "p").alias("unit_price"),
        "store_location", "is_holiday", "sent_price",
    )

    # Third pass, on the price histogram: range of the capped price.
    price_range = with_scalars(hp_f.where(F.col("v").isNotNull()), fences).agg(
        F.min(_cap("v", "p")).alias("_pmin"), F.max(_cap("v", "p")).alias("_pmax"))
    span = F.col("_pmax") - F.col("_pmin")
    normalised = with_scalars(capped, price_range).withColumn(
        "normalized_unit_price",
        F.when(span > 0, (F.col("unit_price") - F.col("_pmin")) / span).when(span == 0, F.lit(0.0)))
    done = force_non_negative(standardize_text(normalised, strip=("store_location",),
                                               strip_capitalize=("is_holiday",)))
    columns = ["transaction_id", "transaction_date", "customer_id", "product_id", "quantity", "unit_price",
               "store_location", "is_holiday", "normalized_unit_price"]
    return TransactionStages(raw, deduped, dense, parsed, round1, filled, fences, capped, price_range,
                             done.select(columns), done.where("_dated").select(columns),
                             done.select(*columns, "sent_price"))


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Sale-line feed: drop repeats and sparse rows, parse sale times (missing ones take the
    latest), fill quantity and price with their medians, cap outliers by the IQR rule,
    min-max normalise the price, standardise store and holiday text, and make quantity a
    non-negative whole number and price non-negative."""
    return transaction_stages(raw).cleaned
