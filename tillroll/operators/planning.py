"""Planning from sales history: demand forecasts, stock cover, refill reminders, retention and bundles.

"Dated lines" are cleaned sales lines whose sale time was read from the feed, not filled in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import pct
from ..functions.joins import deal_out
from ..functions.ordering import materialize
from .analytics import latest_sale_day
from .cleaning import with_scalars

#: Length of a forecast, and of the recent past that stock cover looks at.
HORIZON_DAYS = 30
#: Days of cover reported for a product that does not sell.
NO_DEMAND_DAYS = 999.0
#: How much each month counts against the one after it. At 0 only the latest month counts.
DECAYS = [0.0, 0.5, 0.7, 0.8, 0.9, 1.0]
REFILL_PURCHASE_DAYS = 3


def stock_cover_forecast(dated: DataFrame, inventory: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """Days of cover of each stock row at the product's actual sales in the last ``days`` days."""
    recent = with_scalars(dated, latest_sale_day(dated)).where(
        F.to_date("transaction_date") > F.date_sub("_as_of", days)).groupBy("product_id").agg(
        F.sum("quantity").alias("_units"))
    daily = F.col("recent_units") / F.lit(float(days))
    return (inventory.select("product_id", "current_stock").join(recent, "product_id", "left")
            .withColumn("recent_units", F.coalesce("_units", F.lit(0)).cast("bigint"))
            .select("product_id", "current_stock", "recent_units", daily.alias("recent_daily_sales"),
                    F.when(F.col("recent_units") == 0, F.lit(NO_DEMAND_DAYS))
                    .otherwise(F.col("current_stock") / F.nullif(daily, F.lit(0.0))).alias("days_of_cover")))


def demand_forecast(dated: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """Units each product will sell in the next ``days`` days, and a test of the method on the last ``days`` days.

    History is cut into months of ``days`` days, counted back from the latest sale. A forecast takes the
    level of all sales from the latest month, and the product's share of it from a weighted mean over the
    months since its first sale. The weights' decay is the one that would have forecast the latest known
    month best, so the back-test never looks at the month that it is tested on."""
    months = materialize(
        with_scalars(dated, latest_sale_day(dated))
        .groupBy("product_id", F.floor(F.datediff("_as_of", F.to_date("transaction_date")) / days).alias("month"))
        .agg(F.sum("quantity").alias("units")))
    totals = months.groupBy("month").agg(F.sum("units").alias("_total"))
    shares = months.join(totals, "month").withColumn("share", F.coalesce(F.try_divide("units", "_total"), F.lit(0.0)))
    level = months.agg(*[F.coalesce(F.sum(F.when(F.col("month") == o, F.col("units"))), F.lit(0)).alias(f"_level{o}")
                         for o in range(3)])

    def weighted(origin: int, decay: float) -> Column:
        """The weighted shares of the months from ``origin`` back."""
        age = F.col("month") - origin
        return F.sum(F.when(age >= 0, F.col("share") * F.pow(F.lit(decay), age)).otherwise(0.0))

    def weights(origin: int, decay: float) -> Column:
        """The weights of all months from ``origin`` back to the product's first, sold in or not."""
        n = F.greatest(F.col("_first") - origin + 1, F.lit(1))
        return n.cast("double") if decay == 1 else (1 - F.pow(F.lit(decay), n)) / (1 - decay)

    def forecast(origin: int, i: int) -> Column:
        mean = F.col(f"_s{origin}_{i}") / weights(origin, DECAYS[i])
        return F.when(F.col("_first") >= origin, mean * F.col(f"_level{origin}")).otherwise(0.0)

    cells = [(o, i) for o in range(3) for i in range(len(DECAYS))]
    sums = shares.groupBy("product_id").agg(
        F.max("month").alias("_first"),
        *[F.sum(F.when(F.col("month") == m, F.col("units")).otherwise(0)).alias(f"_units{m}") for m in range(2)],
        *[weighted(o, DECAYS[i]).alias(f"_s{o}_{i}") for o, i in cells])
    products = materialize(with_scalars(sums, level).select(
        "product_id", "_units0", "_units1", *[forecast(o, i).alias(f"_f{o}_{i}") for o, i in cells]))

    def best(origin: int) -> Column:
        """The decay whose forecasts made a month before ``origin`` missed that month's units least."""
        misses = [F.struct(F.sum(F.abs(F.col(f"_f{origin + 1}_{i}") - F.col(f"_units{origin}"))), F.lit(i))
                  for i in range(len(DECAYS))]
        return F.least(*misses)["col2"]

    chosen = products.agg(best(0).alias("_best0"), best(1).alias("_best1"))

    def chosen_forecast(origin: int) -> Column:
        return F.array(*[F.col(f"_f{origin}_{i}") for i in range(len(DECAYS))])[F.col(f"_best{origin}")]

    return with_scalars(products, chosen).select(
        "product_id", F.col("_units0").cast("bigint").alias("actual_units"),
        chosen_forecast(1).alias("backtest_units"), chosen_forecast(0).alias("next_units"))


def missed_refills(dated: DataFrame, customers: DataFrame, least_days: int = REFILL_PURCHASE_DAYS) -> DataFrame:
    """Registered customers who bought a product on ``least_days`` days or more, and whose last purchase lies
    further back than their usual gap between purchases."""
    days = dated.select("customer_id", "product_id", F.to_date("transaction_date").alias("_day")).join(
        customers.select("customer_id"), "customer_id", "left_semi").distinct()
    pairs = days.groupBy("customer_id", "product_id").agg(
        F.count("*").alias("purchase_days"), F.max("_day").alias("last_purchase"), F.min("_day").alias("_first"))
    gap = F.datediff("last_purchase", "_first") / (F.col("purchase_days") - 1)
    since = F.datediff("_as_of", "last_purchase")
    return (with_scalars(pairs.where(F.col("purchase_days") >= least_days), latest_sale_day(dated))
            .withColumn("usual_gap_days", gap).withColumn("days_overdue", since - F.col("usual_gap_days"))
            .where(F.col("days_overdue") > 0)
            .select("customer_id", "product_id", "purchase_days", "last_purchase", "usual_gap_days", "days_overdue"))


def active_months(dated: DataFrame) -> DataFrame:
    """The months in which each customer bought.

    Lines are dealt out first, as a part of the feed has few of one customer and month."""
    months = dated.select("customer_id", F.trunc("transaction_date", "month").alias("_month"))
    return deal_out(months, "customer_id", "_month").distinct()


def cohort_retention(dated: DataFrame, customers: DataFrame) -> DataFrame:
    """Of the registered customers who first bought in a month, how many bought in each month since."""
    # Down to one row for each month first, so the walk-in account has few rows in the join.
    active = active_months(dated).join(customers.select("customer_id"), "customer_id", "left_semi")
    first = F.min("_month").over(Window.partitionBy("customer_id"))
    since = F.months_between("_month", "_cohort").cast("bigint")
    counts = (active.withColumn("_cohort", first).groupBy("_cohort", since.alias("months_since"))
              .agg(F.count("*").alias("active_customers")))
    # Everyone buys in their first month. The window runs over one row for each pair of months.
    size = F.max("active_customers").over(Window.partitionBy("_cohort"))
    return counts.withColumn("cohort_size", size).select(
        F.date_format("_cohort", "yyyy-MM").alias("cohort_month"), "months_since", "cohort_size", "active_customers",
        pct(F.col("active_customers"), F.col("cohort_size")).alias("retention_pct"))


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share baskets, and how much more often they do than chance would have it (lift)."""
    held = materialize(lines.select("transaction_id", "product_id").distinct())
    baskets = held.agg(F.count_distinct("transaction_id").alias("_all"))
    single = held.groupBy("product_id").agg(F.count("*").alias("_n"))
    a = held.select("transaction_id", F.col("product_id").alias("product_a"))
    b = held.select("transaction_id", F.col("product_id").alias("product_b"))
    pairs = (a.join(b, "transaction_id").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("baskets_together")))
    pairs = (pairs.join(single.select(F.col("product_id").alias("product_a"), F.col("_n").alias("baskets_a")), "product_a")
             .join(single.select(F.col("product_id").alias("product_b"), F.col("_n").alias("baskets_b")), "product_b"))
    lift = (F.col("baskets_together").cast("double") * F.col("_all")
            / (F.col("baskets_a").cast("double") * F.col("baskets_b")))
    return with_scalars(pairs, baskets).select("product_a", "product_b", "baskets_together", "baskets_a", "baskets_b",
                                               lift.alias("lift"))


#: Days without a purchase after which a customer counts as lost, and purchases that tell as much as the average.
CHURN_DAYS, PRIOR_CUSTOMERS = 120, 20


def churn_forecast(dated: DataFrame, customers: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """The risk that a registered customer buys nothing for ``days`` days, and a test of the forecast on the last ``days``.

    Customers are alike if their last purchase lies equally many months back and they bought on equally many days. The
    risk of such a group is the share of it that lapsed one period earlier, drawn towards the share of all customers where
    the group is small. So a forecast only looks at what was known when its period began."""
    lines = dated.select("customer_id", F.to_date("transaction_date").alias("_day")).distinct().join(
        customers.select("customer_id"), "customer_id", "left_semi")
    lines = materialize(lines)
    age = F.datediff("_as_of", "_day")
    origins = range(3)  # now, and one and two periods ago

    def known(origin: int) -> Column:
        return F.when(F.col("_age") >= origin * days, F.col("_age") - origin * days)

    buyers = lines.crossJoin(F.broadcast(lines.agg(F.max("_day").alias("_as_of")))).withColumn("_age", age).groupBy("customer_id").agg(
        *[F.floor(F.min(known(o)) / 30).alias(f"_recency{o}") for o in origins],
        *[F.least(F.count(known(o)), F.lit(6)).alias(f"_count{o}") for o in origins],
        *[(F.count_if(F.floor(F.col("_age") / days) == o - 1) == 0).alias(f"_lapsed{o}") for o in origins[1:]])
    buyers = materialize(buyers)

    def with_risk(rows: DataFrame, origin: int, name: str) -> DataFrame:
        """Risks at an origin, by what became of the customers of the period before."""
        past = buyers.where(F.col(f"_count{origin + 1}") > 0)
        lapsed = F.col(f"_lapsed{origin + 1}").cast("double")
        overall = past.agg(F.coalesce(F.avg(lapsed), F.lit(0.5)).alias("_overall"))
        groups = past.groupBy(F.col(f"_recency{origin + 1}").alias(f"_recency{origin}"), F.col(f"_count{origin + 1}").alias(f"_count{origin}")).agg(
            F.count("*").alias("_n"), F.sum(lapsed).alias("_gone"))
        seen = F.coalesce("_n", F.lit(0))
        risk = (F.coalesce("_gone", F.lit(0.0)) + PRIOR_CUSTOMERS * F.col("_overall")) / (seen + PRIOR_CUSTOMERS)
        return with_scalars(rows.join(groups, [f"_recency{origin}", f"_count{origin}"], "left"), overall).withColumn(
            name, F.when(F.col(f"_count{origin}") > 0, risk)).drop("_n", "_gone", "_overall")

    return with_risk(with_risk(buyers, 1, "backtest_risk"), 0, "next_risk").select(
        "customer_id", F.when(F.col("_count1") > 0, F.col("_lapsed1")).alias("lapsed"), "backtest_risk", "next_risk")


def store_product_mix(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units of each product in each store, against what the store would sell if it sold like the whole chain.

    There is a row for every store and product, so also for what a store never sold. Lines without a store or with a
    product that the catalogue lacks don't count."""
    units = materialize(
        lines.where("store_location IS NOT NULL").groupBy(F.lower("store_location").alias("store"), "product_id")
        .agg(F.sum("quantity").cast("bigint").alias("units")).join(products.select("product_id"), "product_id", "left_semi"))
    stores = units.groupBy("store").agg(F.sum("units").alias("_store"))
    sold = units.groupBy("product_id").agg(F.sum("units").alias("_product"))
    grid = with_scalars(stores.crossJoin(sold), units.agg(F.sum("units").alias("_all")))
    expected = F.coalesce(F.try_divide(F.col("_store").cast("double") * F.col("_product"), F.col("_all").cast("double")), F.lit(0.0))
    return (grid.join(units, ["store", "product_id"], "left").withColumn("expected_units", expected)
            .select("store", "product_id", F.coalesce("units", F.lit(0)).cast("bigint").alias("units"), "expected_units",
                    F.try_divide(F.coalesce("units", F.lit(0)).cast("double"), F.col("expected_units")).alias("mix_index")))
