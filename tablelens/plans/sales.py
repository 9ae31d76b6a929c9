"""Retail jobs over order lines and reported returns.

Order lines arrive from a spreadsheet feed: rows may be replayed under the same
``row_id`` (identical copies), text keeps its case and trailing spaces, and one
wholesale customer can hold a large share of all lines. Unless a job says otherwise all
physical rows count, ``order_year`` is the calendar year of ``order_date`` with NULL dates
forming one group, and text is compared exactly.

Money columns are DECIMAL(18,4). Sums are exact DECIMAL sums, rounded as DECIMAL and cast
to DOUBLE last, so results do not depend on partitioning or row order.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.functions.expressions import (
    exact_ratio,
    ranking_ratio,
    ratio,
    round_money,
    undiscount,
)
from tablelens.operators.aggregates import approx_cardinalities, cardinalities
from tablelens.operators.cleaning import (
    duplicate_rows,
    exclude_rows,
    incomplete_rows,
)
from tablelens.operators.windows import (
    period_growth,
    rank_by,
    top_k,
    top_k_per_group,
)
from tablelens.sources.tables import load_known, preview

# Fields the retail analyses rely on; a line missing any of them is incomplete.
REQUIRED_FIELDS = (
    "order_date",
    "order_id",
    "segment",
    "customer_id",
    "state",
    "country",
    "product_id",
)

# Fields whose concatenated text fingerprints an order line, in this order.
FINGERPRINT_FIELDS = (
    "order_id",
    "customer_id",
    "product_id",
    "sub_category",
    "segment",
    "sales",
    "quantity",
)

# Row ids of known bad lines left out of the yearly trend, cardinalities and return rates.
EXCLUDED_ROW_IDS = (3407,)

# Categories the category report runs for by default.
DEFAULT_CATEGORIES = ("Furniture", "Technology", "Office Supplies")

# Sub-categories the sub-category report runs for by default.
DEFAULT_SUB_CATEGORIES = ("Tables", "Bookcases", "Paper")


# The date the feed writes when an order date is unknown.
PLACEHOLDER_DATE = "1900-01-01"


def known_date(c: str = "order_date") -> Column:
    """The order date, NULL when it is missing or the feed's placeholder date."""
    return F.when(F.col(c) != F.to_date(F.lit(PLACEHOLDER_DATE)), F.col(c))


def order_year(date_col: str = "order_date") -> Column:
    return F.year(F.col(date_col)).alias("order_year")


def distinct_lines(orders: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per ``row_id``, with ``cols``. Lines sharing a row id are whole-row replays,
    so removing equal rows leaves one copy of each line. That is a hash aggregate on the
    selected columns, combined on the map side, and only ``cols`` (and the row id) are
    shuffled; picking one row per key instead would need a sort-based aggregate."""
    keep = [c for c in dict.fromkeys(cols or orders.columns) if c != "row_id"]
    return orders.select("row_id", *keep).distinct()


# ---------------------------------------------------------------------------------------
# Inspection and data quality
# ---------------------------------------------------------------------------------------


def missing_values(orders: DataFrame) -> DataFrame:
    """One row: the number of lines missing any required field (repeats counted)."""
    return incomplete_rows(orders, REQUIRED_FIELDS).agg(
        F.count(F.lit(1)).alias("missing_values")
    )


def incomplete_lines(orders: DataFrame) -> DataFrame:
    """Every line missing any required field, with its row id and those fields."""
    return incomplete_rows(orders, REQUIRED_FIELDS).select("row_id", *REQUIRED_FIELDS)


def fingerprint_duplicates(orders: DataFrame) -> DataFrame:
    """Second and later lines sharing a content fingerprint, numbered by row id."""
    return duplicate_rows(orders, FINGERPRINT_FIELDS, "row_id").select(
        "unique_id", "row_id", "row_rank"
    )


def exact_duplicates(orders: DataFrame) -> DataFrame:
    """Second and later lines equal in the fingerprint fields themselves (NULL = NULL)."""
    return duplicate_rows(orders, FINGERPRINT_FIELDS, "row_id", exact=True).select(
        *FINGERPRINT_FIELDS, "row_id", "row_rank"
    )


def store_cardinalities(orders: DataFrame, exclude: Iterable = EXCLUDED_ROW_IDS) -> DataFrame:
    """One row of exact distinct counts of categories, segments, sub-categories, states and
    countries, after dropping excluded (and NULL) row ids."""
    kept = exclude_rows(orders, "row_id", exclude)
    return cardinalities(
        kept,
        {
            "no_of_category": "category",
            "no_of_segment": "segment",
            "no_of_subcategory": "sub_category",
            "no_of_states": "state",
            "no_of_countries": "country",
        },
    )


def approx_yearly_cardinalities(orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per order year, sketch-based distinct counts of customers, orders, products, states
    and categories (HyperLogLog with 2^lg_config_k buckets, about 0.8% error)."""
    return approx_cardinalities(
        orders.select(order_year(), "customer_id", "order_id", "product_id", "state", "category"),
        {
            "customers": "customer_id",
            "orders": "order_id",
            "products": "product_id",
            "states": "state",
            "categories": "category",
        },
        by=["order_year"],
        lg_config_k=lg_config_k,
    )


# ---------------------------------------------------------------------------------------
# Trends
# ---------------------------------------------------------------------------------------


def yearly_trend(orders: DataFrame, exclude: Iterable = EXCLUDED_ROW_IDS) -> DataFrame:
    """Revenue, orders and profit per year, with growth against the previous year present.

    Growth uses the unrounded sums of sales, quantity and profit; the NULL year sorts
    first and is the first real year's base.
    """
    kept = exclude_rows(orders, "row_id", exclude)
    agg = kept.groupBy(order_year()).agg(
        F.sum("sales").alias("_sales"),
        F.count_distinct("order_id").alias("no_of_orders"),
        F.sum("profit").alias("_profit"),
        F.sum("quantity").alias("_quantity"),
    )
    grown = period_growth(
        agg,
        "order_year",
        {
            "revenue_growth_percentage": "_sales",
            "volume_growth_percentage": "_quantity",
            "profit_growth_percentage": "_profit",
        },
    )
    return grown.select(
        "order_year",
        round_money("_sales", 0).alias("revenue"),
        "no_of_orders",
        round_money("_profit", 0).alias("profit"),
        "revenue_growth_percentage",
        "volume_growth_percentage",
        "profit_growth_percentage",
    )


def dimension_yearly_growth(
    orders: DataFrame, dimension: str, exclude: Iterable = EXCLUDED_ROW_IDS
) -> DataFrame:
    """Revenue, orders and profit per value of ``dimension`` and year, with growth against
    the same value's previous year present. Growth uses the unrounded sums."""
    kept = exclude_rows(orders, "row_id", exclude)
    agg = kept.groupBy(dimension, order_year()).agg(
        F.sum("sales").alias("_sales"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("profit").alias("_profit"),
    )
    grown = period_growth(
        agg,
        "order_year",
        {"revenue_growth_percentage": "_sales", "profit_growth_percentage": "_profit"},
        by=[dimension],
    )
    return grown.select(
        dimension,
        "order_year",
        round_money("_sales", 0).alias("revenue"),
        "orders",
        round_money("_profit", 0).alias("profit"),
        "revenue_growth_percentage",
        "profit_growth_percentage",
    )


def region_yearly_growth(orders: DataFrame, exclude: Iterable = EXCLUDED_ROW_IDS) -> DataFrame:
    """Revenue, orders and profit per region and year, with growth against the region's
    previous year present."""
    return dimension_yearly_growth(orders, "region", exclude)


def segment_yearly_growth(orders: DataFrame, exclude: Iterable = EXCLUDED_ROW_IDS) -> DataFrame:
    """Revenue, orders and profit per customer segment and year, with growth against the
    segment's previous year present: which kind of customer drives growth."""
    return dimension_yearly_growth(orders, "segment", exclude)


def ship_mode_profit(orders: DataFrame) -> DataFrame:
    """Per ship mode and segment over distinct lines (replays count once): lines, orders,
    revenue, profit, margin and mean discount, to see whether faster shipping pays.

    Revenue and profit are exact sums rounded to cents; ``profit_margin`` is profit over
    revenue in percent (NULL without revenue) and ``average_discount`` the mean line
    discount in percent, both to one place.
    """
    lines = distinct_lines(orders, ["ship_mode", "segment", "order_id", "sales", "profit", "discount"])
    agg = lines.groupBy("ship_mode", "segment").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("sales").alias("_sales"),
        F.sum("profit").alias("_profit"),
        F.sum("discount").alias("_discount"),
        F.count("discount").alias("_discounted"),
    )
    return agg.select(
        "ship_mode",
        "segment",
        "lines",
        "orders",
        round_money("_sales", 2).alias("revenue"),
        round_money("_profit", 2).alias("profit"),
        round_money(exact_ratio("_profit", "_sales", 100), 1).alias("profit_margin"),
        round_money(exact_ratio("_discount", "_discounted", 100), 1).alias("average_discount"),
    )


def products_per_year(orders: DataFrame, with_year: bool = False) -> DataFrame:
    """Distinct products sold per order year; the year is shown only with ``with_year``."""
    agg = orders.groupBy(order_year()).agg(F.count_distinct("product_id").alias("unique_products"))
    return agg if with_year else agg.select("unique_products")


def new_products_per_year(orders: DataFrame) -> DataFrame:
    """Per year that is some product's first year: products first sold then, and all
    products sold then. Rows without a product or a date are ignored."""
    dated = orders.where(F.col("product_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "product_id", order_year()
    )
    # One row per product and year, so a product's window holds a few rows.
    first = F.min("order_year").over(Window.partitionBy("product_id"))
    return (
        dated.distinct()
        .withColumn("_new", F.col("order_year") == first)
        .groupBy("order_year")
        .agg(F.count_if("_new").alias("new_products"), F.count(F.lit(1)).alias("products_sold"))
        .where(F.col("new_products") > 0)
    )


def running_revenue_by_category(orders: DataFrame) -> DataFrame:
    """Yearly and cumulative revenue and profit per category, over dated lines."""
    dated = orders.where(F.col("order_date").isNotNull())
    agg = dated.groupBy("category", order_year()).agg(
        F.sum("sales").alias("_revenue"), F.sum("profit").alias("_profit")
    )
    w = (
        Window.partitionBy("category")
        .orderBy("order_year")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return agg.select(
        "category",
        "order_year",
        F.col("_revenue").cast("double").alias("revenue"),
        F.col("_profit").cast("double").alias("profit"),
        F.sum("_revenue").over(w).cast("double").alias("running_revenue"),
        F.sum("_profit").over(w).cast("double").alias("running_profit"),
    )


def category_year_share(orders: DataFrame) -> DataFrame:
    """Each category's revenue, share of its year's revenue in percent, and order count."""
    agg = orders.groupBy(order_year(), "category").agg(
        F.sum("sales").alias("_revenue"), F.count_distinct("order_id").alias("orders")
    )
    year_total = F.sum("_revenue").over(Window.partitionBy("order_year"))
    return agg.select(
        "order_year",
        "category",
        F.col("_revenue").cast("double").alias("revenue"),
        ratio(F.col("_revenue"), year_total, 100.0).alias("revenue_share"),
        "orders",
    )


# ---------------------------------------------------------------------------------------
# Category and sub-category reports
# ---------------------------------------------------------------------------------------


def _only(df: DataFrame, column: str, values: str | Iterable[str] | None) -> DataFrame:
    if values is None:
        return df
    chosen = [values] if isinstance(values, str) else list(values)
    return df.where(F.col(column).isin(chosen))


def category_statistics(
    orders: DataFrame,
    categories: str | Iterable[str] | None = DEFAULT_CATEGORIES,
    ordered: bool = True,
) -> DataFrame:
    """Per category and year: revenue, orders, products, order value and unit price.

    Accepts one category, several, or None for all; running once per category gives the
    same rows. Presented by year ascending, then order count descending.
    """
    agg = (
        _only(orders, "category", categories)
        .groupBy("category", order_year())
        .agg(
            F.sum("sales").alias("_sales"),
            F.count_distinct("order_id").alias("no_of_orders"),
            F.count_distinct("product_id").alias("unique_products"),
            F.sum("quantity").alias("_quantity"),
        )
    )
    out = agg.select(
        "category",
        "order_year",
        round_money("_sales", 2).alias("revenue"),
        "no_of_orders",
        "unique_products",
        round_money(exact_ratio("_sales", "no_of_orders"), 2).alias("order_value"),
        round_money(exact_ratio("_sales", "_quantity"), 2).alias("unit_price"),
    )
    if not ordered:
        return out
    return out.orderBy(F.col("order_year").asc_nulls_first(), F.col("no_of_orders").desc())


def _discount_measures(orders: DataFrame, keys: Sequence[Column | str], average: bool) -> DataFrame:
    """Revenue, volume, orders, cost, profit and discount measures per group.

    u = sales / (1 - discount) is the amount before discount, NULL for a full discount.
    Row quotients are exact DECIMALs (10 places), so their sums are order independent.
    """
    u = undiscount("sales", "discount")
    cost = F.try_divide(F.col("sales") - F.col("profit"), F.lit(1) - F.col("discount"))
    measures = [
        F.sum("sales").alias("_revenue"),
        F.sum("quantity").alias("quantity_bought"),
        F.count_distinct("order_id").alias("orders"),
        F.sum(cost).alias("_cost"),
        F.sum("profit").alias("_profit"),
        F.sum(u - F.col("sales")).alias("_discount_value"),
        F.sum(u).alias("_undiscounted"),
    ]
    if average:
        measures += [F.sum("discount").alias("_discount"), F.count("discount").alias("_discounted")]
    return orders.groupBy(*keys).agg(*measures)


def _discount_columns(average: bool) -> list[Column]:
    cols = [
        F.col("_revenue").cast("double").alias("revenue"),
        F.col("quantity_bought"),
        F.col("orders"),
        F.col("_cost").cast("double").alias("cost"),
        F.col("_profit").cast("double").alias("profit"),
        F.col("_discount_value").cast("double").alias("discount_value"),
        F.col("_undiscounted").cast("double").alias("undiscounted_revenue"),
    ]
    if average:
        cols.append(round_money(exact_ratio("_discount", "_discounted", 100), 1).alias("average_discount"))
    cols.append(
        round_money(exact_ratio("_discount_value", "_undiscounted", 100), 1).alias(
            "discount_percentage"
        )
    )
    return cols


def subcategory_analysis(
    orders: DataFrame,
    sub_categories: str | Iterable[str] | None = DEFAULT_SUB_CATEGORIES,
    ordered: bool = True,
) -> DataFrame:
    """Per region, sub-category and year for chosen sub-categories (None for all):
    revenue, volume, orders, cost, profit and discount measures; presented by discount
    percentage descending."""
    agg = _discount_measures(
        _only(orders, "sub_category", sub_categories),
        ["region", "sub_category", order_year()],
        average=False,
    )
    out = agg.select("region", "sub_category", "order_year", *_discount_columns(False))
    return out.orderBy(F.col("discount_percentage").desc()) if ordered else out


def top_profit(orders: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` most profitable (region, year, sub-category) groups with their discount
    measures, including the unweighted average discount."""
    agg = _discount_measures(orders, ["region", order_year(), "sub_category"], average=True)
    best = top_k(
        agg,
        k,
        [
            F.col("_profit").desc_nulls_last(),
            F.col("region").asc_nulls_first(),
            F.col("order_year").asc_nulls_first(),
            F.col("sub_category").asc_nulls_first(),
        ],
    )
    return best.select("region", "order_year", "sub_category", *_discount_columns(True))


def margin_rank(orders: DataFrame) -> DataFrame:
    """Profit and margin of every (category, sub-category), dense-ranked by unrounded margin."""
    agg = orders.groupBy("category", "sub_category").agg(
        F.sum("profit").alias("_profit"), F.sum("sales").alias("_sales")
    )
    ranked = rank_by(agg, ranking_ratio("_profit", "_sales"), name="margin_rank")
    return ranked.select(
        round_money("_profit", 0).alias("profit"),
        "sub_category",
        "category",
        round_money(exact_ratio("_profit", "_sales", 100), 1).alias("profit_margin"),
        F.col("margin_rank").cast("int"),
    )


def state_profit_rank(orders: DataFrame) -> DataFrame:
    """Revenue, profit and margin per (region, state), dense-ranked within the region."""
    agg = orders.groupBy("region", "state").agg(
        F.sum("sales").alias("_sales"), F.sum("profit").alias("_profit")
    )
    ranked = rank_by(agg, ranking_ratio("_profit", "_sales"), by=["region"], name="region_rank")
    return ranked.select(
        "region",
        "state",
        F.col("_sales").cast("double").alias("revenue"),
        F.col("_profit").cast("double").alias("profit"),
        round_money(exact_ratio("_profit", "_sales", 100), 1).alias("profit_margin"),
        F.col("region_rank").cast("int"),
    )


def largest_losses(orders: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` (year, sub-category, category) groups with the lowest total profit."""
    agg = orders.groupBy(order_year(), "sub_category", "category").agg(
        F.sum("profit").alias("_profit")
    )
    worst = top_k(
        agg,
        k,
        [
            F.col("_profit").asc_nulls_first(),
            F.col("order_year").asc_nulls_first(),
            F.col("category").asc_nulls_first(),
            F.col("sub_category").asc_nulls_first(),
        ],
    )
    return worst.select(
        "order_year", F.col("_profit").cast("double").alias("profit"), "sub_category", "category"
    )


def discount_level_profit(orders: DataFrame) -> DataFrame:
    """Lines, revenue, profit, margin and loss-making lines per (sub-category, discount)."""
    agg = orders.groupBy("sub_category", "discount").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales").alias("_sales"),
        F.sum("profit").alias("_profit"),
        F.count_if(F.col("profit") < 0).alias("loss_lines"),
    )
    return agg.select(
        "sub_category",
        "discount",
        "lines",
        F.col("_sales").cast("double").alias("revenue"),
        F.col("_profit").cast("double").alias("profit"),
        round_money(exact_ratio("_profit", "_sales", 100), 1).alias("profit_margin"),
        "loss_lines",
    )


def discount_break_even(orders: DataFrame) -> DataFrame:
    """Per sub-category over distinct lines with a discount: the lowest discount level
    whose lines lose money in total, and how much revenue is sold at or beyond it.

    A level's margin is its profit over its revenue. ``break_even_discount`` is the
    lowest level with a total loss (NULL when every level makes money);
    ``margin_without_discount`` is the margin of undiscounted lines (NULL without any);
    ``revenue_share_beyond`` is the percent of the sub-category's revenue sold at a
    discount of at least the break-even level. The per-level table has one row per
    sub-category and discount level, so the second step works on a few rows.

    Columns: sub_category, discount_levels, margin_without_discount,
    break_even_discount, revenue_share_beyond.
    """
    lines = distinct_lines(orders, ["sub_category", "discount", "sales", "profit"]).where(
        F.col("sub_category").isNotNull() & F.col("discount").isNotNull()
    )
    levels = lines.groupBy("sub_category", "discount").agg(
        F.sum("sales").alias("_sales"), F.sum("profit").alias("_profit")
    )
    margin = exact_ratio("_profit", "_sales", 100)
    per_sub = Window.partitionBy("sub_category")
    marked = levels.withColumn(
        "_break_even", F.min(F.when(F.col("_profit") < 0, F.col("discount"))).over(per_sub)
    )
    return marked.groupBy("sub_category").agg(
        F.count(F.lit(1)).alias("discount_levels"),
        round_money(F.max(F.when(F.col("discount") == 0, margin)), 1).alias("margin_without_discount"),
        F.first("_break_even").cast("double").alias("break_even_discount"),
        round_money(
            exact_ratio(
                F.sum(F.when(F.col("discount") >= F.col("_break_even"), F.col("_sales"))),
                F.sum("_sales"),
                100.0,
            ),
            1,
        ).alias("revenue_share_beyond"),
    )


def top_products_per_year(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue in each year (dated lines with a product)."""
    agg = (
        orders.where(F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy(order_year(), "product_id")
        .agg(F.sum("sales").alias("_revenue"), F.sum("quantity").alias("quantity"))
    )
    best = top_k_per_group(
        agg,
        ["order_year"],
        k,
        [F.col("_revenue").desc_nulls_last(), F.col("product_id").asc()],
    )
    return best.select(
        "order_year",
        F.col("position").cast("int"),
        "product_id",
        F.col("_revenue").cast("double").alias("revenue"),
        "quantity",
    )


# ---------------------------------------------------------------------------------------
# Customers
# ---------------------------------------------------------------------------------------


def customer_summary(orders: DataFrame) -> DataFrame:
    """Per customer over distinct lines: orders, lines, quantity, revenue, profit and the
    first and last order dates. Every measure combines on the map side, so a customer
    holding a tenth of all lines is not sent to one task."""
    lines = distinct_lines(
        orders, ["customer_id", "order_id", "quantity", "sales", "profit", "order_date"]
    )
    return lines.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("sales").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


def customer_retention(orders: DataFrame) -> DataFrame:
    """Cohort retention: customers grouped by the year of their first known order, and for
    each later year the number and share of them who ordered again.

    Only lines with a customer and a known order date count (the feed's placeholder date
    is unknown). The customer-year pairs are made distinct on the map side first, so a
    customer with millions of lines adds at most one row per year to the shuffle, and
    a customer's window holds one row per year. ``retention_pct`` is active customers
    over the cohort's size, in percent to two places; the cohort's own year is 100.

    Columns: cohort_year, order_year, years_since_first, cohort_customers,
    active_customers, retention_pct.
    """
    active = (
        orders.where(F.col("customer_id").isNotNull())
        .select("customer_id", F.year(known_date()).alias("order_year"))
        .where(F.col("order_year").isNotNull())
        .distinct()
    )
    first = F.min("order_year").over(Window.partitionBy("customer_id"))
    per = (
        active.withColumn("cohort_year", first)
        .groupBy("cohort_year", "order_year")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    cohort = Window.partitionBy("cohort_year")
    size = F.max(
        F.when(F.col("order_year") == F.col("cohort_year"), F.col("active_customers"))
    ).over(cohort)
    return per.select(
        "cohort_year",
        "order_year",
        (F.col("order_year") - F.col("cohort_year")).alias("years_since_first"),
        size.alias("cohort_customers"),
        "active_customers",
        round_money(exact_ratio("active_customers", size, 100), 2).alias("retention_pct"),
    )


def customer_concentration(orders: DataFrame, min_line_share: float = 0.01) -> DataFrame:
    """Customers holding at least ``min_line_share`` of all distinct lines, with their
    line and revenue shares. Grand totals come from scalar subqueries."""
    lines = distinct_lines(orders, ["customer_id", "sales"])
    per = lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales").alias("_revenue"),
        # Aggregated, so that the filter below stays there and both uses share one shuffle.
        F.count("customer_id").alias("_known"),
    )
    all_lines = per.agg(F.sum("lines")).scalar()
    all_sales = per.agg(F.sum("_revenue")).scalar()
    return (
        per.where(F.col("_known") > 0).select(
            "customer_id",
            "lines",
            ratio(F.col("lines"), all_lines).alias("line_share"),
            F.col("_revenue").cast("double").alias("revenue"),
            ratio(F.col("_revenue"), all_sales).alias("revenue_share"),
        )
        .where(F.col("line_share") >= min_line_share)
    )


def order_value_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per order year: orders with a value, and approximate median and 90th percentile of
    order value (sum of sales over the order's distinct lines). ``accuracy`` bounds the
    rank error at 1/accuracy of the count."""
    lines = distinct_lines(orders, ["order_id", "order_date", "sales"]).where(
        F.col("order_id").isNotNull()
    )
    per_order = (
        lines.groupBy("order_id")
        .agg(F.sum("sales").alias("_value"), F.min("order_date").alias("_first"))
        .where(F.col("_value").isNotNull())
    )
    value = F.col("_value").cast("double")
    return per_order.groupBy(F.year("_first").alias("order_year")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx(value, 0.5, accuracy).alias("median_value"),
        F.percentile_approx(value, 0.9, accuracy).alias("p90_value"),
    )


# ---------------------------------------------------------------------------------------
# Returns
# ---------------------------------------------------------------------------------------


def _return_rate(
    orders: DataFrame, returns: DataFrame, keys: Sequence[Column | str], exclude: Iterable
) -> DataFrame:
    kept = exclude_rows(orders, "row_id", exclude)
    # Both sides are made distinct before the join: one row per (group, order) and per
    # returned order id, so repeated lines and repeated reports do not fan the join out.
    group_orders = kept.select(*keys, "order_id").distinct()
    group_cols = [c for c in group_orders.columns if c != "order_id"]
    returned = (
        returns.select("order_id")
        .where(F.col("order_id").isNotNull())
        .distinct()
        .withColumn("_returned", F.lit(1))
    )
    flagged = group_orders.join(returned, on="order_id", how="left")
    agg = flagged.groupBy(*group_cols).agg(
        F.count("order_id").alias("total_orders"), F.count("_returned").alias("returned_orders")
    )
    return agg.withColumn(
        "return_percentage",
        round_money(exact_ratio("returned_orders", "total_orders", 100), 5),
    )


def return_rate(
    orders: DataFrame, returns: DataFrame, exclude: Iterable = EXCLUDED_ROW_IDS
) -> DataFrame:
    """Orders, returned orders and their share in percent per order year."""
    return _return_rate(orders, returns, [order_year()], exclude).select(
        "order_year", "total_orders", "returned_orders", "return_percentage"
    )


def return_rate_by_region(
    orders: DataFrame, returns: DataFrame, exclude: Iterable = EXCLUDED_ROW_IDS
) -> DataFrame:
    """Orders, returned orders and their share in percent per region and order year."""
    return _return_rate(orders, returns, ["region", order_year()], exclude).select(
        "region", "order_year", "total_orders", "returned_orders", "return_percentage"
    )


# ---------------------------------------------------------------------------------------
# Jobs over a location holding the raw tables
# ---------------------------------------------------------------------------------------


def _orders(spark: SparkSession, location: str) -> DataFrame:
    return load_known(spark, location, "order_lines")


def _returns(spark: SparkSession, location: str) -> DataFrame:
    return load_known(spark, location, "order_returns")


def order_lines_preview(spark: SparkSession, location: str, n: int = 100) -> DataFrame:
    """A quick sample of ``n`` raw order lines, in no defined order."""
    return preview(_orders(spark, location), n)


def sales_missing_values(spark: SparkSession, location: str) -> DataFrame:
    return missing_values(_orders(spark, location))


def sales_incomplete_rows(spark: SparkSession, location: str) -> DataFrame:
    return incomplete_lines(_orders(spark, location))


def sales_duplicate_rows(spark: SparkSession, location: str) -> DataFrame:
    return fingerprint_duplicates(_orders(spark, location))


def sales_exact_duplicate_rows(spark: SparkSession, location: str) -> DataFrame:
    return exact_duplicates(_orders(spark, location))


def sales_cardinalities(spark: SparkSession, location: str) -> DataFrame:
    return store_cardinalities(_orders(spark, location))


def sales_approx_cardinalities(spark: SparkSession, location: str) -> DataFrame:
    return approx_yearly_cardinalities(_orders(spark, location))


def sales_yearly_trend(spark: SparkSession, location: str) -> DataFrame:
    return yearly_trend(_orders(spark, location))


def sales_region_yearly_growth(spark: SparkSession, location: str) -> DataFrame:
    return region_yearly_growth(_orders(spark, location))


def sales_segment_yearly_growth(spark: SparkSession, location: str) -> DataFrame:
    return segment_yearly_growth(_orders(spark, location))


def sales_ship_mode_profit(spark: SparkSession, location: str) -> DataFrame:
    return ship_mode_profit(_orders(spark, location))


def sales_products_per_year(spark: SparkSession, location: str) -> DataFrame:
    return products_per_year(_orders(spark, location))


def sales_products_per_year_labeled(spark: SparkSession, location: str) -> DataFrame:
    return products_per_year(_orders(spark, location), with_year=True)


def sales_new_products_per_year(spark: SparkSession, location: str) -> DataFrame:
    return new_products_per_year(_orders(spark, location))


def sales_running_revenue_by_category(spark: SparkSession, location: str) -> DataFrame:
    return running_revenue_by_category(_orders(spark, location))


def sales_category_year_share(spark: SparkSession, location: str) -> DataFrame:
    return category_year_share(_orders(spark, location))


def sales_category_statistics(spark: SparkSession, location: str) -> DataFrame:
    return category_statistics(_orders(spark, location))


def sales_subcategory_analysis(spark: SparkSession, location: str) -> DataFrame:
    return subcategory_analysis(_orders(spark, location))


def sales_top_profit(spark: SparkSession, location: str) -> DataFrame:
    return top_profit(_orders(spark, location))


def sales_margin_rank(spark: SparkSession, location: str) -> DataFrame:
    return margin_rank(_orders(spark, location))


def sales_state_profit_rank(spark: SparkSession, location: str) -> DataFrame:
    return state_profit_rank(_orders(spark, location))


def sales_largest_losses(spark: SparkSession, location: str) -> DataFrame:
    return largest_losses(_orders(spark, location))


def sales_discount_level_profit(spark: SparkSession, location: str) -> DataFrame:
    return discount_level_profit(_orders(spark, location))


def sales_discount_break_even(spark: SparkSession, location: str) -> DataFrame:
    return discount_break_even(_orders(spark, location))


def sales_top_products_per_year(spark: SparkSession, location: str) -> DataFrame:
    return top_products_per_year(_orders(spark, location))


def sales_customer_summary(spark: SparkSession, location: str) -> DataFrame:
    return customer_summary(_orders(spark, location))


def sales_customer_retention(spark: SparkSession, location: str) -> DataFrame:
    return customer_retention(_orders(spark, location))


def sales_customer_concentration(spark: SparkSession, location: str) -> DataFrame:
    return customer_concentration(_orders(spark, location))


def sales_order_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return order_value_quantiles(_orders(spark, location))


def sales_return_rate(spark: SparkSession, location: str) -> DataFrame:
    return return_rate(_orders(spark, location), _returns(spark, location))


def sales_return_rate_by_region(spark: SparkSession, location: str) -> DataFrame:
    return return_rate_by_region(_orders(spark, location), _returns(spark, location))
