"""Product catalog analytics: rankings, ABC classes, description history and relisted stock codes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.aggregates import total
from tillbook.functions.dates import day_of, month_of
from tillbook.functions.money import percent
from tillbook.functions.rows import explode_rows
from tillbook.functions.text import strip
from tillbook.operators.modeling import filter_merchandise_lines
from tillbook.operators.orders import join_invoice_headers
from tillbook.operators.reports import DEFAULT_TOP_N
from tillbook.primitives.components import connected_components
from tillbook.primitives.grouping import (
    lookup_join,
    most_frequent,
    top_per_group,
    union_all,
)
from tillbook.primitives.ordered import Ordering, running_count, running_sum
from tillbook.primitives.scratch import materialize


def top_by_country_month(
    invoices: DataFrame,
    items: DataFrame,
    products: DataFrame,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the top N merchandise products by gross revenue for each country and month."""
    totals = (
        join_invoice_headers(
            invoices.withColumn("month", month_of("invoice_date")), items
        )
        .groupBy("country", "month", "stock_code")
        .agg(
            F.sum("line_total").alias("revenue"), F.sum("quantity").alias("units_sold")
        )
    )
    ranked = top_per_group(
        filter_merchandise_lines(totals, products),
        ["country", "month"],
        [F.desc("revenue"), "stock_code"],
        top_n,
    )
    return ranked.select(
        "country", "month", "place", "stock_code", "revenue", "units_sold"
    )


def assign_abc_classes(
    items: DataFrame,
    cancellations: DataFrame,
    products: DataFrame,
    a_percent: int = 80,
    b_percent: int = 95,
) -> DataFrame:
    """Rank merchandise products by gross and net revenue and assign ABC classes.

    The class depends on the cumulative net revenue share of higher-ranked products. Each product is
    exploded into one row per ranking so that a single scan computes both.
    """
    lines = union_all([items.withColumn("gross", F.col("line_total")), cancellations])
    totals = lines.groupBy("stock_code").agg(
        total("gross").alias("gross"), total("line_total").alias("net")
    )
    ordering = Ordering(["is_net"], [F.desc("revenue"), "stock_code"])
    revenue_rows = ordering.split(
        filter_merchandise_lines(totals, products).select(
            "stock_code",
            explode_rows(
                [
                    {"is_net": False, "revenue": F.col("gross")},
                    {"is_net": True, "revenue": F.col("net")},
                ]
            ),
        )
    )
    is_net = F.col("is_net")
    revenue = F.col("revenue")
    rank = F.col("ahead") + 1
    positive_net = F.when(is_net & (revenue > 0), revenue)
    ranked = ordering.accumulate(
        revenue_rows,
        inclusive=False,
        ahead=running_count(),
        earned_ahead=running_sum(positive_net),
    )
    per_product = ranked.groupBy("stock_code").agg(
        F.max(F.when(~is_net, revenue)).alias("gross_revenue"),
        F.max(F.when(is_net, revenue)).alias("net_revenue"),
        F.max(F.when(~is_net, rank)).alias("gross_rank"),
        F.max(F.when(is_net, rank)).alias("net_rank"),
        F.max("earned_ahead").alias("earned_ahead"),
    )
    scaled_cumulative = 100 * F.col("earned_ahead")
    grand_total = revenue_rows.agg(F.sum(positive_net)).scalar()
    abc_class = F.when(F.col("net_revenue") <= 0, "C").when(
        scaled_cumulative < a_percent * grand_total, "A"
    )
    abc_class = abc_class.when(
        scaled_cumulative < b_percent * grand_total, "B"
    ).otherwise("C")
    return per_product.withColumn("abc_class", abc_class).drop("earned_ahead")


def description_history(sales: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from each stock code's most frequent description per day of sales.

    `valid_to` is exclusive, and null for the current version. Window partitions hold at most one row per day.
    """
    dated_sales = sales.withColumn("valid_from", day_of("invoice_date")).dropna(
        subset=["stock_code", "valid_from"]
    )
    code_window = Window.partitionBy("stock_code").orderBy("valid_from")
    description_struct = F.struct("description")
    return (
        most_frequent(dated_sales, ["stock_code", "valid_from"], "description")
        .withColumn(
            "changed",
            ~description_struct.eqNullSafe(F.lag(description_struct).over(code_window)),
        )
        .filter("changed")
        .select(
            "stock_code",
            F.row_number().over(code_window).alias("version"),
            "description",
            "valid_from",
            F.lead("valid_from").over(code_window).alias("valid_to"),
        )
    )


def cluster_stock_codes(raw: DataFrame) -> DataFrame:
    """Cluster stock codes that are transitively linked by shared descriptions on regular sales lines.

    Each code gets an edge only to the smallest code with the same description. This yields the same
    connected components as linking all pairs, with a linear number of edges.
    """
    code = F.col("stock_code")
    description = F.col("description")
    code_descriptions = materialize(
        raw.filter((F.col("quantity") > 0) & (F.col("unit_price") > 0))
        .select(
            strip(code).alias("stock_code"), strip(description).alias("description")
        )
        .distinct()
    ).filter((code != "") & (description != ""))
    min_codes = code_descriptions.groupBy("description").agg(
        F.min(code).alias("target")
    )
    edges = lookup_join(code_descriptions, min_codes, ["description"]).select(
        code.alias("source"), "target"
    )
    code_components = materialize(
        code_descriptions.select(code)
        .distinct()
        .join(connected_components(edges), code == F.col("node"), "left")
        .select(code, F.coalesce("component", code).alias("component"))
    )
    clusters = code_components.groupBy("component").agg(
        F.min(code).alias("family_code"), F.count("*").alias("family_size")
    )
    return lookup_join(code_components, clusters, ["component"]).drop("component")


def compute_cancellation_rates(
    items: DataFrame,
    cancellations: DataFrame,
    products: DataFrame,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Compute cancelled lines per sold line for each merchandise product, and flag outliers.

    A product is `cancelled_often` if its cancellations exceed the count expected from the overall rate
    by more than `z_threshold` standard deviations. A variance-stabilizing square-root transform keeps
    a single return of a low-volume product from being flagged. A product that was cancelled but never
    sold has a null rate and an expected count of zero, and is excluded from the overall rate.
    """
    lines = union_all(
        [
            items.withColumn("sold", F.lit(True)),
            cancellations.withColumn("sold", F.lit(False)),
        ]
    )
    counts = lines.groupBy("stock_code").agg(
        F.count_if("sold").alias("sold_lines"),
        F.count_if(~F.col("sold")).alias("cancelled_lines"),
    )
    sold = F.col("sold_lines")
    cancelled = F.col("cancelled_lines")
    expected = F.col("expected_lines")
    product_counts = materialize(filter_merchandise_lines(counts, products))
    overall_rate = (
        product_counts.filter(sold > 0)
        .agg(F.zeroifnull(F.sum(cancelled) / F.sum(sold)))
        .scalar()
    )
    return product_counts.withColumns(
        {"rate_pct": percent(cancelled, sold), "expected_lines": overall_rate * sold}
    ).withColumn(
        "cancelled_often", 2 * (F.sqrt(cancelled) - F.sqrt(expected)) > z_threshold
    )
