"""Incremental net revenue reports over streams of sales and cancellations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.aggregates import total
from tillbook.functions.dates import month_of
from tillbook.operators import modeling, reports
from tillbook.primitives.grouping import top_per_group, union_all
from tillbook.primitives.scratch import materialize
from tillbook.sources.warehouse import DraftVersion
from tillbook.streaming.job import StreamJob


class MonthlyNetRevenue(StreamJob):
    """Maintains the monthly revenue report by applying the deltas from each micro-batch.

    A late line can move its whole invoice to an earlier month, so the job also stores each invoice's
    date and amount and retracts the previous contribution of any updated invoice.
    """

    def plan(self, sales: DataFrame, cancellations: DataFrame) -> DataFrame:
        refunds = cancellations.select(
            month_of("invoice_date").alias("month"), "line_total"
        )
        return union_all(
            [
                sales.select("invoice_no", "invoice_date", "line_total").dropna(
                    subset="invoice_no"
                ),
                refunds,
            ]
        )

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate sales by invoice and cancellations by month. Cancellation rows have a null `invoice_no`."""
        return self._add_up(batch_df, "invoice_no", "month")

    def apply(self, batch_df: DataFrame, draft: DraftVersion) -> None:
        sales = batch_df.dropna(subset="invoice_no").drop("month")
        old_totals = materialize(draft.matching("invoice_totals", sales))
        new_totals = self._add_up(sales.unionByName(old_totals), "invoice_no")
        refunds = batch_df.filter(F.col("invoice_no").isNull()).withColumnRenamed(
            "line_total", "cancellations"
        )
        deltas = union_all(
            [
                self._booked(old_totals, -1),
                self._booked(new_totals, 1),
                refunds.withColumn("entries", F.lit(1)),
            ]
        )
        report = self._by_month(
            union_all([deltas, draft["months"]]) if "months" in draft else deltas
        )
        draft.upsert("invoice_totals", new_totals, "invoice_no", keys=sales)
        draft.replace("months", report.filter(F.col("entries") > 0))

    def result(self) -> DataFrame:
        return self.table("months").drop("entries")

    @staticmethod
    def _add_up(lines: DataFrame, *keys: str) -> DataFrame:
        amount = total("line_total").cast(schemas.MONEY_SUM)
        return lines.groupBy(*keys).agg(
            F.min("invoice_date").alias("invoice_date"), amount.alias("line_total")
        )

    @staticmethod
    def _booked(invoices: DataFrame, sign: int) -> DataFrame:
        month = month_of("invoice_date")
        amount = sign * F.col("line_total")
        return invoices.select(
            month.alias("month"),
            amount.alias("gross_revenue"),
            F.lit(sign).alias("entries"),
        )

    @staticmethod
    def _by_month(deltas: DataFrame) -> DataFrame:
        """Sum the deltas by month. `entries` drops to 0 when a month has no invoices or cancellations left."""
        gross, cancelled = (
            total(name).cast(schemas.MONEY_SUM)
            for name in ("gross_revenue", "cancellations")
        )
        return deltas.groupBy("month").agg(
            gross.alias("gross_revenue"),
            cancelled.alias("cancellations"),
            (gross + cancelled).alias("net_revenue"),
            F.sum("entries").alias("entries"),
        )


class TopProducts(StreamJob):
    """Maintains the top products by net revenue. State covers all stock codes, so a product can drop out and return."""

    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        products: DataFrame,
        top: int = reports.DEFAULT_TOP_N,
    ):
        super().__init__(spark, root)
        self.products, self.top = products, top

    def plan(self, items: DataFrame, cancellations: DataFrame) -> DataFrame:
        return reports.net_by_code(items, cancellations)

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        """Keep only the top N rows. The left join ensures streaming state advances even if there is no merchandise."""
        merchandise = modeling.filter_merchandise(self.products).withColumn(
            "is_listed", F.lit(True)
        )
        sort_order = F.desc("is_listed"), F.desc("net_revenue"), "stock_code"
        return (
            batch_df.join(merchandise, "stock_code", "left")
            .orderBy(*sort_order)
            .limit(self.top)
        )

    def apply(self, batch_df: DataFrame, draft: DraftVersion) -> None:
        ranked = top_per_group(
            batch_df.filter("is_listed"),
            [],
            [F.desc("net_revenue"), "stock_code"],
            self.top,
        )
        draft.replace(
            "top_products",
            ranked.select(
                "place", "stock_code", "description", "net_revenue", "net_units"
            ),
        )

    def result(self) -> DataFrame:
        return self.table("top_products")
