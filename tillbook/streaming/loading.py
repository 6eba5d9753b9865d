"""Incremental loading of the five normalised tables from incoming deliveries, avoiding a full rebuild."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.errors import ControlTotalMismatch
from tillbook.operators import cleaning, integrity, invoices, modeling
from tillbook.operators.cleaning import CANCELLATION, CLEAN, REJECTED
from tillbook.plans.load import check_control_totals
from tillbook.primitives.grouping import count_copies, lookup_join
from tillbook.primitives.scratch import materialize
from tillbook.session import run_concurrently
from tillbook.sources.warehouse import DraftVersion
from tillbook.streaming.deliveries import DeliveryValidation

log = logging.getLogger(__name__)

SUMMARIES = "invoice_summaries"
DESCRIPTIONS = "description_counts"
INCONSISTENT = "inconsistent_invoices"


class WarehouseLoad(DeliveryValidation):
    """Loads each distinct line of the accepted deliveries exactly once, even if it is late or redelivered.

    The tables always match a full rebuild from the same lines. To support this, the job also stores invoice
    summaries and line counts per stock code and description. Each micro-batch reads and rewrites only the key
    ranges of its invoices and stock codes, and is verified before commit. Invoices with conflicting lines
    are still loaded, and are recorded in ``inconsistent_invoices``.
    """

    def pass_on(self, cleaned: DataFrame, draft: DraftVersion) -> None:
        sales, cancellations, _ = run_concurrently(
            self.spark,
            [
                partial(self._stage_unseen, cleaned, draft, CLEAN),
                partial(self._stage_unseen, cleaned, draft, CANCELLATION),
                partial(
                    draft.append,
                    REJECTED,
                    cleaning.filter_by_disposition(cleaned, REJECTED),
                ),
            ],
        )
        customers = modeling.build_customer_table(sales)
        existing_customers = (
            draft["customers"] if "customers" in draft else customers.limit(0)
        )
        run_concurrently(
            self.spark,
            [
                partial(
                    draft.append,
                    "customers",
                    customers.join(existing_customers, "customer_id", "left_anti"),
                ),
                partial(self._update_products, sales, draft),
                partial(self._update_invoices, sales, draft),
                partial(draft.append, "invoice_items", modeling.item_table(sales)),
                partial(
                    draft.append,
                    "cancellation_items",
                    modeling.cancellation_table(cancellations),
                    "invoice_no",
                ),
            ],
        )
        self._verify(sales, cancellations, draft)

    def result(self) -> DataFrame:
        """Return the union of the five tables, with each row tagged by `table_name`."""
        live = self.warehouse.live()
        return modeling.union_tables(
            {name: live[name] for name in schemas.WAREHOUSE_TABLES}
        )

    @staticmethod
    def _stage_unseen(
        cleaned: DataFrame, draft: DraftVersion, disposition: str
    ) -> DataFrame:
        lines = cleaning.filter_by_disposition(cleaned, disposition)
        new_lines = lines.subtract(
            draft.matching(disposition, lines).select(*lines.columns)
        )
        return draft.append(disposition, materialize(new_lines), "invoice_no")

    def _update_invoices(self, sales: DataFrame, draft: DraftVersion) -> None:
        new_summaries = invoices.summarize_invoices(sales)
        merged = materialize(
            invoices.combine(
                new_summaries.unionByName(draft.matching(SUMMARIES, new_summaries))
            )
        )
        inconsistent = merged.filter(invoices.blocks_load(self.settings))
        changes = {
            SUMMARIES: merged,
            "invoices": merged.select(*schemas.INVOICES.names),
            INCONSISTENT: inconsistent,
        }
        run_concurrently(
            self.spark,
            [
                partial(draft.upsert, name, df, "invoice_no", df)
                for name, df in changes.items()
            ],
        )
        if count := inconsistent.count():
            log.warning(
                "%d invoices have lines that disagree; see the table %s",
                count,
                INCONSISTENT,
            )

    def _update_products(self, sales: DataFrame, draft: DraftVersion) -> None:
        new_counts = count_copies(
            sales.select("stock_code", "description").dropna(subset="stock_code")
        )
        combined = new_counts.unionByName(draft.matching(DESCRIPTIONS, new_counts))
        counts = materialize(
            combined.groupBy("stock_code", "description").agg(
                F.sum("copies").alias("copies")
            )
        )
        most_frequent = F.min(F.struct(-F.col("copies"), "description"))[
            "description"
        ].alias("description")
        descriptions = counts.groupBy("stock_code").agg(most_frequent)
        products = materialize(
            descriptions.withColumn("is_product", modeling.product_flag(self.settings))
        )
        changes = {DESCRIPTIONS: counts, "products": products}
        run_concurrently(
            self.spark,
            [
                partial(draft.upsert, name, df, "stock_code", df)
                for name, df in changes.items()
            ],
        )

    def _verify(
        self, sales: DataFrame, cancellations: DataFrame, draft: DraftVersion
    ) -> None:
        """Reconcile the stored rows of the affected invoices against all their staged lines.

        Each invoice, stock code and customer must be stored exactly once, which also ensures referential integrity.
        """
        staged_sales, staged_cancellations = run_concurrently(
            self.spark,
            [
                lambda: materialize(draft.matching(CLEAN, sales)),
                lambda: draft.matching(CANCELLATION, cancellations),
            ],
        )
        lookups = {
            "products": staged_sales,
            "invoices": sales,
            "invoice_items": sales,
            "cancellation_items": cancellations,
        }
        matches = run_concurrently(
            self.spark,
            [partial(draft.matching, name, df) for name, df in lookups.items()],
        )
        customers = lookup_join(
            draft["customers"],
            modeling.build_customer_table(staged_sales),
            ["customer_id"],
            "left_semi",
        )
        totals = integrity.compute_control_totals(
            dict(zip(lookups, matches, strict=True), customers=customers),
            staged_sales,
            staged_cancellations,
        )
        check_control_totals(totals, f"{self.root}/reports").enforce(
            ControlTotalMismatch
        )
