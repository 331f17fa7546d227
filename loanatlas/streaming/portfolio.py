"""Streaming tables for funding matches, the loan book and collections."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loanatlas.operators import ledger, updates
from loanatlas.operators.loans import APPROVED, FUNDING_DAYS, match_funding
from loanatlas.scratch import checkpoint
from loanatlas.sources import schemas
from loanatlas.streaming.batch_table import BatchTable
from loanatlas.streaming.live_table import LiveTable, BatchScope, with_hash_slot


class FundingMatches(LiveTable):
    """Dated approvals matched to payouts within the funding window, regardless of arrival order."""

    SCHEMA = """
        application_id string, decision_date date, loans bigint, days_to_fund int,
        disbursed_idr bigint"""
    KEY = ("application_id",)

    def arrivals(self) -> DataFrame:
        approvals_df = self.stream(schemas.APPLICATIONS).filter(APPROVED)
        approval_events_df = approvals_df.selectExpr(
            "concat('approval ', application_id) AS event_id",
            "application_id",
            "decision_date AS day",
            "false AS is_payout",
        )
        payout_events_df = self.stream(schemas.LOANS).selectExpr(
            "concat('payout ', loan_id) AS event_id",
            "application_id",
            "disbursement_date AS day",
            "true AS is_payout",
            "principal_amount",
        )
        return approval_events_df.unionByName(
            payout_events_df, allowMissingColumns=True
        ).filter("day IS NOT NULL")

    def apply(self, rows: DataFrame, batch: int) -> None:
        new_df, history_df = self.admit(rows, batch, "event_id")
        scope = BatchScope(new_df, batch)
        in_window_df = scope.days(history_df, "day", FUNDING_DAYS, FUNDING_DAYS)
        affected_df = scope.keys(in_window_df, "application_id")
        approvals_df = scope.days(
            affected_df.filter("NOT is_payout"), "day", before=FUNDING_DAYS
        )
        matches_df = match_funding(
            approvals_df.selectExpr("application_id", "day AS decision_date"),
            affected_df.filter("is_payout").withColumnRenamed(
                "day", "disbursement_date"
            ),
        )
        self.table.write(batch, matches_df)


class LoanBook(LiveTable):
    """The latest state of each loan. An older update never overwrites a newer one.

    Spark's state store holds only the latest update per loan, so state grows with the number of
    loans, not updates. The opening book is stored once, sorted by slot, and each batch reads only
    the slots of its loans.
    """

    SCHEMA = f"{schemas.SCHEMAS[schemas.LOANS]}, updated_ts timestamp_ntz, slot int"
    KEY = ("loan_id",)
    OUTPUT_MODE = "update"

    def start(self, **trigger: str | bool) -> StreamingQuery:
        opening_df = with_hash_slot(
            updates.opening_book(self.inputs.loans()), "loan_id"
        )
        self._opening.write(0, opening_df.repartitionByRange("slot"))
        return super().start(**trigger)

    def read(self) -> DataFrame:
        updated_df = super().read()
        unchanged_df = self._opening.read().join(updated_df, "loan_id", "left_anti")
        return unchanged_df.union(updated_df).drop("slot")

    def arrivals(self) -> DataFrame:
        return updates.latest_versions(
            self.stream(schemas.LOAN_UPDATES), "loan_id", "effective_ts"
        )

    def apply(self, rows: DataFrame, batch: int) -> None:
        # Materialize the batch: the state store commits only if the batch is fully consumed,
        # and a replay would otherwise skip reading it.
        latest_updates_df = checkpoint(with_hash_slot(rows, "loan_id"))
        opening_df = BatchScope(latest_updates_df, batch).slots(self._opening.read())
        self.table.write(batch, updates.updated_loans(opening_df, latest_updates_df))

    @property
    def _opening(self) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.folder}/opening", self.table.schema, order=["slot"]
        )


class Collections(LiveTable):
    """Installment counts, amounts and collection rate by due month and product."""

    SCHEMA = """
        due_month date, product_name string, installments bigint, on_time bigint, late bigint,
        missed bigint, due_idr bigint, paid_idr bigint, collection_rate double"""
    KEY = ledger.COLLECTION_KEY

    def arrivals(self) -> DataFrame:
        repayments_df = self.stream(schemas.REPAYMENTS)
        return repayments_df.selectExpr(
            "repayment_id", *ledger.ROLLUP_INPUTS, "due_date AS day"
        )

    def apply(self, rows: DataFrame, batch: int) -> None:
        new_df, _ = self.admit(rows, batch, "repayment_id")
        loans_df = self.referenced(
            new_df, batch, schemas.LOANS, "loan_id", "product_id"
        )
        increment_df = ledger.collections(
            new_df.withColumnRenamed("day", "due_date"),
            loans_df,
            self.inputs.products(),
        )
        self.table.write(
            batch, ledger.merge_collections(self.table.read(before=batch), increment_df)
        )
