"""Incrementally maintained aggregates of fact tables, and the reports derived from them.

Sums and counts support retraction, so a correction only processes the changed rows. Averages, rates
and the null result of an all-null sum are derived at read time from the sums and non-null counts.
A distinct customer count changes only when a customer gains a first row or loses the last. A
maximum does not support retraction, so it is read from subtotals grouped by the value itself.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanatlas.functions.columns import alias_columns, sum_columns
from loanatlas.functions.hexgrid import NEIGHBORHOOD
from loanatlas.functions.rates import published_rate, ratio
from loanatlas.functions.signed import SIGN, compute_changes, with_sign
from loanatlas.operators import hotspots, reports
from loanatlas.operators.cells import locate
from loanatlas.operators.kpis import product_label
from loanatlas.operators.metrics import ACTIVE, LATE, NON_PERFORMING, build_measures
from loanatlas.scratch import write_through


@dataclass(frozen=True)
class Subtotals:
    """Aggregates by `keys`: row count `n`, plus each amount's sum and non-null count `n_<amount>`.

    `trait` is a customer column used as an extra grouping key. If the `counted` predicate is set,
    `n_customers` counts the distinct customers with a matching row; all rows of a customer must
    then have the same key. `prepare` is an optional row-wise projection or filter, applied first.
    """

    keys: Mapping[str, str]
    amounts: Mapping[str, str]
    trait: str | None = None
    counted: str | None = None
    prepare: Callable[[DataFrame], DataFrame] | None = None

    @property
    def key(self) -> tuple[str, ...]:
        """The grouping columns that uniquely identify a subtotal row."""
        return (
            (*self.keys, self.trait, "is_customer") if self.trait else tuple(self.keys)
        )

    def of(self, df: DataFrame, customers: DataFrame | None = None) -> DataFrame:
        """Compute subtotals over a full table. `customers` is required only if `trait` is set."""
        partials = self._parts(with_sign(df))
        if self.counted:
            partials = partials.withColumn("held", F.col("gained"))
        return self._added_up(self._keyed(partials, customers))

    def changes(
        self,
        current: DataFrame,
        changes: DataFrame,
        updated_facts: DataFrame,
        customers: DataFrame | None = None,
    ) -> DataFrame:
        """Return the changes to the `current` subtotals, given the fact table's signed `changes`.

        `updated_facts` is the fact table with `changes` applied. It is only queried for customers
        whose number of `counted` rows has changed.
        """
        partials = self._parts(changes)
        if self.counted:
            # Materialize so that Spark knows the actual size and skips the lookup if it is empty.
            changed_ids = write_through(
                partials.filter("gained != 0").select("customer_id")
            )
            affected_rows = updated_facts.filter(self.counted).join(
                changed_ids, "customer_id", "left_semi"
            )
            row_counts = affected_rows.groupBy("customer_id").agg(
                *alias_columns(held="count(*)")
            )
            partials = partials.join(row_counts, "customer_id", "left").fillna(
                {"held": 0}
            )
        merged = self._added_up(current.unionByName(self._keyed(partials, customers)))
        return compute_changes(current, merged.filter("n > 0"))

    def _parts(self, changes: DataFrame) -> DataFrame:
        """Pre-aggregate before any join to avoid skew from hot keys such as a walk-in account."""
        agg_exprs = {"n": f"sum({SIGN})"}
        for name, expr in self.amounts.items():
            agg_exprs[name] = f"sum({SIGN} * coalesce({expr}, 0))"
            agg_exprs[f"n_{name}"] = f"sum(IF({expr} IS NULL, 0, {SIGN}))"
        if self.counted:
            agg_exprs["gained"] = (
                f"sum(IF(({self.counted}) AND customer_id IS NOT NULL, {SIGN}, 0))"
            )
        customer_key = ["customer_id"] if self.trait or self.counted else []
        df = self.prepare(changes) if self.prepare else changes
        return df.groupBy(*customer_key, *alias_columns(**self.keys)).agg(
            *alias_columns(**agg_exprs)
        )

    def _keyed(self, partials: DataFrame, customers: DataFrame | None) -> DataFrame:
        """Convert partial aggregates to the stored schema.

        `held` is a customer's updated number of `counted` rows, and `gained` is its net change.
        """
        if self.counted:
            customer_delta = F.expr("bigint(held > 0) - bigint(held > gained)")
            partials = partials.withColumn("n_customers", customer_delta).drop(
                "held", "gained"
            )
        if self.trait:
            attributes = customers.selectExpr(
                "customer_id", self.trait, "true AS is_customer"
            )
            partials = partials.join(attributes, "customer_id", "left")
        return partials.drop("customer_id")

    def _added_up(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy(*self.key).agg(
            *sum_columns(partials.drop(*self.key).columns)
        )


def _outstanding_if(condition: str) -> str:
    return f"IF({condition}, outstanding_principal, NULL)"


def _total(amount: str) -> str:
    """Return SQL that sums `amount` across subtotals, or gives null if all source values are null."""
    return f"IF(sum(n_{amount}) > 0, sum({amount}), NULL)"


_BALANCES = {"principal": "principal_amount", "owed": "outstanding_principal"}
_BEYOND_90 = {"owed_beyond_90": _outstanding_if("dpd > 90")}
_NON_PERFORMING = {"owed_non_performing": _outstanding_if(NON_PERFORMING)}
_APPROVALS = {"approvals": "int(decision = 'approved')"}
_FRAUD = {
    "frauds": "int(is_fraud)",
    "requested_by_fraud": "IF(is_fraud, requested_amount, NULL)",
}
# NaN and infinity cannot be retracted from a sum, so they are only counted.
_FINITE_RATE = "abs(interest_rate_pa) < double('Infinity')"

OF_LOANS = Subtotals(
    {
        "month": "trunc(disbursement_date, 'month')",
        "product_id": "product_id",
        "status": "status",
    },
    _BALANCES | _BEYOND_90,
    trait="province",
)
OF_BORROWERS = Subtotals(
    {}, _BALANCES | _BEYOND_90 | _NON_PERFORMING, trait="province", counted="true"
)
OF_APPLICATIONS = Subtotals(
    {"month": "trunc(application_date, 'month')"},
    _APPROVALS | _FRAUD,
    trait="acquisition_channel",
)
OF_CELLS = Subtotals(
    {"q": "q", "r": "r"},
    {"frauds": _FRAUD["frauds"]},
    prepare=partial(locate, resolution=NEIGHBORHOOD),
)
OF_ORIGINS = Subtotals({"app_province": "app_province"}, _FRAUD)
# Distances are rounded to ten metres, which caps key cardinality at about two million.
OF_DISTANCES = Subtotals(
    {"home_distance_km": "home_distance_km"}, {"frauds": _FRAUD["frauds"]}
)
METRIC_BASE_SUBTOTALS = Subtotals(
    {"province": "province"},
    {
        **(_APPROVALS | _FRAUD | _BALANCES | _NON_PERFORMING),
        "owed_late": _outstanding_if(LATE),
        "loans": "int(loan_id IS NOT NULL)",
        "rate": f"IF({_FINITE_RATE}, interest_rate_pa, NULL)",
        "broken_rates": f"int(NOT {_FINITE_RATE})",
        "paid": "repay_paid",
        "billed": "repay_due",
    },
    counted=ACTIVE,
)

_PRINCIPAL, _OWED = map(_total, _BALANCES)
_REPORT_MEASURES = reports.build_report_measures(
    build_measures(
        applications="sum(n)",
        borrowers="coalesce(sum(n_customers), 0)",
        known_principals="sum(n_principal)",
        rate_sum="IF(sum(broken_rates) > 0, double('NaN'), sum(rate))",
        known_rates="sum(n_rate + broken_rates)",
        **{name: f"sum({name})" for name in (*_APPROVALS, *_FRAUD, "loans")},
        **{name: _total(name) for name in (*_BALANCES, *_NON_PERFORMING, "owed_late")},
        **{name: _total(name) for name in ("paid", "billed")},
    ),
    applications="sum(n)",
)


def portfolio_overview(base: DataFrame) -> DataFrame:
    """Compute `reports.portfolio_overview` from the metric base subtotals.

    The average interest rate is NaN if any rate is NaN or infinite.
    """
    return reports.portfolio_overview(base, _REPORT_MEASURES)


def province_choropleth(base: DataFrame, provinces: DataFrame) -> DataFrame:
    """Compute `reports.province_choropleth` from the metric base subtotals."""
    return reports.province_choropleth(base, provinces, _REPORT_MEASURES)


def fraud_by_province(origins: DataFrame, provinces: DataFrame) -> DataFrame:
    """Compute `reports.fraud_by_province` from the origin province subtotals."""
    return reports.fraud_by_province(origins, provinces, _REPORT_MEASURES)


def portfolio_by_province(borrowers: DataFrame, provinces: DataFrame) -> DataFrame:
    """Compute `reports.portfolio_by_province` from the borrower subtotals."""
    agg_exprs = alias_columns(
        loans_funded="sum(n)",
        borrowers="sum(n_customers)",
        total_disbursed_idr=_PRINCIPAL,
        outstanding_principal_idr=_OWED,
        at_risk="sum(owed_non_performing)",
    )
    return reports.portfolio_of_borrowers(
        borrowers.groupBy("province").agg(*agg_exprs), provinces
    )


def kring_hotspots(cells: DataFrame) -> DataFrame:
    """Compute `hotspots.kring_hotspots` from the cell subtotals."""
    counts = alias_columns(cell_applications="n", cell_fraud="frauds")
    return hotspots.smoothed_counts(cells.select("q", "r", *counts))


def disbursement_by_month(loans: DataFrame) -> DataFrame:
    """Compute `reports.disbursement_by_month` from the loan subtotals."""
    return loans.groupBy(*alias_columns(disbursement_month="month")).agg(
        *alias_columns(
            total_disbursed_idr=_PRINCIPAL,
            loans_funded="sum(n)",
            avg_loan_size_idr=ratio("sum(principal)", "sum(n_principal)", 0),
            outstanding_principal_idr=_OWED,
        )
    )


def fraud_by_month(applications: DataFrame) -> DataFrame:
    """Compute `reports.fraud_by_month` from the application subtotals."""
    return applications.groupBy(*alias_columns(application_month="month")).agg(
        *alias_columns(
            applications="sum(n)",
            fraud_applications="sum(frauds)",
            fraud_rate=published_rate("sum(frauds)", "sum(n)"),
            fraud_amount_idr="sum(requested_by_fraud)",
        )
    )


def snapshot(borrowers: DataFrame, applications: DataFrame) -> DataFrame:
    """Compute `kpis.snapshot` from the borrower and application subtotals."""
    approval_pct = applications.agg(ratio("100 * sum(approvals)", "sum(n)", 3)).scalar()
    portfolio = borrowers.agg(
        *alias_columns(
            total_disbursed_bn=f"{_PRINCIPAL} / 1e9",
            active_borrowers="coalesce(sum(n_customers), 0)",
            npl_pct=F.lit(100) * ratio("sum(owed_beyond_90)", "sum(owed)"),
            outstanding_bn=f"{_OWED} / 1e9",
            avg_loan_mn=ratio("sum(principal)", "sum(n_principal)") / 1e6,
        )
    )
    return portfolio.select(
        *portfolio.columns[:3],
        approval_pct.alias("approval_pct"),
        *portfolio.columns[3:],
    )


def monthly_disbursement(loans: DataFrame) -> DataFrame:
    """Compute `kpis.monthly_disbursement` from the loan subtotals."""
    agg_exprs = alias_columns(disbursed_bn=f"{_PRINCIPAL} / 1e9", loans="sum(n)")
    return loans.groupBy(*alias_columns(mth="month")).agg(*agg_exprs)


def province_exposure(loans: DataFrame) -> DataFrame:
    """Compute `kpis.province_exposure` from the loan subtotals."""
    agg_exprs = alias_columns(
        disbursed_bn=f"{_PRINCIPAL} / 1e9", outstanding_bn=f"{_OWED} / 1e9"
    )
    return loans.filter("is_customer").groupBy("province").agg(*agg_exprs)


def npl_by_product(loans: DataFrame, products: DataFrame) -> DataFrame:
    """Compute `kpis.npl_by_product` from the loan subtotals."""
    labelled = loans.join(products.select("product_id", product_label()), "product_id")
    npl_ratio = ratio("sum(owed_beyond_90)", "sum(owed)")
    return labelled.groupBy("product").agg(
        *alias_columns(npl_pct=F.lit(100) * npl_ratio)
    )


def approval_by_channel(applications: DataFrame) -> DataFrame:
    """Compute `kpis.approval_by_channel` from the application subtotals."""
    by_channel = applications.filter("is_customer").groupBy(
        *alias_columns(channel="acquisition_channel")
    )
    return by_channel.agg(
        *alias_columns(approval_pct=ratio("100 * sum(approvals)", "sum(n)", 3))
    )


def loan_status_mix(loans: DataFrame) -> DataFrame:
    """Compute `kpis.loan_status_mix` from the loan subtotals."""
    return loans.groupBy("status").agg(*alias_columns(loans="sum(n)"))
