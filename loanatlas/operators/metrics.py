"""The governed metric layer: a shared base table and a single definition of each measure."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanatlas.functions.columns import alias_columns
from loanatlas.functions.geo import APP_POINT
from loanatlas.functions.hexgrid import NEIGHBORHOOD
from loanatlas.functions.rates import APPROVED_COUNT, FRAUD_AMOUNT, FRAUD_COUNT
from loanatlas.operators.cells import index_cells
from loanatlas.operators.geocoding import with_origin_province
from loanatlas.operators.ledger import repayment_rollup

ACTIVE = "loan_status IN ('current', 'delinquent')"
LATE = "dpd > 30"
NON_PERFORMING = "dpd >= 90"

DIMENSIONS = (
    "province",
    "app_province",
    "product_name",
    "acquisition_channel",
    "credit_score_band",
    "disbursement_month",
    "loan_status",
    "hex_res7",
)

# Sums and counts of base rows, which can be re-aggregated at any coarser grain.
_ADDITIVE_AGGREGATES = {
    "applications": "count(application_id)",
    "approvals": APPROVED_COUNT,
    "frauds": FRAUD_COUNT,
    "requested_by_fraud": FRAUD_AMOUNT,
    "loans": "count(loan_id)",
    "principal": "sum(principal_amount)",
    "known_principals": "count(principal_amount)",
    "rate_sum": "sum(interest_rate_pa)",
    "known_rates": "count(interest_rate_pa)",
    "owed": "sum(outstanding_principal)",
    "owed_late": f"sum(IF({LATE}, outstanding_principal, NULL))",
    "owed_non_performing": f"sum(IF({NON_PERFORMING}, outstanding_principal, NULL))",
    "paid": "sum(repay_paid)",
    "billed": "sum(repay_due)",
}
_ACTIVE_BORROWER = f"IF({ACTIVE}, customer_id, NULL)"

_FORMULAS = {
    "total_disbursed": "{principal}",
    "num_loans_funded": "coalesce({loans}, 0)",
    "active_borrowers": "{borrowers}",
    "avg_loan_size": "try_divide({principal}, {known_principals})",
    "total_outstanding_principal": "{owed}",
    "npl_ratio": "try_divide(coalesce({owed_non_performing}, 0), {owed})",
    "par30": "try_divide(coalesce({owed_late}, 0), {owed})",
    "par90": "try_divide(coalesce({owed_non_performing}, 0), {owed})",
    "approval_rate": "round(try_divide({approvals}, {applications}), 5)",
    "collection_rate": "try_divide({paid}, {billed})",
    "avg_interest_rate": "try_divide({rate_sum}, {known_rates})",
    "fraud_rate": "round(try_divide({frauds}, {applications}), 5)",
    "fraud_amount": "coalesce({requested_by_fraud}, 0)",
    "num_flagged_applications": "coalesce({frauds}, 0)",
}


def build_measures(**parts: str) -> dict[str, str]:
    """Build each measure's SQL from expressions for the additive aggregates and `borrowers`."""
    return {name: formula.format(**parts) for name, formula in _FORMULAS.items()}


# Measure expressions over the base table and over the output of `_subtotals`, respectively.
MEASURES = build_measures(
    borrowers=f"count(DISTINCT {_ACTIVE_BORROWER})", **_ADDITIVE_AGGREGATES
)
_SUBTOTAL_MEASURES = build_measures(
    borrowers="count(DISTINCT borrower)",
    **{name: f"sum({name})" for name in _ADDITIVE_AGGREGATES},
)

CUBE_DIMENSIONS = (
    "province",
    "product_name",
    "credit_score_band",
    "disbursement_month",
)

# Application columns required by the measures and by the full base table, respectively.
MEASURE_INPUTS = (
    "customer_id product_id device_id decision is_fraud requested_amount".split()
)
BASE_INPUTS = (*MEASURE_INPUTS, "application_date", *APP_POINT)

# Columns of the published base table, in order.
BASE_COLUMNS = """
    application_id customer_id product_name province app_province acquisition_channel
    credit_score_band hex_res7 application_date decision is_fraud requested_amount loan_id
    principal_amount interest_rate_pa loan_status outstanding_principal dpd disbursement_date
    disbursement_month repay_paid repay_due repay_ontime repay_total
""".split()


def metric_base(
    applications: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    provinces: DataFrame,
    loans: DataFrame,
    repayments: DataFrame,
) -> DataFrame:
    """Build the base table: `with_loans` plus each application's hex cell and origin province."""
    totals = repayment_rollup(repayments)
    return base_from_totals(applications, customers, products, provinces, loans, totals)


def base_from_totals(
    applications: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    provinces: DataFrame,
    loans: DataFrame,
    totals: DataFrame,
) -> DataFrame:
    """Compute `metric_base` from ledger `totals` pre-aggregated by `repayment_rollup`."""
    enriched = with_loans(
        applications, customers, products, loans.join(totals, "loan_id", "left")
    )
    geocoded = with_origin_province(index_cells(enriched, [NEIGHBORHOOD]), provinces)
    return geocoded.select(*BASE_COLUMNS)


def with_loans(
    applications: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    loans: DataFrame,
    repayments: DataFrame | None = None,
) -> DataFrame:
    """Left-join applications to loans, returning one row per loan or unfunded application.

    Applications with an unknown customer or product, or a null device, are dropped. `repayments`,
    if given, is aggregated by loan first, so join fan-out cannot inflate principal amounts.
    """
    loan_details = (
        loans.drop("customer_id", "product_id")
        .withColumnRenamed("status", "loan_status")
        .withColumn("disbursement_month", F.trunc("disbursement_date", "month"))
    )
    if repayments is not None:
        loan_details = loan_details.join(
            repayment_rollup(repayments), "loan_id", "left"
        )
    return (
        applications.filter("device_id IS NOT NULL")
        .join(products.select("product_id", "product_name"), "product_id")
        .join(customers, "customer_id")
        .join(loan_details, "application_id", "left")
    )


def query_metrics(
    base: DataFrame,
    dimensions: Sequence[str] = (),
    measures: Iterable[str] = MEASURES,
    condition: str | Column | None = None,
    custom_measures: Mapping[str, str | Column] | None = None,
) -> DataFrame:
    """Aggregate `measures` by `dimensions` over the base rows that satisfy `condition`.

    Ratios and distinct borrower counts are non-additive, so every grain is computed from base rows.
    `custom_measures` adds caller-defined aggregates.
    """
    _require_known(dimensions, DIMENSIONS, "dimension")
    filtered = base if condition is None else base.filter(condition)
    return filtered.groupBy(*dimensions).agg(
        *_aggregates(measures), *alias_columns(**(custom_measures or {}))
    )


def metrics_by_dimension(
    base: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    measures: Iterable[str] = MEASURES,
) -> DataFrame:
    """Compute measures for each `member` of each `dimension`, plus a grand total, in one pass."""
    _require_known(dimensions, DIMENSIONS, "dimension")
    measures = list(measures)
    dimension_exprs = "".join(
        f"IF(grouping({name}) = 0, '{name}', NULL), " for name in dimensions
    )
    member_exprs = "".join(f"string({name}), " for name in dimensions)
    metadata_cols = alias_columns(
        dimension=f"coalesce({dimension_exprs}'total')",
        occurs="count(applications) > 0",
    )
    # An all-null row affects no measure, but guarantees a grand total even if `base` is empty.
    null_row = base.sparkSession.range(1, numPartitions=1).drop("id")
    return (
        _subtotals(base, dimensions)
        .unionByName(null_row, allowMissingColumns=True)
        .groupingSets([*([name] for name in dimensions), []], *dimensions)
        .agg(*metadata_cols, *_aggregates(measures, _SUBTOTAL_MEASURES))
        .filter("occurs OR dimension = 'total'")
        .selectExpr(
            "dimension", f"coalesce({member_exprs}string(NULL)) AS member", *measures
        )
    )


def metrics_cube(
    base: DataFrame,
    dimensions: Sequence[str] = CUBE_DIMENSIONS,
    measures: Iterable[str] = MEASURES,
) -> DataFrame:
    """Compute measures for every combination of `dimensions`.

    `grain` lists each row's grouping dimensions, distinguishing rolled-up dimensions from nulls.
    """
    _require_known(dimensions, DIMENSIONS, "dimension")
    dimension_exprs = ", ".join(
        f"IF(grouping({name}) = 0, '{name}', NULL)" for name in dimensions
    )
    total_grouping_id = 2 ** len(dimensions) - 1
    grain = f"IF(grouping_id() = {total_grouping_id}, 'total', concat_ws(',', {dimension_exprs}))"
    grouped = _subtotals(base, dimensions).cube(*dimensions)
    cube = grouped.agg(
        *alias_columns(grain=grain), *_aggregates(measures, _SUBTOTAL_MEASURES)
    )
    return cube.selectExpr("grain", "* EXCEPT (grain)")


def _subtotals(base: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Pre-aggregate at the finest grain to reduce the rows replicated for each grouping set.

    Only active loans are also grouped by `borrower`, as required for the distinct count.
    """
    return base.groupBy(*dimensions, *alias_columns(borrower=_ACTIVE_BORROWER)).agg(
        *alias_columns(**_ADDITIVE_AGGREGATES)
    )


def _aggregates(
    measures: Iterable[str], formulas: Mapping[str, str] = MEASURES
) -> list[Column]:
    measures = list(measures)
    _require_known(measures, MEASURES, "measure")
    return alias_columns(**{name: formulas[name] for name in measures})


def _require_known(names: Iterable[str], allowed: Iterable[str], kind: str) -> None:
    if unknown := [name for name in names if name not in allowed]:
        raise ValueError(
            f"Unknown {kind} {', '.join(unknown)}; choose from {', '.join(allowed)}"
        )
