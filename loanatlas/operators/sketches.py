"""Approximate distinct counts that can be rolled up by merging HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanatlas.functions.columns import alias_columns
from loanatlas.functions.hexgrid import REGION, cell_id
from loanatlas.operators.cells import locate

_DISTINCT_COUNT_COLUMNS = {
    "approx_customers": "customer_id",
    "approx_devices": "device_id",
}

# Indexed by Spark's `grouping_id` over cell and month.
_GRAINS = ["cell_month", "cell", "month", "total"]


def applicant_counts(
    applications: DataFrame, resolution: int = REGION, log2_registers: int = 14
) -> DataFrame:
    """Estimate distinct customers and devices per cell and month, per cell, per month and overall.

    Sketches are built once at the finest grain, then merged for the coarser grains.
    The default sketch size gives a standard error below 1%.
    """
    # Hash the IDs first because the sketch ignores empty strings.
    sketches = {
        name: f"hll_sketch_agg(IF({key} IS NULL, NULL, xxhash64({key})), {log2_registers})"
        for name, key in _DISTINCT_COUNT_COLUMNS.items()
    }
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))"
        for name in _DISTINCT_COUNT_COLUMNS
    }
    grain = F.get(F.lit(_GRAINS), F.grouping_id().cast("int"))
    month = "trunc(application_date, 'month')"
    return (
        locate(applications, resolution)
        .groupBy(*alias_columns(hex_cell=cell_id(resolution), application_month=month))
        .agg(*alias_columns(**sketches))
        .cube("hex_cell", "application_month")
        .agg(*alias_columns(grain=grain, **estimates))
        .select("grain", "hex_cell", "application_month", *_DISTINCT_COUNT_COLUMNS)
    )
