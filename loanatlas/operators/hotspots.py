"""Hotspot detection for labelled fraud on the hex grid.

Applications are pre-aggregated by cell, so neighbourhood operations only process cell-level rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanatlas.functions import hexgrid
from loanatlas.functions.columns import alias_columns
from loanatlas.functions.geo import map_chart_columns
from loanatlas.functions.hexgrid import NEIGHBORHOOD, cell_id
from loanatlas.functions.rates import FRAUD_AMOUNT, FRAUD_COUNT, published_rate, ratio
from loanatlas.operators.cells import cell_counts, locate
from loanatlas.operators.components import with_component
from loanatlas.operators.skew import lookup
from loanatlas.scratch import checkpoint


def fraud_hotspots(signals: DataFrame, resolution: int = NEIGHBORHOOD) -> DataFrame:
    """Return cells containing fraud, with their centres and fraud rates, by descending fraud count.

    A cell that spans a border is labelled with its alphabetically last origin province.
    """
    center = hexgrid.cell_center(resolution)
    return (
        locate(signals, resolution)
        .groupBy("q", "r")
        .agg(
            *alias_columns(
                province="max(app_province)",
                num_applications="count(*)",
                num_fraud=FRAUD_COUNT,
            )
        )
        .filter("num_fraud > 0")
        .orderBy(F.desc("num_fraud"), "q", "r")
        .select(
            cell_id(resolution).alias(f"hex_res{resolution}"),
            "province",
            *alias_columns(cell_lat=center.lat, cell_lon=center.lon),
            "num_applications",
            "num_fraud",
            published_rate("num_fraud", "num_applications").alias("fraud_rate"),
        )
    )


def kring_hotspots(
    applications: DataFrame, steps: int = 1, resolution: int = NEIGHBORHOOD
) -> DataFrame:
    """Sum fraud over each non-empty cell's k-ring of radius `steps`, highest count first.

    A cell with no fraud is included if its k-ring contains fraud.
    """
    return smoothed_counts(cell_counts(applications, resolution), steps, resolution)


def smoothed_counts(
    counts: DataFrame, steps: int = 1, resolution: int = NEIGHBORHOOD
) -> DataFrame:
    """Compute `kring_hotspots` from `counts` pre-aggregated by `cell_counts`."""
    totals = _neighborhood_totals(counts, steps)
    return (
        totals.filter("kring_fraud > 0")
        .orderBy(F.desc("kring_fraud"), "q", "r")
        .select(
            cell_id(resolution).alias("hex_cell"),
            *map_chart_columns(hexgrid.cell_center(resolution)),
            *totals.drop("q", "r").columns,
            ratio("kring_fraud", "kring_applications", 4).alias("kring_fraud_rate"),
        )
    )


def significant_hotspots(
    applications: DataFrame,
    min_fraud: int = 3,
    min_z_score: float = 3,
    resolution: int = NEIGHBORHOOD,
) -> DataFrame:
    """Find neighbourhoods with more fraud than expected for their volume, by binomial z-score."""
    counts = checkpoint(cell_counts(applications, resolution))
    overall_fraud_rate = counts.agg(
        ratio("sum(cell_fraud)", "sum(cell_applications)")
    ).scalar()
    expected = "kring_applications * share"
    return (
        _neighborhood_totals(counts, steps=1)
        .withColumn("share", overall_fraud_rate)
        .select(
            cell_id(resolution).alias("hex_cell"),
            "kring_applications",
            "kring_fraud",
            *alias_columns(
                expected_fraud=expected,
                z_score=ratio(
                    f"kring_fraud - {expected}", f"sqrt({expected} * (1 - share))"
                ),
            ),
        )
        .filter(f"kring_fraud >= {min_fraud} AND z_score > {min_z_score}")
    )


def emerging_hotspots(
    applications: DataFrame, top_n: int = 10, resolution: int = NEIGHBORHOOD
) -> DataFrame:
    """Return the `top_n` cells per month by month-over-month increase in fraud count."""
    month = "trunc(application_date, 'month')"
    rank_window = Window.partitionBy("application_month").orderBy(
        F.desc("rise"), F.desc("fraud_applications"), "hex_cell"
    )
    output_cols = ["hex_cell", "fraud_applications", "prev_fraud_applications", "rise"]
    return (
        locate(applications.filter("is_fraud"), resolution)
        # Emit each case twice: for its own month and as the baseline for the next month.
        .selectExpr(
            "q",
            "r",
            f"stack(2, {month}, true, add_months({month}, 1), false) AS (application_month, own)",
        )
        .groupBy("application_month", cell_id(resolution).alias("hex_cell"))
        .agg(
            *alias_columns(
                fraud_applications="count_if(own)",
                prev_fraud_applications="count_if(NOT own)",
            )
        )
        .withColumn("rise", F.expr("fraud_applications - prev_fraud_applications"))
        .filter("rise > 0")
        .select(
            "application_month",
            F.row_number().over(rank_window).alias("position"),
            *output_cols,
        )
        .filter(f"position <= {top_n}")
    )


def hotspot_regions(
    applications: DataFrame, resolution: int = NEIGHBORHOOD
) -> DataFrame:
    """Assign each cell with fraud to a region, a connected component of adjacent fraud cells."""
    fraud_cells = checkpoint(
        cell_counts(applications, resolution)
        .filter("cell_fraud > 0")
        .withColumn("hex_cell", cell_id(resolution))
    )
    edges = (
        fraud_cells.select("*", hexgrid.grid_disk_offsets(1))
        .filter("(dq, dr) > (0, 0)")
        .selectExpr("hex_cell AS neighbor", "q + dq AS q", "r + dr AS r")
        .join(fraud_cells, ["q", "r"])
        .select("hex_cell", "neighbor")
    )
    cell_components = with_component(fraud_cells, "hex_cell", edges)
    regions = cell_components.groupBy("component").agg(
        *alias_columns(
            region_id="min(hex_cell)",
            region_cells="count(*)",
            region_applications="sum(cell_applications)",
            region_fraud="sum(cell_fraud)",
        )
    )
    fraud_by_cell = cell_components.select("component", "hex_cell", "cell_fraud")
    return lookup(fraud_by_cell, regions, ["component"]).drop("component")


def hotspot_alerts(
    applications: DataFrame, min_fraud: int = 3, resolution: int = NEIGHBORHOOD
) -> DataFrame:
    """Return cells with at least `min_fraud` cases in a 24-hour window sliding every 6 hours."""
    return (
        locate(applications, resolution)
        .groupBy("q", "r", F.window("event_ts", "24 hours", "6 hours"))
        .agg(
            *alias_columns(
                applications="count(*)",
                fraud_applications=FRAUD_COUNT,
                fraud_amount_idr=FRAUD_AMOUNT,
            )
        )
        .filter(f"fraud_applications >= {min_fraud}")
        .select(
            cell_id(resolution).alias("hex_cell"),
            *alias_columns(window_start="window.start", window_end="window.end"),
            "applications",
            "fraud_applications",
            "fraud_amount_idr",
        )
    )


def _neighborhood_totals(counts: DataFrame, steps: int) -> DataFrame:
    """Sum counts over each k-ring by exploding cells to their neighbours, avoiding a self-join."""
    return (
        counts.select("*", hexgrid.grid_disk_offsets(steps))
        .groupBy(*alias_columns(q="q + dq", r="r + dr"))
        .agg(
            *alias_columns(
                cell_applications="sum(cell_applications) FILTER (WHERE dq = 0 AND dr = 0)",
                cell_fraud="sum(cell_fraud) FILTER (WHERE dq = 0 AND dr = 0)",
                active_neighbor_cells="count(*)",
                kring_applications="sum(cell_applications)",
                kring_fraud="sum(cell_fraud)",
            )
        )
        .filter("cell_applications IS NOT NULL")
    )
