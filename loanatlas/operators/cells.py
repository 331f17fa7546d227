"""Hexagonal grid indexing, traversal and per-cell aggregation of applications."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanatlas.functions import hexgrid
from loanatlas.functions.columns import alias_columns
from loanatlas.functions.geo import (
    APP_POINT,
    HOME_POINT,
    Point,
    map_chart_columns,
    is_valid_point,
)
from loanatlas.functions.geometry import wkt
from loanatlas.functions.hexgrid import NEIGHBORHOOD, STREET, cell_id, point_to_cell
from loanatlas.functions.rates import FRAUD_AMOUNT, FRAUD_COUNT, ratio


def index_cells(
    rows: DataFrame,
    resolutions: Sequence[int] = (NEIGHBORHOOD, STREET),
    point: Point = APP_POINT,
) -> DataFrame:
    """Add or overwrite the cell id `hex_res<n>` for each resolution; null for an invalid point."""
    return rows.withColumns(
        {f"hex_res{n}": point_to_cell(point, n) for n in resolutions}
    )


def locate(rows: DataFrame, resolution: int, point: Point = APP_POINT) -> DataFrame:
    """Filter to rows with a valid point and add their cell's axial coordinates `q` and `r`."""
    # Make the columns non-nullable, or a join on them would repeat the grid formula in a null check.
    q, r = (
        f"coalesce({axis}, 0)" for axis in hexgrid.point_to_axial(point, resolution)
    )
    return rows.filter(is_valid_point(point)).select("*", *alias_columns(q=q, r=r))


def cell_counts(applications: DataFrame, resolution: int = NEIGHBORHOOD) -> DataFrame:
    """Return the `cell_applications` and `cell_fraud` counts for each occupied cell `q`, `r`."""
    counts = alias_columns(cell_applications="count(*)", cell_fraud=FRAUD_COUNT)
    return locate(applications, resolution).groupBy("q", "r").agg(*counts)


def cell_centers(applications: DataFrame, resolution: int = NEIGHBORHOOD) -> DataFrame:
    """Return the geometric centre and map label of each occupied cell."""
    occupied_cells = locate(applications, resolution).select("q", "r").distinct()
    return occupied_cells.select(
        *alias_columns(hex_cell=cell_id(resolution), resolution=F.lit(resolution)),
        *map_chart_columns(hexgrid.cell_center(resolution)),
    )


def cell_neighbors(
    applications: DataFrame, steps: int = 1, resolution: int = NEIGHBORHOOD
) -> DataFrame:
    """Pair each occupied cell with every cell within `steps` and that cell's application count."""
    counts = locate(applications, resolution).groupBy("q", "r").count()
    neighbors = counts.select("q", "r", hexgrid.grid_disk_offsets(steps)).select(
        *alias_columns(
            hex_cell=cell_id(resolution),
            q="q + dq",
            r="r + dr",
            steps=hexgrid.grid_steps("dq", "dr"),
        )
    )
    return neighbors.join(counts, ["q", "r"], "left").select(
        "hex_cell",
        cell_id(resolution).alias("neighbor_cell"),
        "steps",
        *alias_columns(neighbor_applications="coalesce(count, 0)"),
    )


def expand_to_descendants(
    cells: DataFrame, resolution: int, child_resolution: int
) -> DataFrame:
    """Expand each cell `q`, `r` to its descendants at `child_resolution`, seven per level."""
    if child_resolution < resolution:
        raise ValueError(f"Resolution {child_resolution} is coarser than {resolution}")
    for level in range(resolution + 1, child_resolution + 1):
        q, r = hexgrid.center_child(level)
        cells = (
            cells.select("*", hexgrid.grid_disk_offsets(1))
            .withColumns({"q": F.expr(f"{q} + dq"), "r": F.expr(f"{r} + dr")})
            .drop("dq", "dr")
        )
    return cells


def cell_children(
    applications: DataFrame,
    resolution: int = NEIGHBORHOOD,
    child_resolution: int = STREET,
) -> DataFrame:
    """Drill down from each cell with fraud to all its descendants, including empty ones.

    Descendants only approximate their ancestor's boundary, so their counts may not sum to its total.
    """
    fraud_cells = (
        locate(applications.filter("is_fraud"), resolution).select("q", "r").distinct()
    )
    children = expand_to_descendants(
        fraud_cells.withColumn("hex_cell", cell_id(resolution)),
        resolution,
        child_resolution,
    )
    return children.join(
        cell_counts(applications, child_resolution), ["q", "r"], "left"
    ).select(
        "hex_cell",
        *alias_columns(
            child_cell=cell_id(child_resolution),
            applications="coalesce(cell_applications, 0)",
            fraud_applications="coalesce(cell_fraud, 0)",
        ),
    )


def cell_distance(
    applications: DataFrame, customers: DataFrame, resolution: int = NEIGHBORHOOD
) -> DataFrame:
    """Return the grid distance between each application and its borrower's home."""

    def build_axial_columns(point: Point, suffix: str) -> list[Column]:
        null_if_invalid = f"IF({is_valid_point(point)}, 0, NULL)"
        axes = zip("qr", hexgrid.point_to_axial(point, resolution))
        return alias_columns(
            **{f"{axis}_{suffix}": f"{sql} + {null_if_invalid}" for axis, sql in axes}
        )

    home_cells = customers.select(
        "customer_id", *build_axial_columns(HOME_POINT, "home")
    )
    app_cells = applications.select(
        "application_id", "customer_id", *build_axial_columns(APP_POINT, "app")
    )
    return app_cells.join(home_cells, "customer_id").select(
        "application_id",
        *alias_columns(
            home_cell=cell_id(resolution, "q_home", "r_home"),
            app_cell=cell_id(resolution, "q_app", "r_app"),
            grid_steps=hexgrid.grid_steps("q_app - q_home", "r_app - r_home"),
        ),
    )


def cell_profile(applications: DataFrame, resolution: int = NEIGHBORHOOD) -> DataFrame:
    """Return each occupied cell's boundary, mean position and fraud rate, highest rate first."""
    metrics = {
        "centroid_lat": "avg(app_lat)",
        "centroid_lon": "avg(app_lon)",
        "app_count": "count(*)",
        "fraud_count": FRAUD_COUNT,
        "fraud_rate": ratio(FRAUD_COUNT, "count(*)"),
    }
    return (
        locate(applications, resolution)
        .groupBy("q", "r")
        .agg(*alias_columns(**metrics))
        .orderBy(F.desc("fraud_rate"), "q", "r")
        .withColumn("outline", hexgrid.outline(resolution))
        .select(
            *alias_columns(hex_cell=cell_id(resolution), cell_polygon=wkt("outline")),
            *metrics,
        )
    )


def heatmap_pyramid(
    applications: DataFrame, resolutions: Sequence[int] = (5, 6, 7, 8)
) -> DataFrame:
    """Aggregate volume, customers and fraud per cell at each zoom level in a single pass."""
    stack_args = ", ".join(f"{n}, hex_res{n}" for n in resolutions)
    return (
        index_cells(applications.filter(is_valid_point(APP_POINT)), resolutions)
        .selectExpr(
            "*", f"stack({len(resolutions)}, {stack_args}) AS (resolution, hex_cell)"
        )
        .groupBy("resolution", "hex_cell")
        .agg(
            *alias_columns(
                applications="count(*)",
                customers="count(DISTINCT customer_id)",
                fraud_applications=FRAUD_COUNT,
                fraud_rate=ratio(FRAUD_COUNT, "count(*)"),
                fraud_amount_idr=FRAUD_AMOUNT,
            )
        )
    )
