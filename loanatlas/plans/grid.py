"""Queries that index and aggregate applications on the hexagonal grid."""

from pyspark.sql import DataFrame, SparkSession

from loanatlas.functions.geo import APP_POINT
from loanatlas.functions.hexgrid import NEIGHBORHOOD, REGION, STREET
from loanatlas.operators import cells, sketches
from loanatlas.sources.schemas import APPLICATIONS
from loanatlas.sources.tables import Source, open_tables


def index_cells(spark: SparkSession, source: Source) -> DataFrame:
    """Return each application's cell at every resolution from region to street."""
    applications = open_tables(spark, source).applications(*APP_POINT)
    return cells.index_cells(applications, range(REGION, STREET + 1)).drop(*APP_POINT)


def cell_centers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the centre of each non-empty cell at neighbourhood and street resolution."""
    points = open_tables(spark, source).applications(*APP_POINT)
    return cells.cell_centers(points, NEIGHBORHOOD).union(
        cells.cell_centers(points, STREET)
    )


def cell_neighbors(spark: SparkSession, source: Source) -> DataFrame:
    """Pair each non-empty cell with itself and its six adjacent cells."""
    return cells.cell_neighbors(open_tables(spark, source).applications(*APP_POINT))


def cell_children(spark: SparkSession, source: Source) -> DataFrame:
    """Return the 49 street cells of each neighbourhood cell with fraudulent applications."""
    return cells.cell_children(
        open_tables(spark, source).applications(*APP_POINT, "is_fraud")
    )


def cell_distance(spark: SparkSession, source: Source) -> DataFrame:
    """Return the grid distance between each application and its borrower's home."""
    tables = open_tables(spark, source)
    return cells.cell_distance(
        tables.applications("customer_id", *APP_POINT), tables.customers()
    )


def cell_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the boundary polygon, application centroid and fraud rate of each non-empty cell."""
    return cells.cell_profile(
        open_tables(spark, source).applications(*APP_POINT, "is_fraud")
    )


def heatmap_pyramid(spark: SparkSession, source: Source) -> DataFrame:
    """Build a fraud heat map at four zoom levels."""
    columns = ("customer_id", "is_fraud", "requested_amount", *APP_POINT)
    return cells.heatmap_pyramid(open_tables(spark, source).applications(*columns))


def approx_applicant_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct customer and device counts by regional cell and month, with rollups."""
    # Sketches are insensitive to duplicates, so the raw input needs no deduplication.
    return sketches.applicant_counts(open_tables(spark, source).read(APPLICATIONS))
