"""Access to the lending tables, whether they are files, catalog tables or DataFrames."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanatlas.operators.sequences import SUBMISSION_ORDER, with_run
from loanatlas.operators.skew import task_count
from loanatlas.sources import schemas
from loanatlas.sources.monthly import read_period
from loanatlas.sources.namespace import Namespace


@dataclass(frozen=True)
class LendingTables:
    """Accessors for the lending tables, which `read` loads by name.

    Feeds deliver some applications and repayments more than once. `has_copies` indicates that these
    still need to be deduplicated. `namespace` is set if the tables are stored in a catalog.
    """

    read: Callable[[str], DataFrame]
    has_copies: bool = True
    namespace: Namespace | None = None

    @classmethod
    def in_folder(cls, spark: SparkSession, input_dir: str) -> "LendingTables":
        """Open raw input with one Parquet file or directory, `<table>.parquet`, per table."""

        def read(table: str) -> DataFrame:
            return spark.read.schema(schemas.SCHEMAS[table]).parquet(
                f"{input_dir}/{table}.parquet"
            )

        return cls(read)

    @classmethod
    def in_namespace(cls, namespace: Namespace) -> "LendingTables":
        """Open a stored star schema, which was deduplicated on load."""
        return cls(namespace.read, has_copies=False, namespace=namespace)

    def is_whole(self, namespace: Namespace) -> bool:
        """Return whether these are the unfiltered tables of `namespace`."""
        return self.namespace == namespace and self.read == self.namespace.read

    def between(self, first: date = date.min, last: date = date.max) -> "LendingTables":
        """Filter facts to dates from `first` to `last` inclusive, pruning partitions in a namespace.

        Rules with a lookback, such as travel and device rings, then see no history before `first`.
        """
        if self.namespace is None or not self.is_whole(self.namespace):
            return self.dated(f"{{day}} BETWEEN '{first}' AND '{last}'")

        def read(table: str) -> DataFrame:
            if table not in schemas.FACTS:
                return self.read(table)
            return read_period(
                self.namespace, table, schemas.FACTS[table][1], first, last
            )

        return replace(self, read=read)

    def dated(self, condition: str) -> "LendingTables":
        """Filter facts by the SQL `condition`, where `{day}` is a placeholder for the date column."""

        def read(table: str) -> DataFrame:
            if table not in schemas.FACTS:
                return self.read(table)
            return self.read(table).filter(
                condition.format(day=schemas.FACTS[table][1])
            )

        return replace(self, read=read)

    def applications(self, *columns: str) -> DataFrame:
        """Return one row per application, with its ID and `columns` (all columns by default)."""
        return self._once(schemas.APPLICATIONS, "application_id", columns)

    def applications_by_hour(self, *columns: str) -> DataFrame:
        """Return `applications` partitioned by customer and hour, or part of one; see `with_run`.

        The travel rule needs this partitioning, which also co-locates duplicates, so one shuffle
        serves both. `columns` must include `customer_id` and `event_ts`.
        """
        source_df = self._delivered(schemas.APPLICATIONS, "application_id", columns)
        df, run_column = with_run(source_df, "customer_id", SUBMISSION_ORDER)
        partitioned_df = df.repartition("customer_id", run_column)
        return partitioned_df.distinct() if self.has_copies else partitioned_df

    def repayments(self, *columns: str) -> DataFrame:
        """Return one row per billed instalment, with its ID and `columns` (all by default)."""
        return self._once(schemas.REPAYMENTS, "repayment_id", columns)

    def counted_repayments(self, *columns: str) -> tuple[DataFrame, int]:
        """Return `repayments` and the raw row count, which sizes the deduplication shuffle."""
        df = self._delivered(schemas.REPAYMENTS, "repayment_id", columns)
        raw_count = df.count()
        if self.has_copies:
            num_tasks = task_count(df.sparkSession, raw_count)
            df = df.repartition(num_tasks, "repayment_id").distinct()
        return df, raw_count

    def customers(self) -> DataFrame:
        return self.read(schemas.CUSTOMERS)

    def loans(self) -> DataFrame:
        return self.read(schemas.LOANS)

    def products(self) -> DataFrame:
        return self.read(schemas.PRODUCTS)

    def provinces(self) -> DataFrame:
        return self.read(schemas.PROVINCES)

    def districts(self) -> DataFrame:
        return self.read(schemas.DISTRICTS)

    def watch_zones(self) -> DataFrame:
        return self.read(schemas.WATCH_ZONES)

    def application_updates(self) -> DataFrame:
        return self.read(schemas.APPLICATION_UPDATES)

    def loan_updates(self) -> DataFrame:
        return self.read(schemas.LOAN_UPDATES)

    def _once(self, table: str, key: str, columns: tuple[str, ...]) -> DataFrame:
        # Rows with the same ID are exact duplicates, so DISTINCT removes them. Unlike deduplication
        # by ID, it allows predicate pushdown, but it prevents column pruning; hence `columns`.
        df = self._delivered(table, key, columns)
        return df.distinct() if self.has_copies else df

    def _delivered(self, table: str, key: str, columns: tuple[str, ...]) -> DataFrame:
        df = self.read(table)
        return df.select(*dict.fromkeys((key, *columns))) if columns else df


Source = str | LendingTables


def open_tables(spark: SparkSession, source: Source) -> LendingTables:
    """Open the tables in an input directory, or return `source` if it is already open."""
    return (
        source
        if isinstance(source, LendingTables)
        else LendingTables.in_folder(spark, source)
    )


def stream_table(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the existing and newly arriving Parquet files of an input table."""
    reader = spark.readStream.schema(schemas.SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark skips files over a week older than the newest, which would drop late data.
    reader = reader.option("maxFileAge", "36500d")
    # A plain path must be a directory, whereas a glob pattern also matches a single file.
    return reader.parquet(f"{input_dir}/{{{table}.parquet}}")
