"""Merge correction feeds into a namespace and refresh its downstream views."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanatlas.functions.signed import compute_changes, with_sign
from loanatlas.jobs import star_schema, views
from loanatlas.jobs.definitions import SIGNALS
from loanatlas.jobs.sizing import tune_for_tables
from loanatlas.jobs.steps import run_together
from loanatlas.operators import updates
from loanatlas.scratch import working_tables, write_through
from loanatlas.sources.namespace import Namespace
from loanatlas.sources.schemas import APPLICATIONS, LOANS


def apply_feeds(
    namespace: Namespace,
    application_updates: DataFrame | None = None,
    loan_updates: DataFrame | None = None,
) -> dict[str, str]:
    """Merge one or both feeds into the fact tables and return the `refresh_views` results.

    Replaying a feed is idempotent: it rewrites nothing and completes any interrupted run. Updates
    older than the last applied version are ignored.
    """
    feeds = {
        APPLICATIONS: (_merge_application_updates, application_updates),
        LOANS: (_merge_loan_updates, loan_updates),
    }
    steps = {
        f"correct {table}": partial(merge_fn, namespace, feed)
        for table, (merge_fn, feed) in feeds.items()
        if feed is not None
    }
    # Incremental refresh only sees each source's latest change, so finish pending refreshes first.
    catch_up_results = views.refresh_views(namespace)
    with tune_for_tables(
        namespace, feeds, *(feed for _, feed in feeds.values() if feed is not None)
    ):
        run_together(namespace.spark, steps)
    return catch_up_results | views.refresh_views(namespace)


def get_feed_flag_changes(
    namespace: Namespace, application_updates: DataFrame
) -> DataFrame:
    """Return this feed's `flag_changes`, or no rows if it was not the last to update signals."""
    version = namespace.version(SIGNALS)
    if version.cause == _feed_checksum(application_updates):
        return updates.flag_changes(namespace.read(version.changes))
    return updates.flag_changes(with_sign(namespace.read(SIGNALS).limit(0)))


def _merge_application_updates(namespace: Namespace, feed: DataFrame) -> None:
    table = star_schema.fact_table(namespace, APPLICATIONS)
    with working_tables(namespace.spark):
        accepted_df = _accept_latest_updates(namespace, APPLICATIONS, feed)
        old_df = table.matching(accepted_df.select(*table.key))
        new_df = updates.indexed_applications(
            accepted_df.filter("NOT is_deleted")
        ).select(*old_df.columns)
        table.apply(compute_changes(old_df, new_df), cause=_feed_checksum(feed))


def _merge_loan_updates(namespace: Namespace, feed: DataFrame) -> None:
    table = star_schema.fact_table(namespace, LOANS)
    with working_tables(namespace.spark):
        accepted_df = _accept_latest_updates(
            namespace, LOANS, feed, *updates.LOAN_STATE
        )
        old_df = table.matching(accepted_df.select(*table.key))
        table.apply(compute_changes(old_df, updates.updated_loans(old_df, accepted_df)))


def _accept_latest_updates(
    namespace: Namespace, table: str, feed: DataFrame, *extra_cols: str
) -> DataFrame:
    """Log and return the feed's latest update per key, unless a newer version is already logged.

    The version log stores one row per key: the last accepted version and its `extra_cols`.
    """
    log = star_schema.version_table(namespace, table)
    (key,), time_col, is_initial_load = (
        log.key,
        log.day,
        not namespace.can_read(log.name),
    )
    latest_df = updates.latest_versions(feed, key, time_col)
    log_cols = (key, time_col, "update_id", *extra_cols)
    version = F.struct(time_col, "update_id")
    if is_initial_load:
        logged_df = latest_df.select(*log_cols).limit(0)
    else:
        logged_df = write_through(log.matching(feed.select(key).distinct()))
    joined_df = latest_df.join(
        logged_df.select(key, version.alias("admitted")), key, "left"
    )
    accepted_df = write_through(
        joined_df.filter(version >= F.coalesce("admitted", version))
    )
    upserts_df = accepted_df.filter(~version.eqNullSafe(F.col("admitted"))).select(
        *log_cols
    )
    if not upserts_df.isEmpty():
        if is_initial_load:
            log.replace(upserts_df)
        else:
            log.apply(
                compute_changes(
                    logged_df.join(upserts_df, key, "left_semi"), upserts_df
                )
            )
    return accepted_df.drop("admitted")


def _feed_checksum(feed: DataFrame) -> str:
    return str(feed.agg(F.sum(F.xxhash64("*").cast("decimal(38, 0)"))).first()[0])
