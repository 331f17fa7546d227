"""Test the CLI in-process using the shared test Spark session."""

import pytest
from pyspark.errors import AnalysisException

from loanatlas.cli import main
from loanatlas.plans import metrics_sql
from tests.support import assert_matches_sql


def test_list_describes_only_public_queries(capsys):
    main(["list"])
    queries = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert "fraud_signals" in queries and not any(
        name.startswith("_") for name in queries
    )


def test_run_writes_output_and_refuses_to_overwrite(spark, small_sample, tmp_path):
    output = str(tmp_path / "mix")
    command = ["run", "kpi_loan_status_mix", small_sample, "--output", output]
    main(command)
    with pytest.raises(AnalysisException, match="already exists"):
        main(command)
    assert_matches_sql(
        spark.read.parquet(output), small_sample, metrics_sql.KPI_LOAN_STATUS_MIX
    )


def test_metrics_shows_selected_columns(spark, small_sample, capsys):
    main(["metrics", small_sample, "--by", "loan_status", "--measures", "par30"])
    assert "|loan_status|par30|" in capsys.readouterr().out.replace(" ", "")


def test_job_populates_namespace_and_uninstall_drops_it(spark, small_sample, namespace):
    main(["run", "validate_applications", small_sample, "--namespace", namespace.name])
    assert namespace.can_read("quarantined_applications")
    main(["uninstall", namespace.name])
    assert not spark.catalog.databaseExists(namespace.name)


def test_rejects_unsupported_query_option(capsys):
    with pytest.raises(SystemExit):
        main(["run", "fraud_signals", "anywhere", "--namespace", "lending"])
    assert "takes no --namespace" in capsys.readouterr().err


def test_installed_flag_supports_batch_but_not_streaming_queries(
    spark, namespace, capsys
):
    namespace.replace_table("fact_loan", spark.sql("SELECT 'corrected' AS status"))
    main(["run", "kpi_loan_status_mix", namespace.name, "--installed"])
    assert "corrected" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["run", "stream_loan_book", namespace.name, "--installed"])
