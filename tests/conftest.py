import os
import uuid

import pytest

from loanatlas import Namespace, build_session
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # Thousands of tiny queries run faster without the optimising (C2) JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            # Use a zone with daylight saving time; results must not depend on the session zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_sample():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_sample(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1))


@pytest.fixture(scope="session")
def empty_sample(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def source(tmp_path_factory):
    """Return a factory that writes rows to a new input directory. Omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("source"), **tables)


@pytest.fixture
def namespace(spark):
    temp_namespace = Namespace(spark, f"test_{uuid.uuid4().hex[:8]}")
    temp_namespace.create()
    yield temp_namespace
    temp_namespace.drop()
