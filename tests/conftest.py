import os
from pathlib import Path

import pytest

from bedcensus.session import build_session
from bedcensus.sources.warehouse import Warehouse
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def tables_folder(request, data_root, tmp_path_factory):
    """Return a directory of all input tables, parametrized over sample, small edge-case and empty datasets."""
    if request.param == "sample":
        return str(data_root / "sf0.01")
    rows_by_table = generate_edge_case_tables(seed=1) if request.param == "odd" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), **rows_by_table)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.create(spark, str(tmp_path / "warehouse"))
