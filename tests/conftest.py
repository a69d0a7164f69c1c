"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from mintmark.session import create_session
from mintmark.storage.warehouse import Warehouse

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the path of a sample input folder with about a hundred coins."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds sf0.01")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Create a warehouse with empty base tables."""
    new_warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    new_warehouse.create_base_tables()
    return new_warehouse
