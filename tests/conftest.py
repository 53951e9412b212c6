import os
from pathlib import Path

import pytest

from lakedeps.session import get_session
from tests import odd_lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    # Allow two attempts per task to mimic task retries on a cluster.
    session = get_session("local[*, 2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_snapshot() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def snapshot() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_snapshot(tmp_path_factory) -> str:
    return odd_lake.write_snapshot(tmp_path_factory.mktemp("odd"), odd_lake.TABLES)


@pytest.fixture
def script_files(tmp_path) -> str:
    """Write a lake with five scripts, plus files that layer folder scans must ignore, and return its root."""
    files = {
        "ddl/Bronze/Orders.sql": 'SELECT EXTRACT(YEAR FROM SYSDATE) FROM "ERP"."ORDERS";',
        "ddl/Bronze/Cust.sql": "SELECT * FROM crm.customer c JOIN bronze.orders o ON c.k = o.k",
        "ddl/Bronze/notes.txt": "FROM erp.ignored",
        "ddl/Bronze/Upper.SQL": "FROM erp.ignored",
        "ddl/Bronze/v=2/Nested.sql": "FROM erp.ignored",
        "ddl/Silver/Sales.sql": "SELECT * FROM bronze.orders a JOIN bronze.cust b JOIN bronze.orders c",
        "ddl/Silver/Const.sql": "SELECT 1",
        "ddl/Gold/Kpi.sql": "WITH s AS (SELECT * FROM silver.sales) SELECT * FROM s JOIN gold.kpi",
    }
    return odd_lake.write_files(
        tmp_path / "store", {name: text.encode() for name, text in files.items()}
    )


@pytest.fixture
def checkpointed(spark, monkeypatch) -> list:
    """Record the DataFrames checkpointed during a test, in call order."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    checkpointed_dfs = []

    def record_checkpoint(df):
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_checkpoint)
    return checkpointed_dfs
