"""Shared pytest fixtures for Spark sessions and input directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from retailrec.session import build_session
from tests import shops
from tests.support import assert_scalable, write_inputs

# Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session", autouse=True)
def only_scalable_steps():
    """Assert that every DataFrame written, staged or checkpointed has a scalable physical plan."""

    def with_plan_check(action):
        def wrapper(df, *args, **kwargs):
            assert_scalable(df._jdf.queryExecution().sparkPlan().treeString())
            return action(df, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame, "write", property(with_plan_check(DataFrame.write.fget))
        )
        patch.setattr(DataFrame, "checkpoint", with_plan_check(DataFrame.checkpoint))
        yield


@pytest.fixture(scope="session")
def spark():
    session = build_session("retailrec-tests", "local[*]", SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cluster_like(spark):
    """Return a session with automatic broadcast joins disabled and a non-UTC time zone."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def retail_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corner_shop(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("corner"), shops.SMALL_SHOP)


@pytest.fixture(scope="session")
def messy_shop(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("messy"), shops.generate_dirty_shop(), files=3
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def new_shop(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("new"), shops.NEW_SHOP)
