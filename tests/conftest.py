"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing the sample tables at three scale factors."""

import json
import os

import pytest

from riskframe.runtime import SHARED_DIR_CONF_KEY, build_session
from riskframe.sources.baseline import read_baseline
from tests.awkward import write_edge_case_tables
from tests.support import override_spark_conf


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A time zone with a half-hour offset and a DST transition in the sample week exposes any reliance on local time.
    return build_session(
        "riskframe-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            SHARED_DIR_CONF_KEY: str(tmp_path_factory.mktemp("shared")),
        },
    )


def get_sample_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def tiny_tables():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_tables():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tiny_tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(tiny_tables, output_dir)
    return str(output_dir)


@pytest.fixture(params=["awkward_tables", "small_tables"])
def any_tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing and automatic broadcast joins so that plans run as they would at scale."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with override_spark_conf(spark, overrides):
        yield


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "lake")


@pytest.fixture(scope="session")
def small_baseline(spark, tmp_path_factory):
    """Return a four-feature baseline that monitors ``amount`` (10 +/- 2, index 2) and ``age`` (40 +/- 10, index 3)."""
    features = [
        {"name": "owns_car_Y", "inferred_type": "String"},
        {
            "name": "constant",
            "inferred_type": "Integral",
            "numerical_statistics": {"mean": 1, "std_dev": 0},
        },
        {
            "name": "amount",
            "inferred_type": "Fractional",
            "numerical_statistics": {"mean": 10, "std_dev": 2},
        },
        {
            "name": "age",
            "inferred_type": "Integral",
            "numerical_statistics": {"mean": 40, "std_dev": 10},
        },
    ]
    path = tmp_path_factory.mktemp("baseline") / "statistics.json"
    path.write_text(json.dumps({"features": features}, indent=2))
    return read_baseline(spark, str(path))
