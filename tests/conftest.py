from __future__ import annotations

import uuid

import pytest

from larder.plans.warehouse import Warehouse
from larder.runtime import session_builder
from tests.builders import lower_size_limits


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "2",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with daylight saving time to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    return (
        session_builder("larder-tests")
        .master("local[*]")
        .config(map=settings)
        .getOrCreate()
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    """Create an empty warehouse whose root path needs quoting and escaping."""
    return Warehouse(
        spark, str(tmp_path / "the lake's root"), f"test_{uuid.uuid4().hex[:8]}", "full"
    )


@pytest.fixture(params=["small", "large"])
def either_size(request, monkeypatch):
    """Run a test with the default size thresholds, then again on the code paths for large, skewed data."""
    if request.param == "large":
        lower_size_limits(monkeypatch)
