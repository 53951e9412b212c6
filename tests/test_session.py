"""Test that Spark configuration overrides do not leak outside their scope."""

import pytest

from lakedeps.session import (
    get_session,
    session_settings,
    use_small_partitions,
    clone_session,
)

OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
TIME_ZONE_KEY = "spark.sql.session.timeZone"


def test_settings_are_restored_after_exception(spark):
    with pytest.raises(OSError), session_settings(
        spark, {TIME_ZONE_KEY: "Asia/Tokyo", OPEN_COST_KEY: "1k"}
    ):
        raise OSError
    assert (spark.conf.get(TIME_ZONE_KEY), spark.conf.get(OPEN_COST_KEY, None)) == (
        "UTC",
        None,
    )


def test_cloned_session_inherits_all_modifiable_settings(spark):
    parent_session = get_session(settings={"spark.executor.memory": "3g"})
    with session_settings(
        parent_session, {TIME_ZONE_KEY: "Asia/Tokyo", "fs.example.region": "north"}
    ):
        cloned_session = clone_session(parent_session, {OPEN_COST_KEY: "1k"})
    cloned_values = [
        cloned_session.conf.get(key)
        for key in (TIME_ZONE_KEY, "fs.example.region", OPEN_COST_KEY)
    ]
    assert (
        cloned_values == ["Asia/Tokyo", "north", "1k"]
        and spark.conf.get(OPEN_COST_KEY, None) is None
    )


@pytest.mark.parametrize(
    ("usual", "inside"), [("64m", 8 * 1024 * 1024), ("16k", 16 * 1024)]
)
def test_use_small_partitions_never_increases_advisory_size(spark, usual, inside):
    with session_settings(spark, {ADVISORY_PARTITION_SIZE_KEY: usual}):
        with use_small_partitions(spark):
            assert int(spark.conf.get(ADVISORY_PARTITION_SIZE_KEY)) == inside
        assert spark.conf.get(ADVISORY_PARTITION_SIZE_KEY) == usual
