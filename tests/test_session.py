"""The recommended session settings."""

from __future__ import annotations

from pyspark.sql import SparkSession

from churnlens.session import RECOMMENDED_CONF, configure


def test_configure_applies_every_setting():
    builder = configure(SparkSession.Builder(), shuffle_partitions=64)
    options = builder._options
    for key, value in RECOMMENDED_CONF.items():
        assert options[key] == value
    assert options["spark.sql.shuffle.partitions"] == "64"
