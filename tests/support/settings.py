"""Temporary Spark session config overrides for tests."""

from contextlib import contextmanager

from lotledger.operators.joins import MAX_BROADCAST_BYTES_SETTING
from lotledger.operators.ordering import MAX_GROUP_ROWS_SETTING

# Force the large-data code paths on small inputs: no broadcast joins, multiple partitions, and groups split into slices.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    MAX_BROADCAST_BYTES_SETTING: "0",
    MAX_GROUP_ROWS_SETTING: "3",
}


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
