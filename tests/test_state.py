"""Tests for running totals in Spark's state store and the tables materialised from its change feed."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallybridge.streaming.landing import read_parquet_stream
from tallybridge.streaming.state import (
    RETENTION_CONF_KEY,
    aggregate_stream,
    materialise,
)
from tests.compare import assert_same_rows

VISITS_SCHEMA = "district string, ward string, n long"


class VisitTotalsJob:
    """Sum visits per ward in the state store and per district in a table, recording recomputed wards in `derived`."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.derived = None
        (folder / "landed").mkdir()

    def land(self, *rows):
        self.spark.createDataFrame(rows, VISITS_SCHEMA).coalesce(1).write.parquet(
            f"{self.folder}/landed", "append"
        )

    def state(self):
        return aggregate_stream(
            read_parquet_stream(self.spark, f"{self.folder}/landed", VISITS_SCHEMA),
            f"{self.folder}/state",
            n=F.sum,
        )

    def run(self, version=""):
        def sum_by_district(wards_df):
            self.derived = {row.ward for row in wards_df.collect()}
            return (
                wards_df.groupBy("district").agg(F.sum("n").alias("n")).filter("n != 0")
            )

        self.derived, partition_expr = None, expr("ifnull(left(district, 1), 'none')")
        return materialise(
            [self.state()],
            sum_by_district,
            f"{self.folder}/totals",
            ["district"],
            partition_expr,
            version,
        )


def test_recomputes_only_changed_keys_using_all_their_rows(any_session, tmp_path):
    job = VisitTotalsJob(any_session, tmp_path)
    assert job.run().collect() == []
    job.land(("North", "a", 1), ("Nile", "b", 2), ("South", "c", 4), (None, "d", 8))
    job.run()
    job.land(("North", "e", 16), (None, "d", 32), ("South", "c", -4))
    assert_same_rows(job.run(), [("North", 17), ("Nile", 2), (None, 40)])
    assert job.derived == {"a", "c", "d", "e"}
    assert job.run().count() == 3 and job.derived is None
    assert job.run(version="other").count() == 3 and job.derived == set("abcde")


def test_rebuilds_table_when_lag_exceeds_state_retention(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(RETENTION_CONF_KEY, "2")
    job = VisitTotalsJob(session, tmp_path)
    job.land(("North", "a", 1))
    job.run()
    for ward in "bcde":
        job.land(("South", ward, 1))
        job.state()
    assert_same_rows(job.run(), [("North", 1), ("South", 4)])
    assert job.derived == set("abcde")


def test_failed_and_replayed_batches_are_counted_exactly_once(spark, tmp_path):
    job = VisitTotalsJob(spark, tmp_path)
    job.land(("North", "a", 1))
    job.run()
    existing_files = set(tmp_path.glob("landed/*.parquet"))
    job.land(("North", "a", 2))
    (new_file,) = set(tmp_path.glob("landed/*.parquet")) - existing_files
    original_bytes = new_file.read_bytes()
    # Corrupt the file to make the batch fail.
    new_file.write_bytes(bytes(len(original_bytes)))
    with pytest.raises(StreamingQueryException):
        job.run()
    new_file.write_bytes(original_bytes)
    job.state()
    for commit_file in tmp_path.glob("state/commits/*1*"):
        commit_file.unlink()
    job.land(("South", "b", 4))
    job.run()
    assert_same_rows(job.run(), [("North", 3), ("South", 4)])
