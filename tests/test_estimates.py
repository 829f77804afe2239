"""Distinct-count estimates stay within 5% of exact counts."""

import os

from pyspark.sql import functions as F

from rosterline.plans import table_jobs


def test_approx_distinct_keys_within_five_percent(spark):
    from tests.conftest import data_root

    for scale in ["sf0.01", "sf0.1", "odd"]:
        base = os.path.join(data_root(), scale)
        est = {r.drop_name: r for r in table_jobs.approx_distinct_keys(spark, base).collect()}
        exact = table_jobs.staged_batch(spark, base).groupBy("drop_name").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("username").alias("u"),
            F.count_distinct("email").alias("e"),
        )
        for r in exact.collect():
            got = est[r.drop_name]
            assert got.rows == r.rows
            assert abs(got.usernames - r.u) <= 0.05 * r.u
            assert abs(got.emails - r.e) <= 0.05 * r.e
