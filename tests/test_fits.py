"""Line fits: known lines come back, and constant coordinates give no fit."""

import pytest
from pyspark.sql import functions as F

from petroframe.operators.fits import line_fit


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def fit(spark, x, y):
    points = spark.range(700).repartition(16).select(F.lit("g").alias("g"), x.alias("x"), y.alias("y"))
    return line_fit(points, ["g"], F.col("x"), F.col("y")).first()


def test_points_on_a_line(many_partitions):
    x = F.col("id").cast("double")
    found = fit(many_partitions, x, 12.0 + 0.3 * x)
    assert (found.intercept, found.slope, found.r_squared) == pytest.approx((12.0, 0.3, 1.0))


def test_constant_x_has_no_fit(many_partitions):
    found = fit(many_partitions, F.lit(7.7), F.col("id") * 0.1)
    assert (found.n_points, found.intercept, found.slope, found.r_squared) == (700, None, None, None)


def test_constant_y_has_a_flat_fit_without_r_squared(many_partitions):
    found = fit(many_partitions, F.col("id") * 0.1, F.lit(37.3))
    assert found.slope == pytest.approx(0, abs=1e-12)
    assert found.r_squared is None
