"""Two independent ways of computing the same result must agree on clean and dirty tables."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from voltfleet.operators import thermal
from voltfleet.sources.tables import read_table


def same(left, right):
    assert_same_rows(left, right.columns, [tuple(r) for r in right.collect()])


@pytest.mark.parametrize("scale", ["odd"])
def test_results_do_not_depend_on_partitioning(spark, scale):
    battery = read_table(spark, data_dir(scale), "battery_telemetry")
    one = thermal.slot_thermal_alerts(battery.coalesce(1))
    many = thermal.slot_thermal_alerts(battery.repartition(13))
    same(one, many)


def test_adding_a_site_leaves_other_sites_unchanged(spark):
    battery = read_table(spark, data_dir("odd"), "battery_telemetry")
    extra = battery.withColumn("site_id", F.concat(F.col("site_id"), F.lit("_copy")))
    alone = thermal.spatial_stats(battery)
    together = thermal.spatial_stats(battery.unionByName(extra)).where(~F.col("site_id").endswith("_copy"))
    same(together, alone)
