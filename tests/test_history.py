import datetime as dt
import os

import pytest

from cabflow.jobs import lake_jobs
from cabflow.jobs import sql_statements as R
from cabflow.plans import history
from cabflow.schemas import FACT_COLUMNS
from tests.compare import assert_same_rows, duck, rows_of
from tests.rows import LANDED, raw_frame, raw_row, sample_rows

LATER = LANDED + dt.timedelta(days=9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_matches_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(lake_jobs.fact_trip_history(spark, data_dir), duck(data_dir), R.FACT_TRIP_HISTORY_SQL)


def test_rebuild_check_matches_sql(spark, sf0001):
    assert_same_rows(lake_jobs.warehouse_rebuild_check(spark, sf0001), duck(sf0001), R.WAREHOUSE_REBUILD_CHECK_SQL)


def versions(spark, root):
    return rows_of(history.read_history(spark, root).toPandas())


def test_deliveries_in_any_order_and_again(spark, tmp_dir):
    first = sample_rows()
    again = [r[:1] + (LATER,) + r[2:] for r in first[:1]]
    new = raw_row(2, "03:00:00", "03:10:00", 1, 2.0, 1, "N", 7, 8, 1, 9.0, 0.5, 1.0, 13.8, 0.0, landed_at=LATER)
    history.load_history(spark, raw_frame(spark, first + again + [new]), f"{tmp_dir}/a")
    want = versions(spark, f"{tmp_dir}/a")
    assert len(want) == 5 and sum(r[-1] is not None for r in want) == 1
    for rows in (again + [new], first, again + [new], first):
        history.load_history(spark, raw_frame(spark, rows), f"{tmp_dir}/b")
    assert versions(spark, f"{tmp_dir}/b") == want
    then = history.fact_as_of(spark, f"{tmp_dir}/b", LANDED)
    assert then.columns == FACT_COLUMNS and then.count() == 3
    assert history.fact_as_of(spark, f"{tmp_dir}/b", LATER).count() == 4
    assert history.fact_as_of(spark, f"{tmp_dir}/b", LANDED - dt.timedelta(seconds=1)).count() == 0
    history.load_history(spark, raw_frame(spark, []), f"{tmp_dir}/c")
    assert versions(spark, f"{tmp_dir}/c") == []


def rows_shuffled(plan) -> int:
    """Rows that the exchanges of an executed plan have dealt out."""
    own = plan.metrics().apply("shuffleRecordsWritten").value() if plan.nodeName() == "Exchange" else 0
    children = plan.children()
    return own + sum(rows_shuffled(children.apply(i)) for i in range(children.size()))


def test_trips_that_a_delivery_lacks_are_not_shuffled(spark, tmp_dir):
    trips = [raw_row(1, f"{h:02}:{m:02}:00", f"{h:02}:59:59", 1, 2.0, 1, "N", 7, 8, 1, 9.0, 0.5, 1.0, 13.8, 0.0) for h in range(20) for m in range(0, 50, 5)]
    again = [trips[0][:1] + (LATER,) + trips[0][2:]]
    history.load_history(spark, raw_frame(spark, trips), f"{tmp_dir}/a")
    history.load_history(spark, raw_frame(spark, again), f"{tmp_dir}/b")
    stored, batch = (history.lake.read_table(spark, f"{tmp_dir}/{n}/{history.HISTORY}", history.HISTORY_SCHEMA) for n in "ab")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        restated = history._restated(stored, batch, LATER)
        found = restated.collect()
        assert rows_shuffled(restated._jdf.queryExecution().executedPlan()) < 10
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(found) == 201 and [r["valid_from"] for r in found if r["valid_to"] == LATER] == [LANDED]
