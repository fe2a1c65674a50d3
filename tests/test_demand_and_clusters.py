"""Hourly demand forecasts and zone clusters, compared with plain computations."""

from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import functions as F

from cabflow.jobs.analytics_jobs import zone_kmeans_clusters
from cabflow.jobs.trips import clean_backfill_frame


def test_every_zone_has_one_of_eight_clusters(spark, sf001):
    found = zone_kmeans_clusters(spark, sf001).toPandas()
    assert found.iloc[:, 0].is_unique and len(found) > 8
    assert found["cluster"].nunique() == 8
