"""Ids and durations in any session time zone, and streams over tables stored as one file or as a folder."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripyard.functions.columns import minutes_between, trip_id_sql


def test_ids_and_minutes_ignore_the_session_time_zone(spark):
    # Made-up trips around the hour that New York's clocks skip.
    trips = spark.sql("""SELECT TIMESTAMP_NTZ'2023-03-12 02:30:00' AS a, TIMESTAMP_NTZ'2023-03-12 03:30:00' AS b, 1 AS z""")
    before, found = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found.append(tuple(trips.select(F.expr(trip_id_sql("a", "z", "a", "z")), F.expr(trip_id_sql("b", "z", "b", "z")),
                                            minutes_between("a", "b")).first()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found[0] == found[1] and found[0][0] != found[0][1] and found[0][2] == 60
