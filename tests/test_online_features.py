"""Online feature state across landings: expiry, late events and restarts."""

import json
from datetime import datetime, timedelta

from tessel.streaming import events

START = datetime(2024, 5, 1)


def land(spark, root, rows):
    """Events of (id, kind, region, event minute, arrival minute, value), made up for the test."""
    at = lambda minute: START + timedelta(minutes=minute)
    payload = lambda kind, value: json.dumps({"density": value, "incidents": 1} if kind == "traffic_update" else {"condition": value, "severity": 2})
    table = [(i, kind, region, at(event), at(arrival), payload(kind, value)) for i, kind, region, event, arrival, value in rows]
    spark.createDataFrame(table, events.EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/feature_events.parquet")


def test_expired_keys_leave_the_state_and_keep_their_last_record(spark, tmp_path):
    root, out = str(tmp_path / "tables"), str(tmp_path / "out")

    def drained():
        rows = events.stream_latest_features(spark, root, out, disorder="1 minute").collect()
        held = {r.key.feature_key for r in spark.read.format("statestore").load(f"{out}/checkpoint").collect()}
        return {r.feature_key: (r.event_id, r.is_live) for r in rows}, held

    land(spark, root, [(1, "traffic_update", "north", 0, 1, 0.5), (2, "traffic_update", "north", -3, 1, 0.4), (3, "weather_update", "north", 0, 1, "rain"),
                       (4, "traffic_update", None, 0, 1, 0.9), (5, "other", "north", 0, 2, 0.9)])
    assert drained() == ({"traffic:north": (1, True), "weather:north": (3, True)}, {"traffic:north", "weather:north"})
    # An older event arrives late while the key is remembered; the clock passes the expiry of traffic, not that of weather.
    land(spark, root, [(6, "traffic_update", "north", -1, 3, 0.1), (7, "other", "south", 8, 8, 0.9)])
    assert drained() == ({"traffic:north": (1, False), "weather:north": (3, True)}, {"weather:north"})
    # The key is forgotten, and still an older event does not replace its last record.
    land(spark, root, [(8, "traffic_update", "north", -1, 9, 0.2), (9, "traffic_update", "south", 9, 9, 0.3), (9, "traffic_update", "south", 9, 9, 0.3)])
    assert drained() == ({"traffic:north": (1, False), "weather:north": (3, True), "traffic:south": (9, True)}, {"weather:north", "traffic:south"})
    # A newer one does.
    land(spark, root, [(10, "traffic_update", "north", 9, 10, 0.6)])
    found, held = drained()
    assert found["traffic:north"] == (10, True) and "traffic:north" in held
