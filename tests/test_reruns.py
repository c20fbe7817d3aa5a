"""What a second run must keep right: merged deliveries, stream restarts and the written dashboard table."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from districtlens.config import SituationConfig
from districtlens.sources.readers import scan_csv
from districtlens.streaming.incidents import incident_stream_daily_counts, incident_upsert
from tests.tables import write_tables

DAY = 86400


def _event(data_id, timestamp, fatalities=1, day="2021-03-01"):
    return dict(data_id=data_id, timestamp=timestamp, fatalities=fatalities, event_date=day, country="Testland",
                admin2="A1", event_type="Battles", actor1="x", notes="n", source="s")


def test_a_larger_feed_is_merged_into_the_stored_table(spark):
    store = tempfile.mkdtemp(prefix="store-") + "/table"
    first = [_event(i, 10 * DAY + i) for i in range(8)]
    # Later deliveries: new events in old and new windows, and a correction of event 3.
    later = first + [_event(i, 10 * DAY + i) for i in range(8, 14)] + [_event(3, 400 * DAY, 9), _event(20, 401 * DAY)]
    assert len(incident_upsert(spark, write_tables(spark, {"incidents": first}), store=store).collect()) == 8
    for _ in range(2):
        got = {r.data_id: r.fatalities for r in
               incident_upsert(spark, write_tables(spark, {"incidents": later}), store=store).collect()}
        assert got == {**{i: 1 for i in range(14)}, 3: 9, 20: 1}


def test_daily_counts_restart_after_an_unrecorded_batch(spark):
    state, cfg = tempfile.mkdtemp(prefix="counts-"), SituationConfig(country="Testland")
    root = write_tables(spark, {"incidents": [_event(1, 5), _event(2, 6), _event(2, 7, 4, "2021-03-02")]})
    first = sorted(map(tuple, incident_stream_daily_counts(spark, root, cfg, state=state).collect()))
    # A copy of the state as it is when a run stops after the merge and before the stream records the batch.
    stopped = tempfile.mkdtemp(prefix="counts-") + "/state"
    shutil.copytree(state, stopped, ignore=lambda folder, names: names if os.path.basename(folder) == "commits" else [])
    assert sorted(map(tuple, incident_stream_daily_counts(spark, root, cfg, state=stopped).collect())) == first
    assert [(n, f) for _, _, n, f in first] == [(1, 1), (1, 4)]


def test_csv_columns_are_found_by_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(f"{folder}/lines.csv", "w") as out:
        out.write('amount,other,commodity\n5,x,Rice\n')
    assert [tuple(r) for r in scan_csv(spark, folder, _schema("commodity string, amount double")).collect()] == [("Rice", 5.0)]
    with pytest.raises(ValueError, match="price"):
        scan_csv(spark, folder, _schema("commodity string, price double"))


def _schema(text):
    from pyspark.sql import types as T

    return T.StructType.fromDDL(text)
