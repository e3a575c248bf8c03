"""An arriving batch recomputes the features of the stays it touches only."""

from __future__ import annotations

import datetime as dt

from carelake.context import RunContext
from carelake.plans.incremental import IncrementalGold
from carelake.schemas import FEED_SCHEMAS

T = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_stay_whose_key_moved_keeps_its_features(spark):
    # Made-up patients; the second one's name sorts first and so moves the key of the first.
    stay = lambda i, name, day: (i, name, name, "1950-01-01", 74, "F", "2024-01-01", "2024-01-03", 2, 0, "f", T + dt.timedelta(days=day))
    patients = lambda *rows: {"patients": spark.createDataFrame(list(rows), FEED_SCHEMAS["patients"])}
    refresh = IncrementalGold(RunContext.for_session(spark, "moved-keys"))
    refresh.apply(patients(stay(1, "Zoe", 0)))

    asked = []
    compute = refresh._gold_rows
    refresh._gold_rows = lambda *args: asked.append(args[-1]) or compute(*args)
    refresh.apply(patients(stay(2, "Ann", 1)))
    assert [r[0] for ids in asked for r in ids.collect()] == [2]
    assert {r.original_patient_id: r.patient_key for r in refresh.current_gold().collect()} == {1: 2, 2: 1}
