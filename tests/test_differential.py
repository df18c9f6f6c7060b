"""Differential tests: Spark operators against pandas on generated inputs
(all rows are generated here), shuffled and spread over varied partition counts."""

import datetime as dt
import tempfile

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trailcast.operators import panel as P
from trailcast.operators.rolling import rolling_sum
from trailcast.sources.keyed import KeyedTable

STATUSES = st.sampled_from(["open", "closed", "caution", "freeze", "Open", "wet", None])
POST = st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(0, 20), st.integers(0, 23),
                 STATUSES)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _panel_by_hand(rows):
    """Brute force: per trail and day, the last non-null status up to that day."""
    df = pd.DataFrame(rows, columns=["post_id", "trail", "posted_at", "status", "day", "tod"])
    end = df.day.max()
    out = []
    for trail, g in df.groupby("trail"):
        g = g.sort_values(["day", "tod", "post_id"])
        for d in pd.date_range(g.day.min(), end, freq="D").date:
            upto = g[(g.day <= d) & g.status.notna()]
            status = upto.status.iloc[-1] if len(upto) else None
            label = {"open": 1, "caution": 1, "freeze": 1, "closed": 0}.get(status)
            out.append((trail, d, status, label, int((g.day == d).sum())))
    return sorted(out, key=lambda r: (r[0], r[1]))


@SETTINGS
@given(st.lists(POST, min_size=1, max_size=40), st.integers(1, 5))
def test_panel_matches_brute_force(spark, posts, parts):
    base = dt.date(2023, 1, 1)
    rows = []
    for i, (trail, d, h, status) in enumerate(posts):
        day = base + dt.timedelta(days=d)
        rows.append((i, trail, f"{day.isoformat()} {h:02d}:00:00", status, day, f"{h:02d}:00:00"))
    df = spark.createDataFrame([r[:4] for r in rows],
                               "post_id bigint, trail string, posted_at string, status string")
    df = df.repartition(parts).orderBy(F.rand(parts))
    got = sorted(((r.trail, r.day, r.status, r.label, r.posts)
                  for r in P.daily_status_panel(df).collect()), key=lambda r: (r[0], r[1]))
    assert got == _panel_by_hand(rows)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 30)), min_size=1, max_size=25),
       st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 30), st.integers(0, 99)),
                min_size=0, max_size=25))
def test_asof_join_matches_merge_asof(spark, left, right):
    base = pd.Timestamp("2023-01-01")
    lpd = pd.DataFrame(left, columns=["k", "t"]).drop_duplicates()
    rpd = pd.DataFrame(right, columns=["k", "t", "v"]).drop_duplicates(["k", "t"])
    ldf = spark.createDataFrame([(k, (base + pd.Timedelta(days=t)).date()) for k, t in lpd.values],
                                "k string, day date")
    rdf = spark.createDataFrame([(k, (base + pd.Timedelta(days=int(t))).date(), int(v))
                                 for k, t, v in rpd.values] or [("Z", base.date(), 0)],
                                "k string, day date, v int")
    got = {(r.k, r.day): r.v for r in P.asof_join(ldf, rdf, "k", "day", ["v"]).collect()}
    lsorted = lpd.assign(day=base + pd.to_timedelta(lpd.t, unit="D")).sort_values("day")
    rsorted = rpd.assign(day=base + pd.to_timedelta(rpd.t, unit="D")).sort_values("day")
    want = pd.merge_asof(lsorted, rsorted[["k", "day", "v"]], on="day", by="k", direction="backward")
    for k, day, v in want[["k", "day", "v"]].values:
        expect = None if pd.isna(v) else int(v)
        assert got[(k, day.date())] == expect


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(0, 64)), min_size=1, max_size=30),
       st.integers(1, 6), st.integers(1, 4))
def test_rolling_sum_matches_pandas(spark, values, n, parts):
    rows = [("A", i, None if v is None else v / 64.0) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k string, t int, r double").repartition(parts)
    got = [r[f"r_{n}d"] for r in rolling_sum(df, "k", "t", "r", (n,)).orderBy("t").collect()]
    s = pd.Series([r[2] for r in rows], dtype=float)
    want = s.rolling(n, min_periods=1).sum()
    counts = s.notna().astype(int).rolling(n, min_periods=1).sum()
    for g, w, c in zip(got, want, counts):
        assert (g is None and c == 0) or np.isclose(g, w)


def test_keyed_table_merges_deletes_and_compacts(spark):
    root = tempfile.mkdtemp(prefix="trailcast-test-")
    t = KeyedTable(spark, root + "/t", ["k"])
    schema = "k string, v int"
    t.merge(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    t.merge(spark.createDataFrame([("a", 2)], schema), 1,
            deletes=spark.createDataFrame([("b", 0)], schema))
    t.merge(spark.createDataFrame([("a", 2)], schema), 1)    # a replayed batch
    assert sorted(tuple(r) for r in t.current().collect()) == [("a", 2)]
    assert sorted(tuple(r) for r in t.current(before=1).collect()) == [("a", 1), ("b", 1)]
    c = t.compact(root + "/t2")
    assert sorted(tuple(r) for r in c.current().collect()) == [("a", 2)] and c.batches() == {0}
