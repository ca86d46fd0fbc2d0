"""Bucketed interval operators against brute force on random small inputs.

Bucket widths are a few days, so most intervals cross bucket boundaries and
the carried-over paths are exercised.
"""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnaround.operators.intervals import (
    bucket_of,
    count_overlaps_in_spans,
    coverage_sweep,
    disjoint_pieces,
    global_sequence,
    nearest_by_date,
    next_in_order,
    overlap_changes,
    overlap_pairs,
    point_in_span_pairs,
    running_balance,
    summarize_covers,
)

BASE = dt.date(2024, 1, 1)
FAST = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def day(n: int) -> dt.date:
    return BASE + dt.timedelta(days=n)


spans = st.lists(
    st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 40), st.integers(-2, 15)),
    min_size=0,
    max_size=12,
)


@FAST
@given(left=spans, right=spans, width=st.integers(1, 6))
def test_overlap_pairs(spark, left, right, width):
    lrows = [(k, f"L{i}", day(s), day(s + n)) for i, (k, s, n) in enumerate(left)]
    rrows = [(k, f"R{i}", day(s), day(s + n)) for i, (k, s, n) in enumerate(right)]
    lschema = "key string, lid string, ls date, le date"
    rschema = "key string, rid string, rs date, re date"
    got = overlap_pairs(
        spark.createDataFrame(lrows, lschema), spark.createDataFrame(rrows, rschema), ["key"], ("ls", "le"), ("rs", "re"), width
    ).select("lid", "rid").collect()
    expected = sorted(
        (a[1], b[1]) for a in lrows for b in rrows if a[0] == b[0] and a[2] < a[3] and b[2] < b[3] and a[2] < b[3] and b[2] < a[3]
    )
    assert sorted(tuple(r) for r in got) == expected


@FAST
@given(left=spans, right=spans, asked=spans)
def test_counted_overlaps_are_those_of_the_pairs(spark, left, right, asked):
    lrows, rrows, vrows = ([(k, i, day(s), day(s + n)) for i, (k, s, n) in enumerate(rows)] for rows in (left, right, asked))
    frames = [spark.createDataFrame(rows, "key string, id int, a date, b date") for rows in (lrows, rrows, vrows)]
    changes = overlap_changes(frames[0], frames[1], ["key"], ("a", "b"), ("a", "b"))
    found = count_overlaps_in_spans(frames[2], changes, ["key"], "id", ("a", "b"), "pairs").collect()
    shared = lambda *rows: len({r[0] for r in rows}) == 1 and max(r[2] for r in rows) < min(r[3] for r in rows)
    expected = {v[1]: sum(shared(v, a, b) for a in lrows for b in rrows) for v in vrows}
    assert {r["id"]: r["pairs"] for r in found} == {i: n for i, n in expected.items() if n}


@FAST
@given(rows=spans, width=st.integers(1, 6))
def test_disjoint_pieces_hold_each_covered_day_once(spark, rows, width):
    frame = spark.createDataFrame([(k, day(s), day(s + n), i) for i, (k, s, n) in enumerate(rows)], "key string, a date, b date, id int")
    pieces = disjoint_pieces(frame, ["key"], ("a", "b"), width).collect()
    days = [(r["key"], (r["a"] - BASE).days + i) for r in pieces for i in range((r["b"] - r["a"]).days)]
    assert sorted(days) == sorted({(k, s + i) for k, s, n in rows for i in range(n)})
    assert all(rows[r["id"]][0] == r["key"] and rows[r["id"]][1] <= (r["a"] - BASE).days for r in pieces)


@FAST
@given(changes=st.lists(st.tuples(st.sampled_from(["a", None]), st.integers(-5, 12), st.integers(-3, 3)), max_size=12))
def test_running_balance(spark, changes):
    frame = spark.createDataFrame(changes, "key string, at int, amount int")
    found = running_balance(frame, ["key"], "at", ["amount"], F.sequence(F.lit(0), F.lit(9))).collect()
    expected = {(k, at, sum(n for key, when, n in changes if key == k and when <= at)) for k in {c[0] for c in changes} for at in range(10)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


@FAST
@given(left=spans, points=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.one_of(st.none(), st.integers(-3, 60))), max_size=12), width=st.integers(1, 6))
def test_point_in_span_pairs(spark, left, points, width):
    lrows = [(k, f"L{i}", day(s), day(s + n)) for i, (k, s, n) in enumerate(left)]
    prows = [(k, f"P{i}", None if p is None else day(p)) for i, (k, p) in enumerate(points)]
    got = point_in_span_pairs(
        spark.createDataFrame(lrows, "key string, lid string, ls date, le date"),
        spark.createDataFrame(prows, "key string, pid string, p date"),
        ["key"],
        ("ls", "le"),
        "p",
        width,
    ).select("lid", "pid").collect()
    expected = sorted((a[1], b[1]) for a in lrows for b in prows if a[0] == b[0] and b[2] is not None and a[2] <= b[2] < a[3])
    assert sorted(tuple(r) for r in got) == expected


rows_with_optional_start = st.lists(
    st.tuples(st.sampled_from(["p1", "p2", "p10"]), st.one_of(st.none(), st.integers(0, 60)), st.integers(1, 400)),
    max_size=15,
    unique_by=lambda r: r[2],
)


@FAST
@given(rows=rows_with_optional_start, width=st.integers(1, 10))
def test_next_in_order_is_a_lead(spark, rows, width):
    data = [(k, None if s is None else day(s), str(i)) for k, s, i in rows]
    df = spark.createDataFrame(data, "key string, start date, id string")
    order = [F.col("start").isNull(), F.col("start"), F.col("id")]
    bucket = F.struct(
        F.col("start").isNull().alias("undated"),
        bucket_of(F.col("start"), width).alias("b"),
        F.when(F.col("start").isNull(), F.substring("id", 1, 1)).alias("prefix"),
    )
    result, firsts = next_in_order(df, ["key"], order, bucket, ["id", "start"], first_prefix="first_")
    got = {r["id"]: r["next_id"] for r in result.collect()}
    expected = {}
    first_expected = {}
    for key in {r[0] for r in data}:
        ordered = sorted((r for r in data if r[0] == key), key=lambda r: (r[1] is None, r[1] or BASE, r[2]))
        first_expected[key] = ordered[0][2]
        for a, b in zip(ordered, ordered[1:] + [None]):
            expected[a[2]] = None if b is None else b[2]
    assert got == expected
    assert {r["key"]: r["first_id"] for r in firsts.collect()} == first_expected


@FAST
@given(
    left=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.one_of(st.none(), st.integers(0, 50))), max_size=10),
    right=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 50)), max_size=10, unique=True),
    width=st.integers(1, 8),
)
def test_nearest_by_date(spark, left, right, width):
    lrows = [(k, f"L{i}", None if x is None else day(x)) for i, (k, x) in enumerate(left)]
    rrows = [(k, day(x), f"R{k}{x}") for k, x in right]
    out = nearest_by_date(
        spark.createDataFrame(lrows, "key string, lid string, ld date"),
        spark.createDataFrame(rrows, "key string, rd date, rid string"),
        ["key"],
        "ld",
        "rd",
        ["rid"],
        width,
    ).collect()
    got = {r["lid"]: (r["before"]["rid"] if r["before"] else None, r["after"]["rid"] if r["after"] else None) for r in out}
    expected = {}
    for k, lid, ld in lrows:
        if ld is None:
            expected[lid] = (None, None)
            continue
        mine = [r for r in rrows if r[0] == k]
        before = max((r for r in mine if r[1] <= ld), key=lambda r: r[1], default=None)
        after = min((r for r in mine if r[1] > ld), key=lambda r: r[1], default=None)
        expected[lid] = (before and before[2], after and after[2])
    assert got == expected


@FAST
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["1", "10", "100", "2", "25", "3", "99999"]), st.integers(0, 400), st.sampled_from(["x", "y"])),
        max_size=25,
    ),
    width=st.integers(1, 100),
    prefix=st.integers(1, 3),
)
def test_global_sequence_equals_row_number(spark, rows, width, prefix):
    data = [(p, day(s), o, i) for i, (p, s, o) in enumerate(rows)]
    df = spark.createDataFrame(data, "pid string, start date, origin string, tag int")
    order = [F.col("pid"), F.col("start"), F.col("origin"), F.col("tag")]
    out = global_sequence(df, order, F.substring("pid", 1, prefix), [F.col("pid"), bucket_of(F.col("start"), width)], "seq")
    got = {r["tag"]: r["seq"] for r in out.collect()}
    expected = {r[3]: n for n, r in enumerate(sorted(data, key=lambda r: (r[0], r[1], r[2], r[3])), start=1)}
    assert got == expected


@FAST
@given(
    frame=st.tuples(st.integers(0, 5), st.integers(1, 20)),
    pieces=st.lists(st.tuples(st.integers(-5, 30), st.integers(1, 12)), max_size=8),
)
def test_coverage_sweep_gaps_and_winners(spark, frame, pieces):
    lo, hi = day(frame[0]), day(frame[0] + frame[1])
    rows = []
    for i, (s, n) in enumerate(pieces):
        a, b = max(day(s), lo), min(day(s + n), hi)
        if a < b:
            rows.append(("v", lo, hi, a, b, False, day(s), day(s + n), f"d{i:02d}"))
    rows.append(("v", lo, hi, hi, hi, True, None, None, None))
    schema = T.StructType(
        [
            T.StructField("vacancy_id", T.StringType()),
            T.StructField("_lo", T.DateType()),
            T.StructField("_hi", T.DateType()),
            T.StructField("_a", T.DateType()),
            T.StructField("_b", T.DateType()),
            T.StructField("_sentinel", T.BooleanType()),
            T.StructField("start", T.DateType()),
            T.StructField("end", T.DateType()),
            T.StructField("void_id", T.StringType()),
        ]
    )
    swept = coverage_sweep(
        spark.createDataFrame(rows, schema),
        ["vacancy_id"],
        [F.col("start"), -F.datediff(F.col("end"), F.lit("1970-01-01").cast("date")), F.col("void_id")],
    ).collect()
    gap_days, win_days = set(), {}
    for r in swept:
        d0 = r["_gap_lo"]
        while d0 < r["_gap_hi"]:
            gap_days.add(d0)
            d0 += dt.timedelta(days=1)
        if not r["_sentinel"]:
            d0 = r["_win_lo"]
            while d0 < r["_b"]:
                assert d0 not in win_days
                win_days[d0] = r["void_id"]
                d0 += dt.timedelta(days=1)
    real = [r for r in rows if not r[5]]
    cur = lo
    while cur < hi:
        covering = sorted((r for r in real if r[3] <= cur < r[4]), key=lambda r: (r[6], -(r[7] - BASE).days, r[8]))
        if covering:
            assert cur not in gap_days
            assert win_days.get(cur) == covering[0][8]
        else:
            assert cur in gap_days
            assert cur not in win_days
        cur += dt.timedelta(days=1)


def test_covers_are_summed_up_per_span_as_their_pairs_would_be(spark):
    rng = random.Random(7)
    day = lambda n: dt.date(2020, 1, 1) + dt.timedelta(days=n)
    spread = lambda n, most: [(rng.choice("ab"), i, s, s + rng.randint(0, most)) for i in range(n) for s in [rng.randint(0, 60)]]
    spans, covers, others = spread(60, 25), [*spread(14, 12), ("a", 90, 5, 9), ("a", 91, 5, 9)], spread(9, 10)
    frame = lambda rows, names: spark.createDataFrame([(k, i, day(s), day(e)) for k, i, s, e in rows], names)
    also = frame(others, "key string, o int, s date, e date").where("s < e").selectExpr("key", "stack(2, s, 1, 1, e, 0, -1) as (_day, _new, _more)")
    found = summarize_covers(
        frame(spans, "key string, id int, a date, b date"), frame(covers, "key string, c int, s date, e date"), ["key"], "id",
        ("a", "b"), ("s", "e"), cover_order="c", first=["c", "s"], latest=["e"], also=also,
    ).collect()
    expected = {}
    for key, i, a, b in spans:
        if a < b:
            inside = sorted((s, -e, c) for k, c, s, e in covers if k == key and max(s, a) < min(e, b))
            days = [d for s, e, _ in inside for d in range(max(s, a), min(-e, b))]
            others_inside = sum(k == key and max(s, a) < min(e, b) for k, _, s, e in others)
            first = (inside[0][2], day(inside[0][0])) if inside else None
            latest = day(max(-e for _, e, _ in inside)) if inside else None
            expected[i] = (key, day(a), day(b), len(inside), len(days), len(set(days)), others_inside, first, latest)
    assert {r.id: (r.key, r.a, r.b, r.cover_count, r.cover_days, r.covered_days, r.also_count, r.first_cover and tuple(r.first_cover), r.latest_e) for r in found} == expected
