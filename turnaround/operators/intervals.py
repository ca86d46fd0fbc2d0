"""Domain-free interval operators over half-open day spans ``[start, end)``.

Every operator that would otherwise group all rows of one key (one property)
into a single task splits the key's history into fixed-width date buckets
first.  A bucket is ``floor(days since 1970-01-01 / width)``; intervals are
repeated once per bucket they touch, neighbours are found inside a bucket,
and a small per-(key, bucket) summary carries values across buckets.  The
summary has at most ``span / width`` rows per key, so one key holding a large
share of all rows is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnaround.functions.dates import day_number


def bucket_of(date: Column, width: int) -> Column:
    """The date bucket of a day."""
    return F.floor(day_number(date) / F.lit(int(width))).cast("int")


def bucket_start(bucket: Column, width: int) -> Column:
    """First day of a bucket."""
    return F.date_add(F.lit("1970-01-01").cast("date"), (bucket * F.lit(int(width))).cast("int"))


def touched_buckets(start: Column, end_exclusive: Column, width: int) -> Column:
    """Array of the buckets a non-empty span touches."""
    return F.sequence(bucket_of(start, width), bucket_of(F.date_sub(end_exclusive, 1), width))


def expand_days(start: Column, end_exclusive: Column) -> Column:
    """Array of the days of a span; empty for an empty or inverted span."""
    return F.when(
        start < end_exclusive,
        F.sequence(start, F.date_sub(end_exclusive, 1), F.expr("INTERVAL 1 DAY")),
    ).otherwise(F.array().cast("array<date>"))


def overlap_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_span: tuple[str, str],
    right_span: tuple[str, str],
    width: int,
) -> DataFrame:
    """Inner interval join: every pair of rows with equal keys whose spans share a day, once.

    Both sides are repeated per touched bucket and joined on keys and bucket;
    a pair is kept only in the bucket of its overlap start, so it is emitted
    exactly once without a later de-duplication.  Apart from ``keys`` the two
    sides must not share column names.  Touching spans do not match.
    """
    ls, le = left_span
    rs, re_ = right_span
    b = "_ov_bucket"
    lft = left.where(F.col(ls) < F.col(le)).withColumn(b, F.explode(touched_buckets(F.col(ls), F.col(le), width)))
    rgt = right.where(F.col(rs) < F.col(re_)).withColumn(b, F.explode(touched_buckets(F.col(rs), F.col(re_), width)))
    cond = [lft[k] == rgt[k] for k in keys] + [
        lft[b] == rgt[b],
        lft[ls] < rgt[re_],
        rgt[rs] < lft[le],
        lft[b] == bucket_of(F.greatest(lft[ls], rgt[rs]), width),
    ]
    joined = lft.join(rgt, cond, "inner")
    return joined.select(*[lft[k].alias(k) for k in keys], *[lft[c] for c in left.columns if c not in keys],
                         *[rgt[c] for c in right.columns if c not in keys])


def point_in_span_pairs(
    spans: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    span: tuple[str, str],
    point: str,
    width: int,
) -> DataFrame:
    """Inner join of points to the spans of equal keys that contain them (``start <= p < end``)."""
    s, e = span
    b = "_pt_bucket"
    lft = spans.where(F.col(s) < F.col(e)).withColumn(b, F.explode(touched_buckets(F.col(s), F.col(e), width)))
    rgt = points.where(F.col(point).isNotNull()).withColumn(b, bucket_of(F.col(point), width))
    cond = [lft[k] == rgt[k] for k in keys] + [
        lft[b] == rgt[b],
        rgt[point] >= lft[s],
        rgt[point] < lft[e],
    ]
    joined = lft.join(rgt, cond, "inner")
    return joined.select(*[lft[k].alias(k) for k in keys], *[lft[c] for c in spans.columns if c not in keys],
                         *[rgt[c] for c in points.columns if c not in keys])


def overlap_changes(left: DataFrame, right: DataFrame, keys: Sequence[str], left_span: tuple[str, str], right_span: tuple[str, str]) -> DataFrame:
    """Per key and day ``_oc_day``, how many left and right spans start (``_oc_new_*``) and by how many the open ones grow (``_oc_more_*``).

    What pairs of overlapping spans add up to follows from these few rows per key, see :func:`started_overlaps`.
    """
    sides = []
    for df, (start, end), own, other in ((left, left_span, "l", "r"), (right, right_span, "r", "l")):
        ends = F.array(*[F.struct(F.col(d).alias("day"), F.lit(n).alias("new"), F.lit(m).alias("more")) for d, n, m in ((start, 1, 1), (end, 0, -1))])
        days = df.where(F.col(start) < F.col(end)).select(*keys, F.explode(ends).alias("_oc"))
        sides.append(days.select(
            *keys, F.col("_oc.day").alias("_oc_day"),
            F.col("_oc.new").alias(f"_oc_new_{own}"), F.col("_oc.more").alias(f"_oc_more_{own}"),
            F.lit(0).alias(f"_oc_new_{other}"), F.lit(0).alias(f"_oc_more_{other}"),
        ))
    counts = [f"_oc_{kind}_{side}" for side in "lr" for kind in ("new", "more")]
    return sides[0].unionByName(sides[1]).groupBy(*keys, "_oc_day").agg(*[F.sum(c).alias(c) for c in counts])


def started_overlaps(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add to each day how many pairs share it (``_oc_open``) and how many share it as their first (``_oc_started``)."""
    so_far = Window.partitionBy(*keys).orderBy("_oc_day")
    open_left, open_right = (F.coalesce(F.sum(f"_oc_more_{side}").over(so_far), F.lit(0)) for side in "lr")
    rows = changes.withColumns({"_oc_l": open_left, "_oc_r": open_right})
    started = F.col("_oc_new_l") * F.col("_oc_r") + F.col("_oc_new_r") * (F.col("_oc_l") - F.col("_oc_new_l"))
    return rows.withColumns({"_oc_open": F.col("_oc_l") * F.col("_oc_r"), "_oc_started": F.coalesce(started, F.lit(0))})


def count_overlaps_in_spans(spans: DataFrame, changes: DataFrame, keys: Sequence[str], row_id: str, span: tuple[str, str], name: str) -> DataFrame:
    """For each span that shares a day with both sides of a pair, the number of such pairs, without forming them.

    These are the pairs that share the span's first day and those that start on a later day of it.
    """
    start, end = span
    bounds = F.array(*[F.struct(day.alias("day"), F.lit(first).alias("first")) for day, first in ((F.col(start), True), (F.date_sub(end, 1), False))])
    asked = spans.where(F.col(start) < F.col(end)).select(*keys, row_id, F.explode(bounds).alias("_oc"))
    asked = asked.select(*keys, row_id, F.col("_oc.day").alias("_oc_day"), F.col("_oc.first").alias("_oc_first"))
    days = started_overlaps(changes.unionByName(asked, allowMissingColumns=True), keys)
    begun = F.sum("_oc_started").over(Window.partitionBy(*keys).orderBy("_oc_day"))
    found = days.withColumn("_oc_begun", begun).where(F.col(row_id).isNotNull() & (F.col("_oc_begun") > 0))
    share = F.when(F.col("_oc_first"), F.col("_oc_open") - F.col("_oc_begun")).otherwise(F.col("_oc_begun"))
    return found.groupBy(row_id).agg(F.sum(share).alias(name)).where(F.col(name) > 0)


def summarize_covers(
    spans: DataFrame,
    covers: DataFrame,
    keys: Sequence[str],
    row_id: str,
    span: tuple[str, str],
    cover_span: tuple[str, str],
    cover_order: str | None = None,
    first: Sequence[str] = (),
    latest: Sequence[str] = (),
    also: DataFrame | None = None,
) -> DataFrame:
    """Add to each span what the covers of equal keys come to in it, without pairing spans with covers.

    ``cover_count`` covers share a day with the span, on ``cover_days`` days in all, of which
    ``covered_days`` are different days.  ``first_cover`` is a struct of the columns ``first`` of the
    one with the earliest start, then latest end, then lowest ``cover_order``.  ``latest_<column>``
    is the greatest of a date column that is the cover's end or NULL.  ``also`` has other things to count:
    per key and ``_day`` how many begin (``_new``) and by how many the open ones grow (``_more``); ``also_count``
    of them share a day with the span.

    Starts and ends are first summed per key and day, so no group grows with the number of covers. They are put in order
    together with the first and last day of each span, where running sums are read.  A cover that
    ends later than all before it is the first one for the spans that begin before its
    end, back to the end of the last such cover.
    """
    start, end = span
    c_start, c_end = cover_span
    kept = [c for c in spans.columns if c not in (*keys, row_id)]
    tie = [F.col(cover_order).alias("_tie")] if cover_order else []
    best = F.struct((-day_number(F.col(c_end))).alias("_latest_end"), *tie, F.col(c_start).alias("_from"), F.col(c_end).alias("_until"), *first)
    dates = lambda known: [F.when(F.lit(known), F.col(d)).alias(f"_latest_{d}") for d in latest]
    changes = F.array(*[
        F.struct(F.col(day).alias("_day"), F.lit(new).alias("_c_new"), F.lit(more).alias("_c_more"), F.when(F.lit(new == 1), best).alias("_c_best"), *dates(new == 1))
        for day, new, more in ((c_start, 1, 1), (c_end, 0, -1))
    ])
    sums = [F.sum(name).alias(name) for name in ("_c_new", "_c_more")] + [F.max(f"_latest_{d}").alias(f"_latest_{d}") for d in latest]
    days = covers.where(F.col(c_start) < F.col(c_end)).select(*keys, F.explode(changes).alias("_e")).select(*keys, "_e.*")
    days = days.groupBy(*keys, "_day").agg(*sums, *([F.min("_c_best").alias("_c_best")] if first else []))
    group = Window.partitionBy(*keys)
    if first:
        until = F.col("_c_best._until")
        before = F.max(until).over(group.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))
        leads = until > F.coalesce("_before", F.date_sub(until, 1))
        names = ["_c_new", "_c_more", *[f"_latest_{d}" for d in latest]]
        as_is = F.struct("_day", *names, F.when(F.lit(False), F.col("_c_best")).alias("_c_first"))
        lead = F.struct(until.alias("_day"), *[F.when(F.lit(False), F.col(n)).alias(n) for n in names], F.col("_c_best").alias("_c_first"))
        days = days.withColumn("_before", before).select(*keys, F.explode(F.array_compact(F.array(as_is, F.when(leads, lead)))).alias("_e")).select(*keys, "_e.*")
    if also is not None:
        days = days.unionByName(also.select(*keys, "_day", F.col("_new").alias("_a_new"), F.col("_more").alias("_a_more")), allowMissingColumns=True)
    row = F.struct(*kept)
    bounds = F.array(
        F.struct(F.col(start).alias("_day"), F.lit(True).alias("_opens"), row.alias("_row")),
        F.struct(F.date_sub(end, 1).alias("_day"), F.lit(False).alias("_opens"), F.when(F.lit(False), row).alias("_row")),
    )
    asked = spans.where(F.col(start) < F.col(end)).select(*keys, row_id, F.explode(bounds).alias("_e")).select(*keys, row_id, "_e.*")
    rows = days.unionByName(asked, allowMissingColumns=True)
    if first:
        # Read backwards, where a span's first day comes before covers that end on it: those do not reach it.
        back = group.orderBy(F.desc("_day"), F.col("_opens").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        rows = rows.withColumn("_c_first", F.last("_c_first", ignorenulls=True).over(back))
    in_order = group.orderBy("_day")
    total = lambda value: F.coalesce(F.sum(value).over(in_order), F.lit(0))
    kinds = ("c",) if also is None else ("c", "a")
    so_far = {f"_{kind}_{name}": total(f"_{kind}_{name}") for kind in kinds for name in ("new", "more")}
    so_far |= {f"_latest_{d}": F.max(f"_latest_{d}").over(in_order) for d in latest}
    rows = rows.withColumns(so_far)
    lasted = F.datediff("_day", F.lag("_day").over(in_order))
    open_before = F.lag("_c_more").over(in_order)
    rows = rows.withColumns({"_many": lasted * open_before, "_once": F.when(open_before > 0, lasted)})
    rows = rows.withColumns({"_many": total("_many"), "_once": total("_once")}).where(F.col("_opens").isNotNull())
    opens = F.col("_opens")
    sharing = lambda kind: F.sum(F.when(opens, F.col(f"_{kind}_more") - F.col(f"_{kind}_new")).otherwise(F.col(f"_{kind}_new")))
    result = rows.groupBy(*keys, row_id).agg(
        F.max("_row").alias("_row"),
        sharing("c").alias("cover_count"),
        F.sum(F.when(opens, -F.col("_many")).otherwise(F.col("_many") + F.col("_c_more"))).alias("cover_days"),
        F.sum(F.when(opens, -F.col("_once")).otherwise(F.col("_once") + (F.col("_c_more") > 0).cast("int"))).alias("covered_days"),
        *([] if also is None else [sharing("a").alias("also_count")]),
        *([F.max(F.when(opens, F.col("_c_first"))).alias("_c_first")] if first else []),
        *[F.max(F.when(~opens, F.col(f"_latest_{d}"))).alias(f"_latest_{d}") for d in latest],
    )
    counts = ["cover_count", "cover_days", "covered_days", *([] if also is None else ["also_count"])]
    covered = [F.when(F.col("cover_count") > 0, F.struct(*[F.col(f"_c_first.{c}").alias(c) for c in first])).alias("first_cover")] if first else []
    covered += [F.when(F.col(f"_latest_{d}") > F.col(f"_row.{start}"), F.col(f"_latest_{d}")).alias(f"latest_{d}") for d in latest]
    return result.select(*keys, row_id, *[F.col(f"_row.{c}").alias(c) for c in kept], *counts, *covered)


def next_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    payload: Sequence[str],
    prefix: str = "next_",
    first_prefix: str | None = None,
) -> DataFrame | tuple[DataFrame, DataFrame]:
    """Add the payload of the next row of the same key in ``order`` (a ``lead``).

    ``order`` lists ascending sort expressions (encode NULLS LAST as a leading
    ``isNull()`` term); ``bucket`` must be monotone in that order, so that
    every row of a smaller bucket sorts before every row of a larger one.  The
    lead is taken inside each (key, bucket); the last row of a bucket takes
    the first row of the next non-empty bucket of its key, read from a table
    of bucket heads that has at most one row per bucket of a key.

    With ``first_prefix`` the result is a pair: the rows with their lead, and
    one row per key with the payload of its first row (from the same pass).
    """
    b = "_nx_bucket"
    order_struct = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    pay_struct = F.struct(*[F.col(c).alias(c) for c in payload])
    # Rows that a join left dealt by key alone would keep a large key in one task.  What repeats
    # other columns is added afterwards, so that it is not dealt out too.
    staged = df.withColumn(b, bucket).repartition(*keys, b).withColumn("_nx_order", order_struct).withColumn("_nx_pay", pay_struct)
    w_in = Window.partitionBy(*keys, b).orderBy("_nx_order")
    within = staged.withColumns(
        {"_nx_lead": F.lead("_nx_pay").over(w_in), "_nx_rank": F.row_number().over(w_in)}
    )
    heads = within.where(F.col("_nx_rank") == 1).select(*keys, b, "_nx_pay")
    w_b = Window.partitionBy(*keys).orderBy(b)
    carried = heads.select(*keys, b, F.lead("_nx_pay").over(w_b).alias("_nx_carry"))
    joined = within.join(carried, [*keys, b], "left")
    nxt = F.coalesce(F.col("_nx_lead"), F.col("_nx_carry"))
    result = joined.select(
        *[F.col(c) for c in df.columns],
        *[nxt[c].alias(f"{prefix}{c}") for c in payload],
    )
    if first_prefix is None:
        return result
    firsts = (
        heads.withColumn("_nx_head_rank", F.row_number().over(w_b))
        .where(F.col("_nx_head_rank") == 1)
        .select(*keys, *[F.col(f"_nx_pay.{c}").alias(f"{first_prefix}{c}") for c in payload])
    )
    return result, firsts


def first_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column], payload: Sequence[str], prefix: str = "first_") -> DataFrame:
    """One row per key with the payload of its first row in ``order``; a partial aggregation."""
    order_struct = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    best = F.min(F.struct(order_struct.alias("_ord"), F.struct(*[F.col(c).alias(c) for c in payload]).alias("_pay")))
    return df.groupBy(*keys).agg(best.alias("_first")).select(
        *keys, *[F.col(f"_first._pay.{c}").alias(f"{prefix}{c}") for c in payload]
    )


def nearest_by_date(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_date: str,
    right_date: str,
    payload: Sequence[str],
    width: int,
) -> DataFrame:
    """Two-way as-of join: for each left row, the right row of equal keys on or before its date and the one after it.

    Right rows must be unique per (keys, date).  Adds struct columns
    ``before`` and ``after`` (``right_date`` plus the payload), NULL when no
    such row exists.  Left rows with a NULL date get NULL for both.
    """
    b = "_nb_bucket"
    item = F.struct(F.col("_nb_date").alias(right_date), *[F.col(c).alias(c) for c in payload])
    lside = (
        left.withColumn("_nb_date", F.col(left_date))
        .withColumn("_nb_side", F.lit(1))
        .withColumn("_nb_left", F.lit(True))
    )
    rside = right.select(
        *keys,
        F.col(right_date).alias("_nb_date"),
        *payload,
        F.lit(0).alias("_nb_side"),
        F.lit(False).alias("_nb_left"),
    ).where(F.col("_nb_date").isNotNull())
    both = lside.unionByName(rside, allowMissingColumns=True).withColumn(b, bucket_of(F.col("_nb_date"), width))
    rows = both.withColumn("_nb_item", F.when(F.col("_nb_side") == 0, item))
    # Both directions look back in their own order: a frame that only grows costs one step a row.
    group = Window.partitionBy(*keys, b).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.last("_nb_item", ignorenulls=True)
    rows = rows.withColumn("_nb_before", latest.over(group.orderBy("_nb_date", "_nb_side")))
    rows = rows.withColumn("_nb_after", latest.over(group.orderBy(F.desc("_nb_date"), F.desc("_nb_side"))))
    summary = rows.groupBy(*keys, b).agg(
        F.max("_nb_item").alias("_nb_last"),
        F.min("_nb_item").alias("_nb_first"),
    )
    w_b = Window.partitionBy(*keys).orderBy(b)
    summary = summary.select(
        *keys,
        b,
        F.last("_nb_last", ignorenulls=True).over(w_b.rowsBetween(Window.unboundedPreceding, -1)).alias("_nb_carry_before"),
        F.first("_nb_first", ignorenulls=True).over(w_b.rowsBetween(1, Window.unboundedFollowing)).alias("_nb_carry_after"),
    )
    lrows = rows.where(F.col("_nb_left"))
    out = lrows.join(summary, [*keys, b], "left")
    dated = F.col("_nb_date").isNotNull()
    return out.select(
        *[F.col(c) for c in left.columns],
        F.when(dated, F.coalesce("_nb_before", "_nb_carry_before")).alias("before"),
        F.when(dated, F.coalesce("_nb_after", "_nb_carry_after")).alias("after"),
    )


def global_sequence(
    df: DataFrame,
    order: Sequence[Column],
    coarse: Column,
    fine: Sequence[Column],
    name: str = "sequence",
) -> DataFrame:
    """Number all rows 1, 2, ... in ``order`` without passing them through one task.

    ``order`` (ascending expressions) must be monotone in ``(coarse, *fine)``.
    Rows are counted per fine group; fine groups get running offsets inside
    their coarse group, and coarse groups (a small table, for example a short
    ID prefix) get running offsets over all.  The final ``row_number`` runs
    inside each fine group only.
    """
    fine_names = [f"_gs_f{i}" for i in range(len(fine))]
    groups = df.withColumn("_gs_c", coarse).withColumns({n: f for n, f in zip(fine_names, fine)})
    staged = groups.repartition("_gs_c", *fine_names)
    w_row = Window.partitionBy("_gs_c", *fine_names).orderBy(*order)
    numbered = staged.withColumn("_gs_rn", F.row_number().over(w_row))
    # Sizes are counted before the rows are dealt by group: counts are narrow, numbered rows are not.
    counts = groups.groupBy("_gs_c", *fine_names).agg(F.count(F.lit(1)).alias("_gs_n"))
    coarse_counts = counts.groupBy("_gs_c").agg(F.sum("_gs_n").alias("_gs_cn"))
    w_all = Window.orderBy("_gs_c").rowsBetween(Window.unboundedPreceding, -1)
    coarse_offsets = coarse_counts.select("_gs_c", F.coalesce(F.sum("_gs_cn").over(w_all), F.lit(0)).alias("_gs_co"))
    w_fine = Window.partitionBy("_gs_c").orderBy(*fine_names).rowsBetween(Window.unboundedPreceding, -1)
    fine_offsets = counts.select("_gs_c", *fine_names, F.coalesce(F.sum("_gs_n").over(w_fine), F.lit(0)).alias("_gs_fo"))
    # The coarse table has one row per distinct prefix; adaptive execution
    # broadcasts it once its measured size is small, and shuffles it otherwise.
    fine_offsets = fine_offsets.join(coarse_offsets, "_gs_c").select(
        "_gs_c", *fine_names, (F.col("_gs_fo") + F.col("_gs_co")).alias("_gs_off")
    )
    out = numbered.join(fine_offsets, ["_gs_c", *fine_names])
    return out.select(*[F.col(c) for c in df.columns], (F.col("_gs_rn") + F.col("_gs_off")).cast("bigint").alias(name))


def coverage_sweep(rows: DataFrame, group: Sequence[str], priority: Sequence[Column]) -> DataFrame:
    """Sweep clipped covering pieces inside frames; one pass gives gaps and first-cover winners.

    ``rows`` holds, per group (for example one vacancy within one bucket), the
    covering pieces ``[_a, _b)`` (clipped to the frame ``[_lo, _hi)``) and one
    sentinel row with ``_sentinel`` true and ``_a = _b = _hi``.  ``priority``
    orders pieces; clipped starts must not decrease along it.  With ``M`` the
    largest end of the earlier pieces, each row gets

    * ``_gap_lo, _gap_hi``: the uncovered days before it, ``[coalesce(M, _lo), _a)``;
    * ``_win_lo``: the first day it covers that no earlier piece covers,
      ``greatest(_a, M)``; it wins ``[_win_lo, _b)``.
    """
    w = Window.partitionBy(*group).orderBy(F.col("_sentinel"), *priority).rowsBetween(Window.unboundedPreceding, -1)
    prev_end = F.max("_b").over(w)
    return rows.withColumn("_prev_end", prev_end).withColumns(
        {
            "_gap_lo": F.coalesce(F.col("_prev_end"), F.col("_lo")),
            "_gap_hi": F.col("_a"),
            "_win_lo": F.greatest(F.col("_a"), F.coalesce(F.col("_prev_end"), F.col("_a"))),
        }
    )


def disjoint_pieces(df: DataFrame, keys: Sequence[str], span: tuple[str, str], width: int) -> DataFrame:
    """Cut each span to the days that no earlier span of its key has, so that every covered day is in one piece.

    Earlier is by start, then by end.  The largest end so far is taken inside each (key, bucket of
    the start) and carried on from earlier buckets through a table with one row per
    bucket of a key.  Spans without days of their own, empty and inverted ones and
    those with a null key are left out; the other columns stay.
    """
    s, e = span
    b = "_dp_bucket"
    rows = df.where(F.col(s) < F.col(e)).withColumn(b, bucket_of(F.col(s), width)).repartition(*keys, b)
    before = Window.partitionBy(*keys, b).orderBy(s, e).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_dp_end", F.max(e).over(before))
    ends = rows.groupBy(*keys, b).agg(F.max(e).alias("_dp_last"))
    earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(*keys, b, F.max("_dp_last").over(earlier).alias("_dp_carried"))
    own_start = F.greatest(F.col(s), F.col("_dp_end"), F.col("_dp_carried"))
    pieces = rows.join(ends, [*keys, b]).withColumn(s, own_start)
    return pieces.where(F.col(s) < F.col(e)).select(*df.columns)


def running_balance(events: DataFrame, by: Sequence[str], date: str, amounts: Sequence[str], dates: Column) -> DataFrame:
    """Running sums of dated changes per group of ``by``, at each of ``dates`` (an array that holds all event dates wanted).

    Events are summed per group and date first, so a window sees one row per
    date of a group.
    """
    sums = events.groupBy(*by, date).agg(*[F.sum(a).alias(a) for a in amounts])
    grid = sums.select(*by).distinct().withColumn(date, F.explode(dates))
    rows = grid.withColumn("_wanted", F.lit(True)).unionByName(sums, allowMissingColumns=True)
    totals = rows.groupBy(*by, date).agg(F.max("_wanted").alias("_wanted"), *[F.coalesce(F.sum(a), F.lit(0)).alias(a) for a in amounts])
    so_far = Window.partitionBy(*by).orderBy(date).rowsBetween(Window.unboundedPreceding, 0)
    return totals.select(*by, date, "_wanted", *[F.sum(a).over(so_far).alias(a) for a in amounts]).where("_wanted").drop("_wanted")
