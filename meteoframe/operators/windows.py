"""Window operators that stay parallel when one group is huge.

A plain ``Window.partitionBy(group)`` sends a whole group to one task.  With
one place holding a large share of all readings that task becomes the job, so
the operators here cut each group into bounded pieces:

* :func:`positions` gives every distinct row the exact 1-based position of
  its first copy inside its group.  Identical rows are collapsed map-side
  (so a mass of copies costs nothing), positions come from a small table of
  per-(group, sub-key) counts and a running sum over it, and distinct rows
  are numbered inside each (group, sub-key) piece, which is bounded by the
  sub-key (one place-hour's distinct loads).
* :func:`rolling_rows` computes row-count frames (``rowsBetween(-p, 0)``) in
  fixed blocks of positions.  Copies are expanded only after their chunk of
  positions reached its block, and the last ``p`` positions of a block are
  copied into the next block as a halo, so every frame is complete inside one
  block and no task holds more than a block.
* :func:`rolling_time` computes time frames (``rangeBetween``) over one
  partial row per (group, timestamp), in blocks of wall-clock time with a
  halo of the frame length, and joins the results back to the rows.

Only a group-level result that needs the whole group (such as a group mean) is
computed by partial aggregation and joined back.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def epoch_seconds(c) -> Column:
    """Seconds since 1970-01-01 00:00 of a zoneless timestamp, on the wall
    clock (no zone involved)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.unix_date(c.cast("date")).cast("long") * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; keeps one copy of keys."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


#: Rows of a large table that a task gets on average.
TASK_ROWS = 1 << 20


def dealt_out(df: DataFrame, n_rows: int, *keys: str, buckets: int = 0) -> DataFrame:
    """``df`` (at most ``n_rows`` rows) with equal ``keys`` in one task, and more tasks the more rows there are.

    What a task sorts thus stays in memory, however large the table.  If the
    session's number of shuffle partitions is enough, Spark deals out the rows.

    ``buckets`` is for rows that are then written into a folder for each hash
    bucket of ``keys``.  The number of tasks is a multiple of it, so a task
    writes into one folder.  The write sorts the rows once more, so a task gets
    half as many.
    """
    if buckets:
        return df.repartition(buckets * max(1, -(-2 * n_rows // (TASK_ROWS * buckets))), *keys)
    n_tasks = -(-n_rows // TASK_ROWS)
    if n_tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df
    return df.repartition(n_tasks, *keys)


def positions(
    df: DataFrame,
    group: list[str],
    piece: str,
    order: list[Column],
    piece_aggs: tuple[Column, ...] = (),
    group_values: dict[str, Callable[[WindowSpec], Column]] | None = None,
) -> DataFrame:
    """Distinct rows of ``df`` with their copy count ``_copies`` and
    ``_first``, the 1-based position of their first copy within ``group``
    under ``order``.

    Identical rows are collapsed first (map-side), so copies never travel and
    never gather in one task.  Distinct rows are then numbered inside
    (group, piece) pieces -- ``piece`` is a column whose ascending order
    (NULL last) agrees with the first key of ``order`` -- and offset by the
    sizes of the earlier pieces, taken from a small per-piece table.

    ``piece_aggs`` adds aggregates over the distinct rows (which carry
    ``_copies``) to the per-piece table and ``group_values`` (name ->
    function of the whole-group window over that table) turns them into
    group-level values joined to every row in the same pass, for example a
    group mean without another scan of ``df``.
    """
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    counts = distinct.groupBy(*group, piece).agg(F.sum("_copies").alias("_piece_rows"), *piece_aggs)
    by_piece = Window.partitionBy(*group).orderBy(F.col(piece).asc_nulls_last())
    whole = Window.partitionBy(*group)
    extra = [fn(whole).alias(name) for name, fn in (group_values or {}).items()]
    offsets = counts.select(
        *group,
        piece,
        F.coalesce(
            F.sum("_piece_rows").over(by_piece.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_piece_start"),
        *extra,
    )
    joined = null_safe_join(distinct, offsets, group + [piece])
    within = Window.partitionBy(*group, piece).orderBy(*order)
    earlier = F.coalesce(F.sum("_copies").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return joined.withColumn("_first", F.col("_piece_start") + earlier + 1).drop("_piece_start")


@dataclass(frozen=True)
class Rolling:
    """One rolling measure: ``fn`` over ``column`` on the current row and the
    ``preceding`` rows (or seconds, for time frames) before it."""

    name: str
    fn: str  # 'avg', 'sum', 'max', 'min', 'count' or 'lag'
    column: str
    preceding: int

    def over(self, w) -> Column:
        c = F.col(self.column)
        if self.fn == "lag":
            return F.lag(c, self.preceding).over(w)
        frame = w.rowsBetween(-self.preceding, 0) if self.preceding >= 0 else w
        return getattr(F, self.fn)(c).over(frame)


def _with_halo(df: DataFrame, block: Column, in_halo: Column) -> DataFrame:
    """Copy rows flagged ``in_halo`` into the next block; mark originals."""
    blocks = F.when(in_halo, F.array(block, block + 1)).otherwise(F.array(block))
    return df.withColumn("_own_block", block).withColumn("_block", F.explode(blocks))


def rolling_rows(
    positioned: DataFrame,
    group: list[str],
    measures: list[Rolling],
    block_rows: int = 8192,
    chunk_rows: int = 1024,
    n_rows: int = 0,
) -> DataFrame:
    """Row-count frames over rows positioned by :func:`positions`; returns
    one row per original row (copies expanded) with the measures.

    Each distinct row's positions are cut into chunks aligned to
    ``chunk_rows``; chunk rows are shuffled to their block of ``block_rows``
    positions (a chunk touching the last frame-length positions of a block is
    also sent to the next block as its halo) and only then expanded to rows,
    so no window holds more than a block and its halo.

    A task gets several blocks.  ``n_rows``, the number of original rows, keeps
    the rows that a task sorts from growing with the table: Spark judges tasks by
    their shuffled bytes, which are few for rows that are still to be expanded.
    """
    reach = max(m.preceding for m in measures)
    block_rows = max(block_rows, 2 * reach)
    block_rows = -(-block_rows // chunk_rows) * chunk_rows
    first = F.col("_first")
    last = first + F.col("_copies") - 1
    chunks = positioned.withColumn(
        "_chunk",
        F.explode(F.sequence(F.floor((first - 1) / chunk_rows), F.floor((last - 1) / chunk_rows))),
    )
    lo = F.greatest(first, F.col("_chunk") * chunk_rows + 1)
    hi = F.least(last, (F.col("_chunk") + 1) * chunk_rows)
    chunks = chunks.withColumn("_lo", lo).withColumn("_hi", hi)
    block = F.floor((F.col("_lo") - 1) / block_rows)
    in_halo = F.col("_hi") > (block + 1) * block_rows - reach
    blocks = F.when(in_halo, F.array(block, block + 1)).otherwise(F.array(block))
    chunks = chunks.withColumn("_own_block", block).withColumn("_block", F.explode(blocks))
    # These rows are wide, and a partitioned write sorts them once more.
    n_tasks = -(-4 * n_rows // TASK_ROWS)
    dealt = chunks.repartition(*([n_tasks] if n_tasks > 1 else []), *group, "_block")
    rows = dealt.withColumn("_pos", F.explode(F.sequence("_lo", "_hi")))
    w = Window.partitionBy(*group, "_block").orderBy("_pos")
    out = rows.select("*", *[m.over(w).alias(m.name) for m in measures])
    helpers = ["_block", "_own_block", "_chunk", "_lo", "_hi", "_first", "_copies"]
    return out.where(F.col("_block") == F.col("_own_block")).drop(*helpers)


def rolling_time(
    df: DataFrame,
    group: list[str],
    time_col: str,
    measures: list[Rolling],
    block_seconds: int = 12 * 7 * 24 * 3600,
) -> DataFrame:
    """Time frames ``(t - preceding seconds, t]`` per group on a zoneless
    timestamp; measures use ``preceding`` as the frame length in seconds and
    one of 'count', 'sum', 'avg', 'max', 'min'.

    The measures are decomposable, so rows are first reduced to one partial
    row per (group, timestamp) -- however many rows share a timestamp -- and
    the frames run over that series in time blocks with a halo of the frame
    length.  The results join back to every row of ``df``.
    """
    reach = max(m.preceding for m in measures)
    block_seconds = max(block_seconds, 2 * reach)
    partials = []
    for i, m in enumerate(measures):
        c = F.col(m.column)
        if m.fn == "count":
            partials.append(F.count(F.lit(1)).alias(f"_n{i}"))
        elif m.fn in ("sum", "avg"):
            partials += [F.sum(c).alias(f"_s{i}"), F.count(c).alias(f"_n{i}")]
        else:
            partials.append(getattr(F, m.fn)(c).alias(f"_x{i}"))
    series = df.groupBy(*group, time_col).agg(*partials)
    secs = epoch_seconds(time_col)
    block = F.floor(secs / block_seconds)
    in_halo = (secs - block * block_seconds) >= block_seconds - reach
    haloed = _with_halo(series.withColumn("_secs", secs), block, in_halo)
    w = Window.partitionBy(*group, "_block").orderBy("_secs")
    cols = []
    for i, m in enumerate(measures):
        frame = w.rangeBetween(-(m.preceding - 1), 0)
        if m.fn == "count":
            value = F.sum(f"_n{i}").over(frame)
        elif m.fn == "sum":
            value = F.sum(f"_s{i}").over(frame)
        elif m.fn == "avg":
            value = F.try_divide(F.sum(f"_s{i}").over(frame), F.sum(f"_n{i}").over(frame))
        else:
            value = getattr(F, m.fn)(f"_x{i}").over(frame)
        cols.append(value.alias(m.name))
    framed = haloed.select(*group, time_col, "_block", "_own_block", *cols)
    framed = framed.where(F.col("_block") == F.col("_own_block")).drop("_block", "_own_block")
    return null_safe_join(df, framed, group + [time_col], "left")
