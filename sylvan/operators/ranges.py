"""Values at given ranks, found by counting in ranges that narrow, without sorting or shuffling rows.

Every pass counts the values of each part (a column, or a class) in a bounded number of ranges and notes the
least and greatest value of each. Ranges that matter and hold different values are counted again in
finer ones. A value that many rows share soon fills a range of its own, so ties cost nothing. What a
pass shuffles is bounded by the number of ranges, whatever the table's size; and as every count is exact,
the outcome depends on the values alone, not on how rows are laid out.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Hashable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, TimestampNTZType, TimestampType

from sylvan.functions.numeric import micros
from sylvan.operators.ordering import with_positions

#: The first pass cuts every power of ten into so many ranges.
RANGES_PER_DECADE = 100
#: Ranges counted in each later pass, over all parts.
MOST_RANGES = 100_000
LEAST_LONG = -(2**63)


class Range(NamedTuple):
    """``count`` values of a part, from ``least`` to ``most``, both of which occur."""

    least: float
    most: float
    count: int


def _counted(cells: DataFrame, *ranges: str) -> list:
    stats = (F.min("value").alias("least"), F.max("value").alias("most"), F.count("*").alias("count"))
    return cells.groupBy(*ranges).agg(*stats).collect()


def range_counts(
    cells: Callable[[Sequence], DataFrame], parts: Sequence[Hashable], wanted: Callable[[Hashable, list[Range]], Sequence[int]]
) -> dict[Hashable, list[Range]]:
    """The values of every part counted in ranges, in ascending order.

    ``cells`` gives the rows (part, value) of some parts; values are numbers of one type, not null, all finite.
    ``wanted`` names the ranges of a part, by index, that must hold a single value in the end.
    """
    size = F.abs(F.col("value").cast("double"))
    decade = F.when(size > 0, F.floor(F.log10(size) * RANGES_PER_DECADE))
    rows = _counted(cells(parts).select("part", "value", F.signum(F.col("value").cast("double")).alias("sign"), decade.alias("decade")), "part", "sign", "decade")
    found: dict[Hashable, list[Range]] = {p: [] for p in parts}
    for r in rows:
        found[r["part"]].append(Range(r["least"], r["most"], r["count"]))
    while True:
        open_ranges = []
        for part, ranges in found.items():
            ranges.sort()
            open_ranges += [(part, r.least, r.most) for r in {ranges[i] for i in wanted(part, ranges)} if r.least < r.most]
        if not open_ranges:
            return found
        affected = list(dict.fromkeys(part for part, _, _ in open_ranges))
        rest = cells(affected)
        kind, number = rest.schema["part"].dataType.simpleString(), rest.schema["value"].dataType.simpleString()
        steps = max(2, MOST_RANGES // len(open_ranges))
        # A bounded number of ranges, so they can go to every task.
        bounds = rest.sparkSession.createDataFrame(open_ranges, f"_part {kind}, _least {number}, _most {number}")
        inside = F.col("part").eqNullSafe(F.col("_part")) & F.col("value").between(F.col("_least"), F.col("_most"))
        step = F.floor((F.col("value") - F.col("_least")) / (F.col("_most") - F.col("_least")) * steps)
        rows = _counted(rest.join(F.broadcast(bounds), inside).select("part", "value", "_least", step.alias("step")), "part", "_least", "step")
        closed = {(part, least) for part, least, _ in open_ranges}
        for part in affected:
            found[part] = [r for r in found[part] if (part, r.least) not in closed]
        for r in rows:
            found[r["part"]].append(Range(r["least"], r["most"], r["count"]))


def ranges_at(ranges: Sequence[Range], ranks: Sequence[int]) -> list[tuple[int, int]]:
    """For each 0-based rank the index of its range and the number of values before that range."""
    ends = list(accumulate(r.count for r in ranges))
    places = [bisect_right(ends, rank) for rank in ranks]
    return [(i, ends[i] - ranges[i].count) for i in places if i < len(ranges)]


def _number(df: DataFrame, column: str) -> Column:
    """A column that sorts like ``column``, as a long or a double; null comes first."""
    kind, c = df.schema[column].dataType, F.col(column)
    if isinstance(kind, TimestampNTZType):
        c = micros(f"`{column}`")
    elif isinstance(kind, TimestampType):
        c = F.unix_micros(c)
    elif isinstance(kind, (DoubleType, FloatType)):
        return F.coalesce(c.cast("double"), F.lit(float("-inf")))
    return F.coalesce(c.cast("long"), F.lit(LEAST_LONG))


def in_blocks(
    df: DataFrame, order_cols: Sequence[str], cuts: Callable[[int], Sequence[int]], column: str, group: str | None = None
) -> DataFrame:
    """Add ``column``: the number of ``cuts`` at or before a row's position in its group, in ascending ``order_cols``.

    ``cuts`` gets a group's row count and returns 0-based positions. The keys at those positions are found by
    counting; every row is then compared with the keys of its group and stays where it is. Block sizes are exact:
    of copies that tie at a cut, as many as needed fall on either side. ``order_cols`` are whole numbers
    or times, null first. The groups, such as the classes of a label, must be few.
    """
    keys = [f"_key{i}" for i in range(len(order_cols))]
    label = F.col(group) if group else F.lit(0)
    keyed = df.withColumns({"_group": label, **{k: _number(df, c) for k, c in zip(keys, order_cols)}})
    # Each cut is (group, keys so far, rank among the rows with these keys).
    sizes = {r["_group"]: r["count"] for r in keyed.groupBy("_group").count().collect()}
    found = [(g, (), rank, rank) for g, n in sizes.items() for rank in cuts(n) if rank < n]
    for key in keys:
        places = list(dict.fromkeys((g, so_far) for g, so_far, _, _ in found))
        ranks = {place: sorted({rank for g, so_far, rank, _ in found if (g, so_far) == place}) for place in places}
        kinds = ", ".join(["_part int", f"_of {keyed.schema['_group'].dataType.simpleString()}", *(f"_{k} long" for k in keys[: len(places[0][1]) if places else 0])])

        def cells(parts: Sequence[int]) -> DataFrame:
            chosen = df.sparkSession.createDataFrame([(i, places[i][0], *places[i][1]) for i in parts], kinds)
            same = F.col("_group").eqNullSafe(F.col("_of"))
            for k in keys[: len(places[0][1])]:
                same &= F.col(k) == F.col(f"_{k}")
            return keyed.join(F.broadcast(chosen), same).select(F.col("_part").alias("part"), F.col(key).alias("value"))

        if not places:
            break
        counted = range_counts(cells, range(len(places)), lambda i, ranges: [at for at, _ in ranges_at(ranges, ranks[places[i]])])
        narrowed = []
        for g, so_far, rank, position in found:
            ranges = counted[places.index((g, so_far))]
            (at, before), = ranges_at(ranges, [rank])
            narrowed.append((g, (*so_far, ranges[at].least), rank - before, position))
        found = narrowed
    # Copies of a key that a cut divides are numbered; everywhere else the key alone decides.
    by_group = [(g, sorted((*key, rank) for h, key, rank, _ in found if h == g)) for g in sizes]
    fields = ", ".join(f"{k}: long" for k in (*keys, "_tie"))
    table = df.sparkSession.createDataFrame(by_group, f"_of {keyed.schema['_group'].dataType.simpleString()}, _cuts array<struct<{fields}>>")
    placed = keyed.join(F.broadcast(table), F.col("_group").eqNullSafe(F.col("_of")))
    # Cuts at or before a row, by binary search: each step halves the cuts that are left.
    steps = [F.lit(2**i) for i in reversed(range(max((len(cut) for _, cut in by_group), default=0).bit_length()))]

    def block(tie: Column) -> Column:
        own = F.struct(*keys, tie.cast("long").alias("_tie"))
        further = lambda at, step: F.when(own >= F.get("_cuts", at + step - 1), at + step).otherwise(at)
        return F.reduce(F.array(*steps), F.lit(0), further) if steps else F.lit(0)

    if all(rank == 0 for _, _, rank, _ in found):
        return placed.select(*df.columns, block(F.lit(0)).alias(column))
    own = F.struct(*keys)
    divided = F.exists("_cuts", lambda c: (own == F.struct(*(c[k].alias(k) for k in keys))) & (c["_tie"] > 0))
    ties = with_positions(placed.where(divided).withColumn("_copy", F.monotonically_increasing_id()), ["_group", *keys, "_copy"], "_at")
    starts = ties.groupBy("_group", *keys).agg(F.min("_at").alias("_start")).withColumnsRenamed({k: f"_{k}" for k in ("_group", *keys)})
    same = F.col("_group").eqNullSafe(F.col("__group"))
    for k in keys:
        same &= F.col(k) == F.col(f"_{k}")
    dealt = ties.join(F.broadcast(starts), same)  # one row for each divided key
    return placed.where(~divided).select(*df.columns, block(F.lit(0)).alias(column)).unionByName(
        dealt.select(*df.columns, block(F.col("_at") - F.col("_start")).alias(column))
    )
