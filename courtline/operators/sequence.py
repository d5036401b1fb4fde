"""Operators over the ordered events of each group (one match, one stream key).

A plain ``Window.partitionBy(group)`` sorts a whole group inside one task. The
feed has groups far larger than the rest (a replayed match can hold a tenth of
all rows), so these operators work on *chunks* instead: rows are split by a
chunk key that never decreases along the order (for example ``seqNum div 4096``),
windows run per ``(group, chunk)``, and a small per-chunk summary table carries
what crosses a chunk boundary: the neighbouring row, the number of rows before
the chunk, the running total before it, or the last value set before it.

The summary holds one row per chunk, so it is tiny next to the events, and it is
joined back on ``(group, chunk)``. Rows entering a pipeline are written once
and shuffled by ``(group, chunk)``; later steps keep that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence as Seq
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.workspace import bucketed

CHUNK = "_chunk"
_BEFORE = "_before"
_AFTER = "_after"
LONG_MIN = -(2**63)
DEFAULT_CHUNK_WIDTH = 4096


def chunk_of(column: str, width: int = DEFAULT_CHUNK_WIDTH, then: str | None = None) -> Column:
    """Chunk key of an integer order column: ``column div width``; null sorts first.

    Rows without a value are one chunk, or are chunked by the integer column
    ``then``, the next one in the order. Their chunks stay below all others.
    """
    if then is None:
        return F.coalesce(F.expr(f"`{column}` div {int(width)}"), F.lit(LONG_MIN))
    room = 2**60
    without = F.lit(LONG_MIN + 2 * room) + F.greatest(F.lit(-room), F.least(F.lit(room), F.expr(f"`{then}` div {int(width)}")))
    return F.coalesce(F.expr(f"`{column}` div {int(width)}"), F.when(F.col(then).isNotNull(), without), F.lit(LONG_MIN))


@dataclass(frozen=True)
class Ordering:
    """How rows of a group are ordered and chunked.

    ``order`` lists the sort columns, compared ascending with nulls first and
    breaking every tie. Rows are chunked by ``chunk_column div width``, which
    must never decrease along that order. ``then`` chunks the rows that have no
    value there.
    """

    group: tuple[str, ...]
    order: tuple[str, ...]
    chunk_column: str
    width: int = DEFAULT_CHUNK_WIDTH
    then: str | None = None

    @staticmethod
    def by(group: Seq[str], order: Seq[str], chunk_column: str | None = None,
           width: int = DEFAULT_CHUNK_WIDTH, then: str | None = None) -> Ordering:
        return Ordering(tuple(group), tuple(order), chunk_column or order[0], width, then)

    def chunk(self) -> Column:
        return chunk_of(self.chunk_column, self.width, self.then)

    # -- building blocks -------------------------------------------------

    def key(self) -> Column:
        """A single orderable value that sorts rows like ``order`` does."""
        return F.struct(*[F.col(c) for c in self.order])

    def window(self) -> Window:
        return Window.partitionBy(*self.group, CHUNK).orderBy(
            *[F.col(c).asc_nulls_first() for c in self.order]
        )

    def chunk_window(self) -> Window:
        return Window.partitionBy(*self.group).orderBy(CHUNK)

    def prepare(self, df: DataFrame) -> DataFrame:
        """Add the chunk key and write the rows once, bucketed by ``(group, chunk)``.

        Every operator below reads its input in two branches (the window pass
        and the chunk summary), and pipelines chain several operators. Writing
        the rows once means expensive upstream work (scanning, deduplicating and
        parsing the feed) runs a single time, and the bucketed table is read
        already partitioned by ``(group, chunk)``, so no branch shuffles the rows
        again. Call once; later operators and filters reuse the result.
        """
        if CHUNK in df.columns:
            return df
        return bucketed(df.withColumn(CHUNK, self.chunk()), [*self.group, CHUNK], "ordered-rows")

    def restage(self, df: DataFrame) -> DataFrame:
        """Write rows that already carry the chunk key again, bucketed.

        An ordered pass reads its input twice (rows and chunk summaries); when
        that input is itself the output of earlier passes, staging it first
        keeps Spark from computing those earlier passes once per branch.
        """
        return bucketed(df, [*self.group, CHUNK], "ordered-rows")

    def _join_edges(self, df: DataFrame, edges: DataFrame) -> DataFrame:
        return df.join(edges, [*self.group, CHUNK], "left")

    # -- operators -------------------------------------------------------

    def scan(self, df: DataFrame, *, neighbours: Seq[str] = (), prev_prefix: str = "prev_",
             next_prefix: str = "next_", sums: dict[str, Column] | None = None,
             lasts: dict[str, Column] | None = None) -> DataFrame:
        """One ordered pass computing several things at once.

        * ``neighbours``: the preceding and following row's values of these
          columns, as ``prev_<c>`` and ``next_<c>`` (null at the ends of a group);
        * ``sums``: ``name -> value``, the running sum of ``value`` (nulls as 0)
          over the group's rows up to and including this one;
        * ``lasts``: ``name -> value``, the last non-null ``value`` among the
          group's strictly earlier rows.

        All results share one window pass over each ``(group, chunk)``, one
        aggregate giving each chunk's summary, one window over the summaries in
        chunk order, and one join of the (small) summaries back to the rows.
        """
        sums, lasts = dict(sums or {}), dict(lasts or {})
        df = self.prepare(df)
        base_cols = list(df.columns)
        work = df.select("*", *[F.coalesce(v.cast("bigint"), F.lit(0)).alias(f"_s{i}")
                                for i, v in enumerate(sums.values())],
                         *[v.alias(f"_l{i}") for i, v in enumerate(lasts.values())])
        w = self.window()
        before_me = w.rowsBetween(Window.unboundedPreceding, -1)
        upto_me = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        packed = F.struct(*[F.col(c) for c in neighbours]) if neighbours else None
        win, aggs, carry = [], [], []
        if neighbours:
            win += [F.lag(packed).over(w).alias("_prev_in"), F.lead(packed).over(w).alias("_next_in")]
            aggs += [F.min_by(packed, self.key()).alias("_head"), F.max_by(packed, self.key()).alias("_tail")]
        for i in range(len(sums)):
            win.append(F.sum(f"_s{i}").over(upto_me).alias(f"_s{i}_in"))
            aggs.append(F.sum(f"_s{i}").alias(f"_s{i}_t"))
        for i in range(len(lasts)):
            win.append(F.last(f"_l{i}", ignorenulls=True).over(before_me).alias(f"_l{i}_in"))
            aggs.append(F.max_by(f"_l{i}", F.when(F.col(f"_l{i}").isNotNull(), self.key())).alias(f"_l{i}_t"))
        inner = work.select("*", *win)
        wc = self.chunk_window()
        wc_before = wc.rowsBetween(Window.unboundedPreceding, -1)
        if neighbours:
            carry += [F.lag("_tail").over(wc).alias("_before"), F.lead("_head").over(wc).alias("_after")]
        for i in range(len(sums)):
            carry.append(F.coalesce(F.sum(f"_s{i}_t").over(wc_before), F.lit(0)).alias(f"_s{i}_off"))
        for i in range(len(lasts)):
            carry.append(F.last(f"_l{i}_t", ignorenulls=True).over(wc_before).alias(f"_l{i}_carry"))
        edges = work.groupBy(*self.group, CHUNK).agg(*aggs).select(*self.group, CHUNK, *carry)
        out = self._join_edges(inner, edges)
        results = []
        if neighbours:
            prev = F.coalesce(F.col("_prev_in"), F.col(_BEFORE))
            nxt = F.coalesce(F.col("_next_in"), F.col(_AFTER))
            results += [prev[c].alias(prev_prefix + c) for c in neighbours]
            results += [nxt[c].alias(next_prefix + c) for c in neighbours]
        for i, name in enumerate(sums):
            results.append((F.col(f"_s{i}_in") + F.col(f"_s{i}_off")).cast("bigint").alias(name))
        for i, name in enumerate(lasts):
            results.append(F.coalesce(F.col(f"_l{i}_in"), F.col(f"_l{i}_carry")).alias(name))
        return out.select(*base_cols, *results)

    def neighbours(self, df: DataFrame, columns: Seq[str], prev_prefix: str = "prev_",
                   next_prefix: str = "next_") -> DataFrame:
        """Add the immediately preceding and following row's ``columns``.

        Null at a group's first (last) row. Works like ``lag``/``lead`` by one
        over the whole group.
        """
        return self.scan(df, neighbours=columns, prev_prefix=prev_prefix, next_prefix=next_prefix)

    def number(self, df: DataFrame, name: str) -> DataFrame:
        """Add ``name``: the row's 1-based position in its group."""
        return self.scan(df, sums={name: F.lit(1)})

    def running_sum(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add ``name``: the sum of ``value`` over the group's rows up to and including this one."""
        return self.scan(df, sums={name: value})

    def last_before(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add ``name``: the last non-null ``value`` among the group's strictly earlier rows."""
        return self.scan(df, lasts={name: value})

    def attach(self, df: DataFrame, per_group: DataFrame, how: str = "inner") -> DataFrame:
        """Join a one-row-per-group table to the rows without reshuffling them by group.

        The table is first spread over the chunks present in ``df`` (a join of two
        small tables), then joined on ``(group, chunk)``, which the rows are
        already partitioned by. A hot group therefore stays split across tasks.
        """
        df = self.prepare(df)
        chunks = df.select(*self.group, CHUNK).distinct()
        spread = chunks.join(per_group, list(self.group), how)
        return df.join(spread, [*self.group, CHUNK], how)

    def finish(self, df: DataFrame) -> DataFrame:
        """Drop the chunk key."""
        return df.drop(CHUNK)
