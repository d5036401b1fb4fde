"""Column expressions over a finished-set history (``score.previousSetsScore``).

A history is ``array<struct<gamesA, gamesB, tieBreakScore<pointsA, pointsB>>>``.
Everything here is a higher-order array expression, evaluated per row inside
generated code, with no Python involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _count(history: Column, predicate) -> Column:
    return F.coalesce(F.size(F.filter(history, predicate)), F.lit(0)).cast("bigint")


def sets_won_strict(history: Column) -> tuple[Column, Column]:
    """Sets won by A and by B; a level set, or one with a null games value, counts for nobody.

    A null or empty history gives 0 and 0.
    """
    return (
        _count(history, lambda s: s["gamesA"] > s["gamesB"]),
        _count(history, lambda s: s["gamesB"] > s["gamesA"]),
    )


def sets_won_level_to_b(history: Column) -> tuple[Column, Column]:
    """Sets won by A (more games) and by B (every other set, so a level set goes to B).

    A set with a null games value counts for nobody.
    """
    return (
        _count(history, lambda s: s["gamesA"] > s["gamesB"]),
        _count(history, lambda s: s["gamesA"] <= s["gamesB"]),
    )


def tiebreak_count(history: Column) -> Column:
    """Finished sets that carry a tie-break score."""
    return _count(history, lambda s: s["tieBreakScore"].isNotNull())


def level_count(history: Column) -> Column:
    """Finished sets recorded level (equal games)."""
    return _count(history, lambda s: s["gamesA"] == s["gamesB"])


def scoreline(history: Column) -> Column:
    """Sets as ``gamesA-gamesB`` joined by spaces, ``?`` for a null games value,
    followed by ``(p)`` for a tie-break, ``p`` being the loser's tie-break points.
    An empty or null history gives empty text.
    """
    def one(s: Column) -> Column:
        tb = s["tieBreakScore"]
        low = F.coalesce(F.least(tb["pointsA"], tb["pointsB"]).cast("string"), F.lit("?"))
        return F.concat(
            F.coalesce(s["gamesA"].cast("string"), F.lit("?")), F.lit("-"),
            F.coalesce(s["gamesB"].cast("string"), F.lit("?")),
            F.when(tb.isNotNull(), F.concat(F.lit("("), low, F.lit(")"))).otherwise(F.lit("")),
        )

    return F.coalesce(F.array_join(F.transform(history, one), " "), F.lit(""))
