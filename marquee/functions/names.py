"""Token-overlap similarity of two venue names, as Spark column expressions.

A name is lower-cased and split on every single space.  Empty tokens produced
by leading or doubled spaces count (and match each other); empty tokens at the
end are dropped.  An empty name is one empty token and a name made only of
spaces has no tokens at all.

With ``shared`` the size of the multiset intersection of the two token bags
and ``a``, ``b`` their sizes, the score is ``(shared/a + shared/b) / 2`` with
each quotient and the sum held in 32-bit floating point.  The score is null
when either name has no tokens.  A pair is accepted when the score, widened to
double, is greater than the threshold; because of the 32-bit arithmetic two
five-token names sharing one token score just above 0.2 and pass the default
threshold.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 0.2


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_tokens(name: Column | str) -> Column:
    """Token bag of a name (array with repeats)."""
    name = _col(name)
    return (
        F.when(name == "", F.array(F.lit("")))
        .when(F.rtrim(name) == "", F.array().cast("array<string>"))
        .otherwise(F.split(F.rtrim(F.lower(name)), " "))
    )


def shared_tokens(left: Column | str, right: Column | str) -> Column:
    """Size of the multiset intersection of two token bags.

    Each token common to both bags counts the lesser of its two frequencies.
    When neither bag repeats a token this is just the size of the set
    intersection, which avoids the per-token scans.
    """
    left, right = _col(left), _col(right)
    no_repeats = (F.size(F.array_distinct(left)) == F.size(left)) & (
        F.size(F.array_distinct(right)) == F.size(right)
    )
    multiset = F.aggregate(
        F.array_intersect(left, right),
        F.lit(0),
        lambda acc, token: acc
        + F.least(
            F.size(F.filter(left, lambda x: x == token)),
            F.size(F.filter(right, lambda x: x == token)),
        ),
    )
    return F.when(no_repeats, F.size(F.array_intersect(left, right))).otherwise(multiset)


def overlap_score(shared: Column | str, a: Column | str, b: Column | str) -> Column:
    """``(f(shared/a) + f(shared/b)) / 2`` in 32-bit float, returned as double.

    Null when ``a`` or ``b`` is zero.  Each quotient is computed in double and
    rounded once to float, which equals a float division for integers of this
    size; the float sum is then halved exactly in double.
    """
    shared, a, b = _col(shared), _col(a), _col(b)
    fa = F.try_divide(shared, a).cast("float")
    fb = F.try_divide(shared, b).cast("float")
    return F.when((a > 0) & (b > 0), (fa + fb).cast("double") / F.lit(2.0))


def is_accepted(score: Column | str, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """True when the score is greater than the threshold; false when it is null."""
    return F.coalesce(_col(score) > F.lit(float(threshold)), F.lit(False))


def name_similarity(left: Column | str, right: Column | str) -> Column:
    """Score of two names in one expression (tokens, overlap, score)."""
    lt, rt = name_tokens(left), name_tokens(right)
    return overlap_score(shared_tokens(lt, rt), F.size(lt), F.size(rt))
