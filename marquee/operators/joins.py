"""Join helpers that keep broadcasts bounded and hot keys split.

A side is broadcast only after measuring it against a bound of rows and one of
bytes; beyond either the join is a shuffle join whose small side is replicated
over a fixed number of salts, so that one hot key on the large side is spread
over several tasks instead of landing in one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a join side may have to be broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000
# Largest size, as text, of a join side that is broadcast.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
# Salts used when the small side is too large to broadcast.
DEFAULT_SALTS = 16

_cached_sides: ContextVar[list[DataFrame] | None] = ContextVar("cached_sides", default=None)


@contextmanager
def released_join_sides() -> Iterator[None]:
    """Release, at the end of the block, the join sides that joins built in it have cached.

    Use it around a job that writes its result.  A result that is only read after the block is
    still right, but computes those sides again.
    """
    sides: list[DataFrame] = []
    outer = _cached_sides.set(sides)
    try:
        yield
    finally:
        _cached_sides.reset(outer)
        for side in sides:
            side.unpersist()


def fits_broadcast(df: DataFrame, max_rows: int, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes of values as text.

    One full pass: the side is persisted and needed in full by either join
    strategy, so measuring it also fills the cache in a single job (a limited
    count would scan it in several growing rounds).
    """
    sizes = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns]
    row_bytes = sum(sizes[1:], sizes[0]).cast("long")
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(row_bytes), F.lit(0))).first()
    return rows <= max_rows and size <= max_bytes


def bounded_join(
    large: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    salts: int = DEFAULT_SALTS,
    salt_by: Sequence[str] | None = None,
    persist_small: bool = True,
) -> DataFrame:
    """Join ``large`` with ``small`` on equal ``on`` columns.

    ``small`` is persisted and measured once.  Within ``max_broadcast_rows``
    and ``max_broadcast_bytes`` it is broadcast, so ``large`` is never
    shuffled.  Otherwise ``small`` is replicated over ``salts`` salt values
    and each row of ``large`` takes the salt of a hash of ``salt_by`` (all of
    its columns by default), which splits any hot key of ``large`` over
    ``salts`` tasks.  Each row of ``large`` meets every replica of a matching
    ``small`` row exactly once, so inner, left outer (``large`` preserved),
    left-semi and left-anti joins keep their meaning.

    ``small`` stays cached until :func:`released_join_sides` ends, if the join is built in it.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"bounded_join keeps the large side on the left; {how!r} is not allowed")
    if persist_small:
        small = small.persist(StorageLevel.MEMORY_AND_DISK)
        sides = _cached_sides.get()
        if sides is not None:
            sides.append(small)
    on = list(on)
    if fits_broadcast(small, max_broadcast_rows, max_broadcast_bytes):
        return large.join(F.broadcast(small), on, how)
    salt_cols = list(salt_by) if salt_by else large.columns
    salted_large = large.withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salts))
    )
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_large.join(salted_small, [*on, "_salt"], how).drop("_salt")
