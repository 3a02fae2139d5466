"""Column expressions: step counts, null-safe ratios, epoch-aligned buckets
and deterministic random draws.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def step_count(step: str, type_col: str | Column = "interaction_type") -> Column:
    """Number of rows whose interaction type equals ``step`` exactly.

    Case-sensitive and untrimmed: 'Purchase' and ' purchase' are not purchases.
    """
    return F.count_if(col_of(type_col) == F.lit(step))


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0.

    Spark 4 runs with ANSI mode on, where plain ``/`` raises on a zero
    denominator; ``try_divide`` keeps the query alive and yields null.
    """
    return F.try_divide(col_of(numerator).cast("double"), col_of(denominator).cast("double"))


def epoch_floor(ts: str | Column, seconds: int) -> Column:
    """Timestamp rounded down to a multiple of ``seconds`` since the Unix epoch.

    Pure integer arithmetic on microseconds, so the result does not depend on
    the session time zone (unlike ``date_trunc``).
    """
    width = seconds * _MICROS_PER_SECOND
    micros = F.unix_micros(col_of(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400 * _MICROS_PER_SECOND))
    return F.date_from_unix_date(days.cast("int"))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """later - earlier in seconds, as a double with microsecond precision."""
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))).cast("double") / F.lit(1e6)


def uniform_draw(seed: int, purpose: str, row_id: str | Column) -> Column:
    """A uniform draw strictly inside (0, 1), fixed by (seed, purpose, row id).

    The draw depends only on its arguments, never on partitioning or task
    order, so a generated table is identical however Spark splits the work.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), col_of(row_id))
    bits = F.shiftrightunsigned(h, 12)  # 52 bits and the half below are exact in a double
    return (bits.cast("double") + F.lit(0.5)) / F.lit(float(1 << 52))


def hex_id16(seed: int, row_id: str | Column) -> Column:
    """A 16-digit lower-case hex id that is distinct for distinct row ids.

    A xorshift round is a bijection on 64-bit integers, so two rows can only
    share an id if they share ``row_id``; the seed is mixed in by xor first.
    Bit operations never overflow, which keeps this valid under ANSI mode.
    """
    x = col_of(row_id).cast("long").bitwiseXOR(F.lit(_seed_mask(seed)))
    for _ in range(2):
        x = x.bitwiseXOR(F.shiftleft(x, 13))
        x = x.bitwiseXOR(F.shiftrightunsigned(x, 7))
        x = x.bitwiseXOR(F.shiftleft(x, 17))
    return F.lower(F.lpad(F.hex(x), 16, "0"))


def _seed_mask(seed: int) -> int:
    # Spread a small seed over all 64 bits (golden-ratio multiplier), as a signed long.
    v = (int(seed) * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & ((1 << 64) - 1)
    return v - (1 << 64) if v >= 1 << 63 else v
