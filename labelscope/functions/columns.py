"""Column expressions used across operators.

All of them are built from Spark SQL built-ins, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(column: str | Column) -> Column:
    """NaN becomes NULL, so that min, max and moments skip it like a missing value.

    One NaN makes Spark's ``max`` NaN, which would break scaling and binning.
    """
    c = F.col(column) if isinstance(column, str) else column
    return F.nanvl(c, F.lit(None).cast("double"))


def binary_label(column: str | Column, positive: str) -> Column:
    """1 where the class text equals ``positive`` exactly, else 0 (NULL included).

    Comparison is case- and space-sensitive; unknown texts are negative.
    """
    c = F.col(column) if isinstance(column, str) else column
    return F.when(c == F.lit(positive), F.lit(1)).otherwise(F.lit(0)).cast("int")


def key_hash(key: str | Column, salt: str, seed: int) -> Column:
    """A repeatable 32-bit hash of a key: the first 8 hex digits of
    ``md5("<salt>:<seed>:<key>")`` read as an unsigned integer.

    Equal keys always hash alike, whatever the partitioning or row order, so
    splits and folds built on it keep a patient's rows together.
    """
    c = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{salt}:{seed}:"), c.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def hash_bucket(key: str | Column, salt: str, seed: int, modulus: int) -> Column:
    """``key_hash`` modulo ``modulus``: a repeatable bucket in ``[0, modulus)``."""
    return (key_hash(key, salt, seed) % F.lit(modulus)).cast("int")


def round_significant(column: str | Column, digits: int = 6) -> Column:
    """Round a double to ``digits`` significant digits by plain IEEE arithmetic.

    With ``e = floor(log10 |x|)`` and ``m = digits - 1 - e`` the result is
    ``floor(x * 10^m + 0.5) / 10^m``, every step an exactly rounded double
    operation, so any engine that evaluates the same steps gets the same
    bits, ties included. Magnitudes below 1e-15 (far kernel tails, cancellation noise)
    become 0.0, as does -0.0; NULL, NaN and infinities pass through.
    """
    c = F.col(column) if isinstance(column, str) else column
    e = F.floor(F.log10(F.abs(c)))
    m = F.lit(digits - 1) - e
    up = F.floor(c * F.pow(F.lit(10.0), m) + F.lit(0.5)) / F.pow(F.lit(10.0), m)
    down = F.floor(c / F.pow(F.lit(10.0), -m) + F.lit(0.5)) * F.pow(F.lit(10.0), -m)
    return (
        F.when(c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), c)
        .when(F.abs(c) < F.lit(1e-15), F.lit(0.0))
        .when(m >= 0, up)
        .otherwise(down)
        .cast("double")
    )


def rank_block(value: str | Column, bounds: str | Column, n_bounds: int) -> Column:
    """How many of the ascending ``bounds`` (an array of ``n_bounds``) lie strictly below ``value``.

    A balanced binary search written as nested ``CASE`` expressions, so it is
    compiled with the rest of the stage and costs about ``log2(n_bounds)``
    comparisons per row (a ``filter`` over the array would be interpreted
    and touch every bound). Used to cut a group's sorted values into
    order-preserving blocks at sketched quantiles.
    """
    v = F.col(value) if isinstance(value, str) else value
    b = F.col(bounds) if isinstance(bounds, str) else bounds

    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(b.getItem(mid) < v, search(mid + 1, hi)).otherwise(search(lo, mid))

    return search(0, n_bounds)


def rank_in(value: str | Column, bounds: str | Column, n_bounds: int) -> Column:
    """As ``rank_block``, for any number of bounds: a binary search in steps
    that halve, so the expression stays small however many there are."""
    v = F.col(value) if isinstance(value, str) else value
    b = F.col(bounds) if isinstance(bounds, str) else bounds
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(n_bounds.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(b, at + step - 1) < v, at + step).otherwise(at))


def stack_columns(
    names: Sequence[str],
    fields: dict[str, str],
    name_field: str = "feature",
) -> Column:
    """A generator that turns one wide row into one row per name.

    ``fields`` maps an output field to a template such as ``"{}__min"``; the
    template is filled with each name to find the wide column. Use it inside
    ``select`` after a single wide aggregate, so that one pass over the data
    yields statistics for every feature.
    """
    rows = [
        F.struct(
            F.lit(name).alias(name_field),
            *[F.col(template.format(name)).alias(out) for out, template in fields.items()],
        )
        for name in names
    ]
    return F.inline(F.array(*rows))
