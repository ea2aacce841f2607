"""Deterministic stand-in values computed from a row's key.

These rules give a table reproducible labels, foreign keys, dates and amounts
from key arithmetic alone, so any table size can be filled in parallel with no
lookup and no randomness. Every rule is a Column expression.

Products ``a * k mod m`` are reduced as ``(a * (k mod m)) mod m`` so that
large keys cannot overflow; ``pmod`` keeps results non-negative.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_mod(key: str | Column, multiplier: int, modulus: int, offset: int = 0) -> Column:
    """(multiplier * key + offset) mod modulus, never negative, never overflowing."""
    k = F.pmod(_col(key), F.lit(modulus))
    return F.pmod(k * F.lit(multiplier) + F.lit(offset), F.lit(modulus))


def weighted_assign(
    key: str | Column,
    multiplier: int,
    modulus: int,
    cutoffs: Sequence[tuple[int, object]],
    default: object,
) -> Column:
    """Label from the first cut-off above ``multiplier * key mod modulus``."""
    r = key_mod(key, multiplier, modulus)
    out = None
    for bound, value in cutoffs:
        out = F.when(r < bound, F.lit(value)) if out is None else out.when(r < bound, F.lit(value))
    return out.otherwise(F.lit(default))


def rule_assign(rules: Sequence[tuple[Column, object]], default: object) -> Column:
    """First matching rule wins; a NULL condition does not match."""
    out = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        out = F.when(cond, v) if out is None else out.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return out.otherwise(d)


def divisible(key: str | Column, divisor: int) -> Column:
    return F.pmod(_col(key), F.lit(divisor)) == 0


def divisibility_rules(key: str | Column, rules: Sequence[tuple[int, object]], default) -> Column:
    """First divisor that divides the key gives its value."""
    return rule_assign([(divisible(key, d), v) for d, v in rules], default)


def cyclic_assign(key: str | Column, size: int) -> Column:
    """Round-robin foreign key in 1..size: (key mod size) + 1."""
    return (F.pmod(_col(key), F.lit(size)) + 1).cast("int")


def cyclic_value(key: str | Column, values: Sequence[object]) -> Column:
    """Round-robin attribute: the (key mod n)-th value of a fixed list."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(_col(key), F.lit(len(values))) + 1).cast("int"))


def keyed_name(
    key: str | Column, first_names: Sequence[str], last_names: Sequence[str]
) -> Column:
    """Stand-in numbered name: '<first> <last> <key>', the names picked
    round-robin by the key from each list."""
    return F.concat_ws(
        " ", cyclic_value(key, first_names), cyclic_value(key, last_names), _col(key).cast("string")
    )


def padded_number(value: Column, width: int) -> Column:
    return F.lpad(value.cast("string"), width, "0")


def keyed_identifier(key: str | Column) -> Column:
    """Stand-in 3-2-4 identifier: (7k+100) mod 900 + 100, (13k+10) mod 90 + 10,
    (31k+1000) mod 9000 + 1000, zero-padded and joined by hyphens."""
    a = key_mod(key, 7, 900, 100) + 100
    b = key_mod(key, 13, 90, 10) + 10
    c = key_mod(key, 31, 9000, 1000) + 1000
    return F.concat_ws("-", padded_number(a, 3), padded_number(b, 2), padded_number(c, 4))


def keyed_date(key: str | Column, origin: str, multiplier: int, modulus: int) -> Column:
    """Stand-in date: origin plus (multiplier * key mod modulus) days."""
    return F.date_add(F.to_date(F.lit(origin)), key_mod(key, multiplier, modulus).cast("int"))


def piecewise_date(
    key: str | Column, origin: str, segments: Sequence[tuple[int | None, float, float, int]]
) -> Column:
    """Stand-in date on a piecewise-linear schedule of the key.

    Each segment is (last key or None for the rest, offset days, days per key,
    first key); the date is origin + offset + rate * (key - first key), the
    day count truncated toward zero. The first segment whose last key is not
    exceeded wins.
    """
    k = _col(key)
    out = None
    for last, offset, rate, first in segments:
        days = (F.lit(offset) + F.lit(rate) * (k - F.lit(first))).cast("int")
        value = F.date_add(F.to_date(F.lit(origin)), days)
        if last is None:
            return value if out is None else out.otherwise(value)
        out = F.when(k <= last, value) if out is None else out.when(k <= last, value)
    return out


def billing_base(key: str | Column) -> Column:
    """Base amount: round(50 + 0.5 * (31k mod 5000) + 10 * (7k mod 100), 2)."""
    amount = (
        F.lit(50).cast("decimal(10,2)")
        + F.lit(0.5).cast("decimal(3,1)") * key_mod(key, 31, 5000)
        + F.lit(10) * key_mod(key, 7, 100)
    )
    return F.round(amount, 2).cast("decimal(18,2)")


def _dec(value: str) -> Column:
    return F.lit(value).cast("decimal(10,2)")


def bill_amount(base: Column, is_surgical: Column, category: Column) -> Column:
    """Billed amount from the base by procedure; first match wins, NULL never matches."""
    dec = _dec
    billed = rule_assign(
        [
            (is_surgical, base * dec("8") + dec("5000")),
            (category == "Emergency", base * dec("3") + dec("800")),
            (category == "Radiology", base * dec("1.5") + dec("200")),
            (category == "Lab", base * dec("0.2") + dec("20")),
        ],
        base + dec("100"),
    )
    return F.round(billed, 2).cast("decimal(18,2)")


def key_rate(key: str | Column, base_percent: int, multiplier: int, modulus: int) -> Column:
    """Rate as an exact decimal: (base_percent + multiplier * key mod modulus) / 100."""
    pct = F.lit(base_percent) + key_mod(key, multiplier, modulus)
    return (pct.cast("decimal(10,0)") / F.lit(100).cast("decimal(10,0)")).cast("decimal(6,4)")


def stay_days(key: str | Column, is_surgical: Column, category: Column) -> Column:
    """Stay: surgical 1 + k mod 7, Inpatient 1 + k mod 5, else 0."""
    return rule_assign(
        [
            (is_surgical, F.pmod(_col(key), F.lit(7)) + 1),
            (category == "Inpatient", F.pmod(_col(key), F.lit(5)) + 1),
        ],
        0,
    ).cast("int")
