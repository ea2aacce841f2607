"""Display text for measures: currency, numbers and percentages.

A format spec is a short code: ``$`` currency, ``n`` number or ``%``
percentage, then the number of decimal places, then ``c`` for the compact
form (K, M, B). ``$2c`` shows 1234567.5 as '$1.23M'; ``%1`` shows 0.8225 as
'82.3%'. Values are rounded half up before formatting.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPEC = re.compile(r"^([$n%])(\d)(c?)$")

# Compact suffixes, largest first: (scale, suffix).
COMPACT_STEPS = [(1e9, "B"), (1e6, "M"), (1e3, "K")]


@dataclass(frozen=True)
class FormatSpec:
    kind: str
    places: int
    compact: bool

    @staticmethod
    def parse(spec: str) -> FormatSpec:
        m = _SPEC.match(spec)
        if not m:
            raise ValueError(f"unknown format spec {spec!r}")
        kind = {"$": "currency", "n": "number", "%": "percent"}[m.group(1)]
        return FormatSpec(kind, int(m.group(2)), bool(m.group(3)))


def _fixed(v: Column, places: int) -> Column:
    return F.format_number(F.round(v, places), places)


def _compact(magnitude: Column, places: int) -> Column:
    out = None
    for scale, suffix in COMPACT_STEPS:
        text = F.concat(_fixed(magnitude / F.lit(scale), places), F.lit(suffix))
        cond = magnitude >= F.lit(scale)
        out = F.when(cond, text) if out is None else out.when(cond, text)
    return out.otherwise(_fixed(magnitude, places))


def display_text(value: Column, spec: str) -> Column:
    """Render a numeric column as display text; NULL stays NULL."""
    fmt = FormatSpec.parse(spec)
    if fmt.kind == "percent":
        return F.when(value.isNotNull(), F.concat(_fixed(value * F.lit(100), fmt.places), F.lit("%")))
    magnitude = F.abs(value.cast("double"))
    body = _compact(magnitude, fmt.places) if fmt.compact else _fixed(magnitude, fmt.places)
    sign = F.when(value < 0, F.lit("-")).otherwise(F.lit(""))
    prefix = F.lit("$") if fmt.kind == "currency" else F.lit("")
    return F.when(value.isNotNull(), F.concat(sign, prefix, body))


def percent_text_exact(numerator: Column, denominator: Column, places: int = 1) -> Column:
    """Percentage text from exact decimal parts, rounded half up: '82.3%'."""
    pct = F.try_divide(numerator * F.lit(100), denominator)
    return F.when(pct.isNotNull(), F.concat(F.format_number(F.round(pct, places), places), F.lit("%")))
