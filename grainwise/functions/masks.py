"""Column masks for protected patient fields.

Each mask is a native Column expression, so masking costs one projection and
no Python. NULL in gives NULL out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_identifier(c: str | Column) -> Column:
    """'***-**-' followed by the value's last four characters, whatever its format."""
    return F.concat(F.lit("***-**-"), F.right(_col(c), F.lit(4)))


def mask_birth_date(c: str | Column) -> Column:
    """1 January of the same year, still a DATE."""
    return F.trunc(_col(c), "year")


def mask_name(c: str | Column) -> Column:
    """First character, '**** ', then the second space-separated token.

    The name is split on single spaces without trimming, so a leading space
    or a middle name shifts which token is shown. A NULL or one-token name
    gives NULL.
    """
    name = _col(c)
    second = F.get(F.split(name, " "), 1)
    return F.concat(F.substring(name, 1, 1), F.lit("**** "), second)
