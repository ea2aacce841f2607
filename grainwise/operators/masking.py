"""Binding masks to columns so every reader outside the exempt group gets them.

Exemption is decided once, on the Spark driver, from the groups the caller
passes; the plan then holds either the raw columns or the mask expressions,
and Catalyst folds the rest. This protects published results only: anyone
who can read the underlying files reads them unmasked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame

from grainwise.functions.masks import mask_birth_date, mask_identifier, mask_name

MaskFn = Callable[[Column | str], Column]


@dataclass(frozen=True)
class MaskPolicy:
    """Masks per column, and the group whose members read raw values."""

    masks: Mapping[str, MaskFn] = field(default_factory=dict)
    exempt_group: str = "admins"

    def is_exempt(self, groups: Iterable[str] | None) -> bool:
        return self.exempt_group in set(groups or ())

    def apply(self, df: DataFrame, groups: Iterable[str] | None = None) -> DataFrame:
        """The table as a reader in ``groups`` may see it; masked by default."""
        if self.is_exempt(groups):
            return df
        present = {c: fn(c) for c, fn in self.masks.items() if c in df.columns}
        return df.withColumns(present) if present else df


# Protected patient columns and their masks.
PATIENT_MASKS = MaskPolicy(
    masks={
        "patient_name": mask_name,
        "ssn": mask_identifier,
        "dob": mask_birth_date,
    },
    exempt_group="admins",
)


def apply_masks(df: DataFrame, policy: MaskPolicy, groups: Iterable[str] | None = None) -> DataFrame:
    return policy.apply(df, groups)


def mask_function_sql(exempt_group: str = "admins") -> dict[str, str]:
    """SQL bodies of the three masks for SQL users, keyed by function name.

    Each takes the value and a boolean telling whether the reader is exempt.
    """
    return {
        "mask_identifier": (
            "CREATE OR REPLACE TEMPORARY FUNCTION mask_identifier(v STRING, exempt BOOLEAN) "
            "RETURNS STRING RETURN CASE WHEN exempt THEN v "
            "ELSE concat('***-**-', right(v, 4)) END"
        ),
        "mask_birth_date": (
            "CREATE OR REPLACE TEMPORARY FUNCTION mask_birth_date(v DATE, exempt BOOLEAN) "
            "RETURNS DATE RETURN CASE WHEN exempt THEN v ELSE trunc(v, 'year') END"
        ),
        "mask_name": (
            "CREATE OR REPLACE TEMPORARY FUNCTION mask_name(v STRING, exempt BOOLEAN) "
            "RETURNS STRING RETURN CASE WHEN exempt THEN v "
            "ELSE concat(substring(v, 1, 1), '**** ', get(split(v, ' '), 1)) END"
        ),
    }
