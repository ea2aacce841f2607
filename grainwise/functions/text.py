"""Cleanup of messy ticket text: priority spelling and text timestamps.

Timestamps are recognised by strict patterns first and then converted with
``try_cast``, so an impossible date such as '2024-02-30' or
'0000-00-00 00:00:00' becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_priority(c: str | Column) -> Column:
    """Trim, then first character upper case and the rest lower case."""
    t = F.trim(_col(c))
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def fold_status(c: str | Column) -> Column:
    """Trim, then capitalise each word and lower-case the rest: 'under review'
    and ' UNDER REVIEW' both give 'Under Review'. NULL stays NULL."""
    return F.initcap(F.lower(F.trim(_col(c))))


# Accepted text timestamp layouts.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}Z?)$"
US_DATETIME = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$"


def _to_ntz(text: Column) -> Column:
    return text.try_cast("timestamp_ntz")


def parse_iso_timestamp(c: str | Column, trim: bool = False) -> Column:
    """Wall-clock TIMESTAMP_NTZ from 'YYYY-MM-DD', 'YYYY-MM-DD HH:MM:SS' or
    'YYYY-MM-DDTHH:MM:SS' with an optional trailing 'Z'; anything else NULL."""
    t = F.trim(_col(c)) if trim else _col(c)
    iso_dt = F.regexp_replace(F.regexp_replace(t, "Z$", ""), "T", " ")
    return (
        F.when(t.rlike(ISO_DATE), _to_ntz(F.concat(t, F.lit(" 00:00:00"))))
        .when(t.rlike(ISO_DATETIME), _to_ntz(iso_dt))
    )


def parse_text_date(c: str | Column) -> Column:
    """DATE from 'YYYY-MM-DD', 'YYYY-MM-DDTHH:MM:SS[Z]', 'MM/DD/YYYY' or
    'YYYY/MM/DD' text (spaces trimmed); anything else, impossible dates
    included, gives NULL."""
    t = F.trim(_col(c))
    us = F.regexp_replace(t, r"^(\d{2})/(\d{2})/(\d{4})$", "$3-$1-$2")
    slashed = F.regexp_replace(t, r"^(\d{4})/(\d{2})/(\d{2})$", "$1-$2-$3")
    return (
        F.when(t.rlike(ISO_DATE), t.try_cast("date"))
        .when(t.rlike(ISO_DATETIME), F.substring(t, 1, 10).try_cast("date"))
        .when(t.rlike(r"^\d{2}/\d{2}/\d{4}$"), us.try_cast("date"))
        .when(t.rlike(r"^\d{4}/\d{2}/\d{2}$"), slashed.try_cast("date"))
    )


def parse_ticket_timestamp(c: str | Column) -> Column:
    """Like ``parse_iso_timestamp`` on trimmed text, also reading 'MM/DD/YYYY HH:MM'."""
    t = F.trim(_col(c))
    us = F.regexp_replace(t, r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$", "$3-$1-$2 $4:$5:00")
    return F.coalesce(
        parse_iso_timestamp(t),
        F.when(t.rlike(US_DATETIME), _to_ntz(us)),
    )
