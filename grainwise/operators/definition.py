"""Metric models given as plain data, such as a parsed YAML or JSON file."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from grainwise.operators.measures import Measure
from grainwise.operators.model import Dimension, Join, MetricModel

_AGGREGATE = re.compile(r"\b(sum|count|avg|min|max)\s*\(", re.I)
_FILTER = re.compile(r"\s*filter\s*\(\s*where\b", re.I)
_DISTINCT = re.compile(r"\s*distinct\b", re.I)
_MEASURE = re.compile(r"\bmeasure\s*\(\s*(?:`([^`]+)`|(\w+))\s*\)", re.I)
_QUOTED_OR_BRACKET = re.compile(r"'(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\"|`[^`]*`|[()]")
_COLUMN = re.compile(r"`([^`]+)`|\b([A-Za-z_]\w*)\b(?!\s*\()")
_KEYWORDS = {"null", "case", "when", "then", "else", "end", "and", "or", "not", "is", "as", "double"}
_SYMBOLS = {"currency": "$", "number": "n", "percentage": "%", "percent": "%"}


def model_from_mapping(definition: Mapping, tables: Mapping[str, DataFrame]) -> MetricModel:
    """Build a model from ``source``, ``joins``, ``dimensions`` and ``measures``.

    Sources are names in ``tables``. A join has ``name``, ``source`` and either
    ``using`` (shared columns) or ``on`` (a condition). Dimensions and measures
    have ``name`` and ``expr``, and may have ``display_name``, ``synonyms`` and
    ``comment``; measures also ``format``. A measure's ``expr`` is one aggregate,
    with FILTER if need be, or an expression over aggregates and ``MEASURE(name)``,
    such as ``SUM(profit) / NULLIF(SUM(revenue), 0)``. Such expressions are
    evaluated in double precision, and dividing by an aggregate or measure that is
    zero gives NULL.
    """
    return MetricModel(
        source=tables[definition["source"]],
        joins=[
            Join(j["name"], tables[j["source"]], tuple(j.get("using", ())), j.get("on"))
            for j in definition.get("joins", ())
        ],
        dimensions=[Dimension(d["name"], d["expr"], **_labels(d)) for d in definition["dimensions"]],
        measures=[_measure(m) for m in definition["measures"]],
        name=definition.get("name"),
        comment=definition.get("comment"),
    )


def _labels(field: Mapping) -> dict:
    return {
        "display_name": field.get("display_name"),
        "synonyms": tuple(field.get("synonyms", ())),
        "description": field.get("comment"),
    }


def _measure(field: Mapping) -> Measure:
    name, expr = field["name"], field["expr"]
    labels = _labels(field) | {"format": _format(field.get("format"))}
    parts, pieces, at = [], [], 0
    while found := _AGGREGATE.search(expr, at):
        part, end = _aggregate(f"__{name}__{len(parts)}", expr, found)
        if not (expr[: found.start()].strip() or expr[end:].strip()):
            return replace(part, name=name, additive=_adds_up(part), **labels)
        parts.append(part)
        pieces += [expr[at : found.start()], f"measure(`{part.name}`)"]
        at = end
    outer = "".join([*pieces, expr[at:]])
    used = [quoted or plain for quoted, plain in _MEASURE.findall(outer)]
    bare = re.sub(r"'[^']*'", "", _MEASURE.sub("", outer))
    rest = {quoted or plain.lower() for quoted, plain in _COLUMN.findall(bare)}
    if not used or rest - _KEYWORDS:
        raise ValueError(f"measure {name!r}: {expr!r} is neither an aggregate nor made of measures")
    # The divisor of a ratio may be zero, which is an error in ANSI mode.
    safe = re.sub(rf"/\s*({_MEASURE.pattern})", r"/ NULLIF(\1, 0D)", outer, flags=re.I)
    composed = _MEASURE.sub(lambda m: f"CAST(`{m[1] or m[2]}` AS DOUBLE)", safe)
    own = {part.name for part in parts}
    named = tuple(dict.fromkeys(x for x in used if x not in own))
    return Measure(name, expr=composed, uses=named, parts=tuple(parts), additive=False, **labels)


def _aggregate(name: str, expr: str, call: re.Match) -> tuple[Measure, int]:
    """The aggregate whose call starts at a match, and where it ends, FILTER included."""
    end = _closing(expr, call.end())
    value, where = expr[call.end() : end - 1], None
    distinct = _DISTINCT.match(value)
    if distinct:
        value = value[distinct.end() :]
    condition = _FILTER.match(expr, end)
    if condition:
        end = _closing(expr, condition.end())
        where = expr[condition.end() : end - 1].strip()
    value = "1" if value.strip() == "*" else value.strip()
    return Measure(name, call[1].lower(), value, where, distinct=bool(distinct)), end


def _closing(expr: str, start: int) -> int:
    """The place after the bracket that closes the one opened just before ``start``."""
    depth = 1
    for token in _QUOTED_OR_BRACKET.finditer(expr, start):
        depth += {"(": 1, ")": -1}.get(token[0], 0)
        if not depth:
            return token.end()
    raise ValueError(f"{expr!r} has an open bracket")


def _adds_up(measure: Measure) -> bool:
    return measure.agg in ("sum", "count") and not measure.distinct


def _format(spec: Mapping | str | None) -> str | None:
    """Short display format, such as ``$2c``, of a format given by its parts."""
    if spec is None or isinstance(spec, str):
        return spec
    places = spec.get("decimal_places", {}).get("places", 0)
    return f"{_SYMBOLS[spec['type']]}{places}{'c' if spec.get('abbreviation') == 'compact' else ''}"
