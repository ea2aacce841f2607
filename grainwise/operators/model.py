"""The metric model: a source, optional lookups, dimensions and measures.

A model has no rows until a query chooses a grain. ``MetricModel.query``
turns a request into one Spark plan:

1. resolve names and synonyms, and refuse requests the rules forbid;
2. join only the lookups that the requested fields read;
3. evaluate the dimensions and the measure inputs in one projection;
4. filter on dimensions before aggregating;
5. aggregate every base measure once in a single ``groupBy().agg()``;
6. compute composed measures from the aggregated columns;
7. project, attach field metadata and sort.

Spark supplies partial (map-side) aggregation before the shuffle, pushes the
dimension filter into the scans, and decides per lookup between a
size-checked broadcast and a sort-merge join, re-planning at runtime with
adaptive execution. Lookups are joined LEFT and are expected to have unique
keys, so skipping an unused join can never change a total;
``lookup_key_report`` checks that expectation on demand.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grainwise.operators.measures import Measure

_STRING_LITERAL = re.compile(r"'(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\"")
_IDENTIFIER = re.compile(r"`([^`]+)`|\b([A-Za-z_][A-Za-z0-9_]*)\b")
_AGGREGATE_CALL = re.compile(r"^\s*([A-Za-z_]+)\s*\((.*)\)\s*$", re.S)


def referenced_names(sql: str | None) -> set[str]:
    """Identifiers mentioned in a SQL expression, string literals ignored."""
    if not sql:
        return set()
    text = _STRING_LITERAL.sub("''", sql)
    return {a or b for a, b in _IDENTIFIER.findall(text)}


@dataclass(frozen=True)
class Dimension:
    """A named row-level expression that can be grouped, filtered and sorted.

    ``derived_from`` = (parent dimension, SQL over the parent's name) declares
    that this dimension is a function of another, e.g. a year label of a
    month. When a query groups by both, only the parent is a grouping key.
    """

    name: str
    expr: str
    display_name: str | None = None
    synonyms: tuple[str, ...] = ()
    description: str | None = None
    derived_from: tuple[str, str] | None = None


@dataclass(eq=False)
class Join:
    """A many-to-one lookup joined to the source under ``name``.

    Give ``using`` (shared key names) or ``on`` (a SQL condition). Columns of
    the lookup are read as ``name.column``.
    """

    name: str
    table: DataFrame
    using: tuple[str, ...] = ()
    on: str | None = None
    how: str = "left"

    def __post_init__(self):
        if bool(self.using) == bool(self.on):
            raise ValueError(f"join {self.name!r} needs exactly one of using or on")
        self.using = tuple(self.using)


GroupSpec = str | tuple[str, str]
MeasureSpec = str | tuple[str, str]


@dataclass
class MetricModel:
    """Source, joins, dimensions and measures; queried at any grain."""

    source: DataFrame
    dimensions: Sequence[Dimension]
    measures: Sequence[Measure]
    joins: Sequence[Join] = ()
    name: str | None = None
    comment: str | None = None
    _dims: dict[str, Dimension] = field(init=False, repr=False)
    _measures: dict[str, Measure] = field(init=False, repr=False)
    _aliases: dict[str, str] = field(init=False, repr=False)

    def __post_init__(self):
        self._dims = {d.name: d for d in self.dimensions}
        self._measures = {m.name: m for m in self.measures}
        if len(self._dims) != len(self.dimensions) or len(self._measures) != len(self.measures):
            raise ValueError("field names must be unique")
        clash = set(self._dims) & set(self._measures)
        if clash:
            raise ValueError(f"names used by both a dimension and a measure: {sorted(clash)}")
        join_names = [j.name for j in self.joins]
        if len(set(join_names)) != len(join_names):
            raise ValueError("join names must be unique")
        self._aliases = {}
        for f in [*self.dimensions, *self.measures]:
            for alias in (*f.synonyms, f.display_name):
                if alias and alias not in self._dims and alias not in self._measures:
                    self._aliases.setdefault(alias, f.name)
                    self._aliases.setdefault(alias.lower(), f.name)
        for d in self.dimensions:
            if d.derived_from and d.derived_from[0] not in self._dims:
                raise ValueError(f"dimension {d.name!r} derives from unknown {d.derived_from[0]!r}")
        for m in self.measures:
            for used in m.uses:
                if used not in self._measures:
                    raise ValueError(f"measure {m.name!r} uses unknown measure {used!r}")
        for m in self.measures:
            self._closure(m.name, ())

    # -- name resolution -------------------------------------------------

    def canonical(self, name: str) -> str:
        """Field name for a name, synonym or display name; unknown is an error."""
        if name in self._dims or name in self._measures:
            return name
        if name in self._aliases:
            return self._aliases[name]
        if name.lower() in self._aliases:
            return self._aliases[name.lower()]
        raise ValueError(f"unknown field {name!r}")

    def is_measure(self, name: str) -> bool:
        try:
            return self.canonical(name) in self._measures
        except ValueError:
            return False

    def measure(self, name: str) -> Measure:
        return self._measures[self.canonical(name)]

    def dimension(self, name: str) -> Dimension:
        return self._dims[self.canonical(name)]

    def _closure(self, name: str, path: tuple[str, ...]) -> list[str]:
        """Measures ``name`` depends on, dependencies first; cycles are errors."""
        if name in path:
            raise ValueError(f"measure cycle: {' -> '.join((*path, name))}")
        out: list[str] = []
        for used in self._measures[name].uses:
            for dep in self._closure(used, (*path, name)):
                if dep not in out:
                    out.append(dep)
        out.append(name)
        return out

    def _names_in(self, sql: str | None, context: str) -> set[str]:
        """Dimension names an expression reads; reading a measure is refused."""
        dims = set()
        for ident in referenced_names(sql):
            if ident in self._measures or self._aliases.get(ident) in self._measures:
                raise ValueError(f"measure {ident!r} cannot be used in a {context}")
            if ident in self._dims:
                dims.add(ident)
            elif ident in self._aliases and self._aliases[ident] in self._dims:
                dims.add(self._aliases[ident])
        return dims

    # -- planning ----------------------------------------------------------

    def _needed_joins(self, sqls: Iterable[str | None]) -> list[Join]:
        text = " ".join(s for s in sqls if s)
        names = {j.name for j in self.joins if re.search(rf"\b{re.escape(j.name)}\s*\.", text)}
        changed = True
        while changed:
            changed = False
            for j in self.joins:
                if j.name in names and j.on:
                    for other in self.joins:
                        if other.name not in names and re.search(
                            rf"\b{re.escape(other.name)}\s*\.", j.on
                        ):
                            names.add(other.name)
                            changed = True
        return [j for j in self.joins if j.name in names]

    def joined(self, joins: Sequence[Join] | None = None) -> DataFrame:
        """The source with the given lookups (all by default) joined."""
        df = self.source
        for j in self.joins if joins is None else joins:
            lookup = j.table.alias(j.name)
            if j.using:
                df = df.join(lookup, on=list(j.using), how=j.how)
            else:
                df = df.join(lookup, on=F.expr(j.on), how=j.how)
        return df

    def _late_dimensions(self, groups: list[tuple[str, str | None]]) -> dict[str, str]:
        """Requested dimensions that are functions of another requested one.

        They add no groups, so they are computed after aggregation from
        their parent's value instead of widening the shuffle key. Returned in
        the order they can be computed, parents first.
        """
        plain = [n for n, e in groups if e is None]
        candidates = [
            n for n in plain
            if self._dims[n].derived_from and self._dims[n].derived_from[0] in plain
        ]
        late: dict[str, str] = {}
        progress = True
        while progress:
            progress = False
            for n in candidates:
                parent, expr = self._dims[n].derived_from
                if n not in late and (parent not in candidates or parent in late):
                    late[n] = expr
                    progress = True
        return late

    def _resolve_group(self, spec: GroupSpec) -> tuple[str, str | None]:
        """(output name, expression over dimensions or None for a plain dimension)."""
        if isinstance(spec, tuple):
            alias, expr = spec
            return alias, expr
        if _AGGREGATE_CALL.match(spec):
            raise ValueError(f"{spec!r}: a measure or aggregate cannot be a grouping key")
        name = self.canonical(spec)
        if name in self._measures:
            raise ValueError(f"measure {spec!r} cannot be a grouping key")
        return name, None

    def _resolve_measure(self, spec: MeasureSpec) -> tuple[str, str]:
        """(output name, measure name)."""
        alias, ref = spec if isinstance(spec, tuple) else (None, spec)
        if _AGGREGATE_CALL.match(ref):
            raise ValueError(
                f"{ref!r}: aggregating a measure is not allowed; ask for the measure itself"
            )
        name = self.canonical(ref)
        if name not in self._measures:
            raise ValueError(f"{ref!r} is a dimension, not a measure")
        return alias or name, name

    def query(
        self,
        dimensions: Sequence[GroupSpec] = (),
        measures: Sequence[MeasureSpec] = (),
        where: str | None = None,
        derived: dict[str, str] | None = None,
        order_by: Sequence[str | tuple[str, str]] = (),
        metadata: bool = True,
        grouping: str | None = None,
        level_column: str | None = None,
        small_groups: bool = False,
    ) -> DataFrame:
        """Measures at the grain of ``dimensions``.

        ``dimensions`` are field names or (alias, SQL over dimensions);
        ``measures`` are names or (alias, name); ``where`` filters dimensions
        before aggregation; ``derived`` adds columns computed from the grouped
        dimensions; ``order_by`` sorts by output names, ``(name, 'desc')`` for
        descending. With no dimensions the result is one grand-total row.

        ``grouping='cube'`` or ``'rollup'`` adds subtotal rows in the same pass;
        each measure is evaluated from the rows at the subtotal's own grain.
        ``level_column`` then names a ``grouping_id()`` column that tells a
        subtotal from a NULL dimension value.

        ``small_groups`` says that the grain is so fine that most groups hold few
        rows. The result is the same, but several distinct counts need less shuffling.
        """
        groups = [self._resolve_group(g) for g in dimensions]
        outs = [self._resolve_measure(m) for m in measures]
        if not outs and not groups:
            raise ValueError("a query needs at least one dimension or measure")
        late = self._late_dimensions(groups) if grouping is None else {}
        key_groups = [(n, e) for n, e in groups if n not in late]

        needed_dims: set[str] = set()
        for name, expr in key_groups:
            if expr is None:
                needed_dims.add(name)
            else:
                needed_dims |= self._names_in(expr, "grouping expression")
        needed_dims |= self._names_in(where, "filter")
        group_names = {name for name, _ in groups}
        for expr in (derived or {}).values():
            for ident in referenced_names(expr):
                if self.is_measure(ident) and ident not in group_names:
                    raise ValueError(f"measure {ident!r} cannot be referenced bare")
        order: list[str] = []
        for _, mname in outs:
            for dep in self._closure(mname, ()):
                if dep not in order:
                    order.append(dep)
        base: list[Measure] = []
        composed: list[Measure] = []
        for mname in order:
            m = self._measures[mname]
            if m.is_composed:
                base.extend(p for p in m.parts if p.name not in {b.name for b in base})
                composed.append(m)
            else:
                base.append(m)

        dims = [self._dims[n] for n in sorted(needed_dims)]
        joins = self._needed_joins(
            [d.expr for d in dims] + [m.input for m in base] + [m.where for m in base]
        )
        joined = self.joined(joins)

        inputs: dict[str, str] = {}
        filters: dict[str, str] = {}
        cols: list[Column] = [F.expr(d.expr).alias(d.name) for d in dims]
        for m in base:
            if m.input != "1" and m.input not in inputs:
                inputs[m.input] = f"__in{len(inputs)}"
                cols.append(F.expr(m.input).alias(inputs[m.input]))
            if m.where and m.where not in filters:
                filters[m.where] = f"__flt{len(filters)}"
                cols.append(F.expr(m.where).alias(filters[m.where]))
        # Synonyms used inside expressions become columns beside their dimension.
        taken = {d.name.lower() for d in dims}
        for ident in set().union(*map(referenced_names, [where, *(e for _, e in key_groups)])):
            if self._aliases.get(ident) in needed_dims and ident.lower() not in taken:
                taken.add(ident.lower())
                cols.append(F.expr(self._dims[self._aliases[ident]].expr).alias(ident))
        rows = joined.select(*cols)
        if where:
            self._check_filter(rows, where, taken)
            rows = rows.filter(F.expr(where))

        group_cols = [F.col(n) if e is None else F.expr(e).alias(n) for n, e in key_groups]
        aggs = [
            F.expr(
                m.aggregate_sql(
                    None if m.input == "1" else inputs[m.input],
                    filters.get(m.where) if m.where else None,
                )
            ).alias(m.name)
            for m in base
        ]
        if grouping not in (None, "cube", "rollup"):
            raise ValueError(f"unknown grouping {grouping!r}")
        if level_column and group_cols:
            aggs.append(F.grouping_id().cast("int").alias(level_column))
        distinct = [m for m in base if m.distinct]
        if grouping is None and len(distinct) >= 2 and all(m.agg == "count" for m in distinct):
            private = sorted({*inputs.values(), *filters.values()})
            keyed = rows.select(*group_cols, *private)
            names = [n for n, _ in key_groups]
            if small_groups and names:
                keyed = keyed.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *names)
            # Passes of their own would each join the lookups that the grain reads.
            one_pass = small_groups or self._needed_joins([d.expr for d in dims])
            aggregate = _aggregate_in_one_pass if one_pass else _aggregate_by_key
            result = aggregate(keyed, names, base, inputs, filters, aggs)
        elif not aggs:
            result = rows.select(*group_cols).distinct()
        elif not group_cols:
            result = rows.agg(*aggs)
        elif grouping == "cube":
            result = rows.cube(*group_cols).agg(*aggs)
        elif grouping == "rollup":
            result = rows.rollup(*group_cols).agg(*aggs)
        else:
            result = rows.groupBy(*group_cols).agg(*aggs)
        for name, expr in late.items():
            result = result.withColumn(name, F.expr(expr))

        for m in composed:
            result = result.withColumn(m.name, F.expr(m.expr))
        for m in [*base, *composed]:
            if m.dtype:
                result = result.withColumn(m.name, F.col(m.name).cast(m.dtype))
        if derived:
            result = result.withColumns({k: F.expr(v) for k, v in derived.items()})

        final: list[Column] = []
        for name, _ in groups:
            final.append(F.col(name))
        if level_column and group_cols:
            final.append(F.col(level_column))
        for name in derived or {}:
            final.append(F.col(name))
        for alias, mname in outs:
            col = F.col(mname)
            meta = self._meta(self._measures[mname]) if metadata else None
            final.append(col.alias(alias, metadata=meta) if meta else col.alias(alias))
        result = result.select(*final)
        if metadata:
            dim_meta = {n: self._meta(self._dims[n]) for n, e in groups if e is None}
            result = result.select(
                *[
                    F.col(c).alias(c, metadata=dim_meta[c]) if dim_meta.get(c) else F.col(c)
                    for c in result.columns
                ]
            )
        if order_by:
            result = result.orderBy(*[_sort_col(o) for o in order_by])
        return result

    @staticmethod
    def _check_filter(rows: DataFrame, where: str, fields: set[str]) -> None:
        """Refuse a filter that reads anything but declared dimensions.

        Spark would look for other names in the columns below the dimensions, so
        the filter is first resolved over an empty table that has none.
        """
        schema = StructType([f for f in rows.schema if f.name.lower() in fields])
        try:
            _ = rows.sparkSession.createDataFrame([], schema).filter(F.expr(where)).schema
        except AnalysisException as error:
            raise ValueError(f"filter {where!r} reads an unknown field: {error}") from error

    @staticmethod
    def _meta(f: Dimension | Measure) -> dict:
        meta: dict = {}
        if f.display_name:
            meta["display_name"] = f.display_name
        if f.synonyms:
            meta["synonyms"] = list(f.synonyms)
        if isinstance(f, Measure):
            if f.format:
                meta["format"] = f.format
            if f.additive is not None:
                meta["additive"] = f.additive
            meta["measure"] = True
        if f.description:
            meta["description"] = f.description
        return meta

    def describe(self) -> DataFrame:
        """The model's fields as rows: name, kind, display name, format,
        synonyms, additivity and definition (for catalogs and tools)."""
        rows = [
            ("dimension", d.name, d.display_name, None, list(d.synonyms), None, d.expr)
            for d in self.dimensions
        ]
        for m in self.measures:
            if m.is_composed:
                definition = m.expr
            else:
                definition = m.aggregate_sql(None if m.input == "1" else m.input, None)
                definition = definition.replace("`", "")
                if m.where:
                    definition += f" FILTER (WHERE {m.where})"
            additive = None if m.additive is None else str(m.additive).lower()
            rows.append(
                ("measure", m.name, m.display_name, m.format, list(m.synonyms), additive, definition)
            )
        schema = (
            "kind string, name string, display_name string, format string, "
            "synonyms array<string>, additive string, definition string"
        )
        return self.source.sparkSession.createDataFrame(rows, schema)

    # -- checks --------------------------------------------------------------

    def lookup_key_report(self) -> DataFrame | None:
        """Per USING lookup: rows, NULL keys and repeated keys (an opt-in check)."""
        parts = []
        for j in self.joins:
            if not j.using:
                continue
            keys = list(j.using)
            per_key = j.table.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
            null_key = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(
                keys[0]
            ).isNull()
            parts.append(
                per_key.agg(
                    F.sum("n").alias("total_rows"),
                    F.coalesce(F.sum(F.when(null_key, F.col("n"))), F.lit(0)).alias("null_keys"),
                    F.count_if(~null_key & (F.col("n") > 1)).alias("repeated_keys"),
                ).select(F.lit(j.name).alias("join_name"), "*")
            )
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def assert_unique_lookups(self) -> None:
        """Raise when a lookup has repeated keys, which would inflate joined sums."""
        report = self.lookup_key_report()
        if report is None:
            return
        bad = report.filter(F.col("repeated_keys") > 0).collect()
        if bad:
            raise ValueError(f"lookups with repeated keys: {[r.join_name for r in bad]}")


def _aggregate_by_key(
    rows: DataFrame,
    names: list[str],
    base: list[Measure],
    inputs: dict[str, str],
    filters: dict[str, str],
    plain_aggs: list[Column],
) -> DataFrame:
    """Aggregate several exact distinct counts without one row copy per count.

    Distinct counts over the same column share one pass: it groups by (grain,
    key), keeps in one number which measures' filters any row of the key passed,
    and counts keys per grain. Additive measures have a pass of their own, as
    their sums would otherwise be held once per key. A task so holds little more
    than the keys it reads. The passes meet in one row per grain. Results and
    types equal the one-stage plan.
    """
    result_types = {f.name: f.dataType for f in rows.groupBy(*names).agg(*plain_aggs).schema}
    distinct = [m for m in base if m.distinct]
    plain = [agg for m, agg in zip(base, plain_aggs) if not m.distinct]
    passes = [rows.groupBy(*names).agg(*plain)] if plain else []
    for key in dict.fromkeys(inputs[m.input] for m in distinct):
        counted = [m for m in distinct if inputs[m.input] == key]
        tests = list(dict.fromkeys(filters[m.where] for m in counted if m.where))
        passed = sum((F.when(F.col(t), 1 << i).otherwise(0) for i, t in enumerate(tests)), F.lit(0))
        keys = rows.select(*names, key, passed.cast("bigint").alias("__passed")).groupBy(*names, key)
        keys = keys.agg(F.bit_or("__passed").alias("__passed")) if tests else keys.agg(F.lit(0).alias("__passed"))
        counts = []
        for m in counted:
            count = F.count(key)
            if m.where:
                bit = F.col("__passed").bitwiseAND(1 << tests.index(filters[m.where])) != 0
                count = F.count(F.when(bit, F.col(key)))
            counts.append(count.alias(m.name))
        passes.append(keys.groupBy(*names).agg(*counts))
    together = passes[0]
    for more in passes[1:]:
        together = together.unionByName(more, allowMissingColumns=True)
    # Each measure comes from one pass, so its only value is the greatest.
    return together.groupBy(*names).agg(
        *[F.max(m.name).cast(result_types[m.name]).alias(m.name) for m in base]
    )


def _aggregate_in_one_pass(
    rows: DataFrame,
    names: list[str],
    base: list[Measure],
    inputs: dict[str, str],
    filters: dict[str, str],
    plain_aggs: list[Column],
) -> DataFrame:
    """Like ``_aggregate_by_key``, reading the rows once.

    Rows are copied once per distinct column (a "branch"), grouped by (grain,
    branch, key) with each key's filters, and keys are counted per grain. Rows
    that already lie together by grain are not shuffled again.
    """
    result_types = {f.name: f.dataType for f in rows.groupBy(*names).agg(*plain_aggs).schema}
    distinct = [m for m in base if m.distinct]
    plain = [m for m in base if not m.distinct]
    key_order: list[str] = []
    for m in distinct:
        if inputs[m.input] not in key_order:
            key_order.append(inputs[m.input])
    key_order.sort(key=lambda k: -sum(1 for m in distinct if inputs[m.input] == k))
    branch_of = {k: i for i, k in enumerate(key_order)}

    pre = rows
    if len(key_order) > 1:
        pre = pre.withColumn("__b", F.explode(F.array(*[F.lit(i) for i in range(len(key_order))])))
    else:
        pre = pre.withColumn("__b", F.lit(0))
    keys = [F.when(F.col("__b") == i, F.col(k)).alias(f"__k{i}") for i, k in enumerate(key_order)]

    def first_branch(cond: str | None) -> str:
        return "__b = 0" + (f" AND `{cond}`" if cond else "")

    stage1: list[Column] = []
    stage2: list[Column] = []
    for j, m in enumerate(plain):
        arg = "1" if m.input == "1" else f"`{inputs[m.input]}`"
        where = first_branch(filters.get(m.where) if m.where else None)
        rtype = result_types[m.name]
        if m.agg == "avg":
            stage1.append(F.expr(f"sum({arg}) FILTER (WHERE {where})").alias(f"__p{j}s"))
            stage1.append(F.expr(f"count({arg}) FILTER (WHERE {where})").alias(f"__p{j}c"))
            total = F.sum(f"__p{j}s") / F.nullif(F.sum(f"__p{j}c"), F.lit(0))
            stage2.append(total.cast(rtype).alias(m.name))
            continue
        stage1.append(F.expr(f"{m.agg}({arg}) FILTER (WHERE {where})").alias(f"__p{j}"))
        if m.agg == "sum":
            stage2.append(F.sum(f"__p{j}").cast(rtype).alias(m.name))
        elif m.agg == "count":
            stage2.append(F.coalesce(F.sum(f"__p{j}"), F.lit(0)).cast(rtype).alias(m.name))
        else:
            stage2.append(getattr(F, m.agg)(f"__p{j}").cast(rtype).alias(m.name))
    for j, m in enumerate(distinct):
        k = f"__k{branch_of[inputs[m.input]]}"
        if m.where:
            stage1.append(F.max(F.col(filters[m.where])).alias(f"__f{j}"))
            stage2.append(F.count_if(F.col(k).isNotNull() & F.col(f"__f{j}")).alias(m.name))
        else:
            stage2.append(F.count(F.col(k)).alias(m.name))
    per_key = pre.groupBy(*names, "__b", *keys).agg(*stage1) if stage1 else (
        pre.select(*names, "__b", *keys).distinct()
    )
    return per_key.groupBy(*names).agg(*stage2)


def _sort_col(spec: str | tuple[str, str]) -> Column:
    if isinstance(spec, tuple):
        name, direction = spec
        c = F.col(name)
        return c.desc_nulls_last() if direction.lower() == "desc" else c.asc_nulls_last()
    return F.col(spec).asc_nulls_last()
