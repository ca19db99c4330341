"""Semantic layer: measures evaluated by any dimension attribute over a star.

A :class:`StarModel` names a fact table, its dimensions, the relationships from
fact columns to dimension keys, and the measures. :func:`star_query` answers a
query in the way a semantic model does: filters on a dimension restrict the
fact rows it reaches (never the reverse), grouping attributes are reached over
the active relationship with a left join so unmatched fact rows fall into a
blank (NULL) member and totals still hold, and groups whose measures are all
blank are left out.

Plan shape: the fact is first filtered by semi joins, then aggregated to the
grain of the foreign keys the query needs (partial aggregation runs on every
map task), and only that aggregate is joined to the dimensions and aggregated
again by the requested attributes. Sums and counts split exactly over such
two-level grouping, so the result is the same as joining first, but joins see
one row per distinct key combination instead of one per fact row, and a hot
key becomes a single row before any join. Only the dimensions a query names
are joined.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.grouping import aggregate_by_each
from starloom.operators.joins import drop_matching, keep_matching, lookup_join


@dataclass(frozen=True)
class Measure:
    """A named additive aggregate over one fact column (or a row count when ``column`` is None).

    ``output`` is the result column name; ``result_type`` fixes the result's
    type so that two-level aggregation gives the same type as a direct sum.
    """

    name: str
    column: str | None
    output: str
    result_type: str
    format_string: str | None = None
    description: str | None = None

    def partial(self) -> Column:
        if self.column is None:
            return F.count(F.lit(1))
        return F.sum(F.col(self.column))

    def final(self, partial: Column) -> Column:
        return F.sum(partial).cast(self.result_type)


@dataclass(frozen=True)
class Relationship:
    """Fact column -> dimension key column. Inactive edges are never followed."""

    from_column: str
    dimension: str
    to_column: str
    active: bool = True


@dataclass(frozen=True)
class Attribute:
    """A column of a dimension, optionally renamed in the output."""

    dimension: str
    column: str
    output: str | None = None

    @property
    def name(self) -> str:
        return self.output or self.column


@dataclass(frozen=True)
class DimensionFilter:
    """Keep fact rows whose related ``dimension`` row satisfies ``predicate``.

    With ``include_blank`` the blank member passes too: fact rows whose key is
    NULL or reaches no dimension row are kept, as a filter that accepts the
    blank member does in a semantic model.
    """

    dimension: str
    predicate: Column
    include_blank: bool = False


@dataclass
class StarModel:
    fact: DataFrame
    dimensions: dict[str, DataFrame]
    relationships: list[Relationship]
    measures: dict[str, Measure] = field(default_factory=dict)

    def using(self, from_column: str) -> "StarModel":
        """This model with the relationship of ``from_column`` active, and others to its dimension inactive."""
        dimension = next(r.dimension for r in self.relationships if r.from_column == from_column)
        return replace(self, relationships=[
            replace(r, active=r.from_column == from_column) if r.dimension == dimension else r
            for r in self.relationships])

    def relationship(self, dimension: str) -> Relationship:
        """The single active relationship reaching ``dimension``."""
        active = [r for r in self.relationships if r.dimension == dimension and r.active]
        if len(active) != 1:
            raise ValueError(f"{len(active)} active relationships reach {dimension!r}; need exactly 1")
        return active[0]

    def attribute(self, name: str) -> Attribute:
        """Resolve ``Dimension.column`` or a column name found in exactly one dimension."""
        if "." in name:
            dim, column = name.split(".", 1)
            if column not in self.dimensions[dim].columns:
                raise KeyError(f"{dim} has no column {column!r}")
            return Attribute(dim, column)
        owners = [d for d, df in self.dimensions.items() if name in df.columns]
        if len(owners) != 1:
            raise KeyError(f"attribute {name!r} is in {len(owners)} dimensions; qualify it")
        return Attribute(owners[0], name)


def _attributes(model: StarModel, by: Sequence[Attribute | str]) -> list[Attribute]:
    attrs = [a if isinstance(a, Attribute) else model.attribute(a) for a in by]
    names = [a.name for a in attrs]
    if len(set(names)) != len(names):
        raise ValueError(f"duplicate output names in {names}")
    return attrs


def filtered_fact(model: StarModel, filters: Sequence[DimensionFilter] = ()) -> DataFrame:
    """Fact rows that reach a dimension row satisfying every filter (semi joins)."""
    fact = model.fact
    for flt in filters:
        rel = model.relationship(flt.dimension)
        dim = model.dimensions[flt.dimension]
        if not flt.include_blank:
            members = dim.where(flt.predicate).select(F.col(rel.to_column).alias(rel.from_column))
            # The range of the passing keys reaches the fact's scan, which then skips files outside it.
            low, high = members.agg(F.min(rel.from_column), F.max(rel.from_column)).first()
            fact = keep_matching(fact.where(F.col(rel.from_column).between(low, high)), members, [rel.from_column])
            continue
        # Drop only rows whose key has no passing dimension row; NULL and
        # unmatched keys have no dimension row at all, so they stay.
        keys = dim.select(F.col(rel.to_column).alias(rel.from_column))
        passing = dim.where(F.coalesce(flt.predicate, F.lit(False))).select(
            F.col(rel.to_column).alias(rel.from_column))
        fact = drop_matching(fact, keys.join(passing, [rel.from_column], "left_anti"),
                             [rel.from_column])
    return fact


def star_query(model: StarModel, measures: Sequence[Measure | str],
               by: Sequence[Attribute | str] = (),
               filters: Sequence[DimensionFilter] = (),
               keep_blank_groups: bool = False) -> DataFrame:
    """Evaluate ``measures`` grouped by dimension attributes ``by`` under ``filters``.

    With no ``by`` the result is one grand-total row. Otherwise there is one
    row per attribute combination present, NULL being a member of its own,
    and combinations whose summed measures are all NULL are omitted unless
    ``keep_blank_groups`` (a row count alone never makes a group non-blank).
    """
    measures = [m if isinstance(m, Measure) else model.measures[m] for m in measures]
    attrs = _attributes(model, by)
    fact = filtered_fact(model, filters)
    partial_names = [f"_starloom_m{i}" for i in range(len(measures))]
    partials = [m.partial().alias(p) for m, p in zip(measures, partial_names)]
    finals = [m.final(F.col(p)).alias(m.output) for m, p in zip(measures, partial_names)]

    if not attrs:
        return fact.agg(*[m.partial().cast(m.result_type).alias(m.output) for m in measures])

    dims: dict[str, list[Attribute]] = {}
    for a in attrs:
        dims.setdefault(a.dimension, []).append(a)
    rels = {d: model.relationship(d) for d in dims}
    fact_keys = sorted({r.from_column for r in rels.values()})

    grain = fact.groupBy(*fact_keys).agg(*partials)
    for dim, dim_attrs in dims.items():
        rel = rels[dim]
        lookup = model.dimensions[dim].select(
            F.col(rel.to_column).alias(rel.from_column),
            *[F.col(a.column).alias(a.name) for a in dim_attrs])
        grain = lookup_join(grain, lookup, [rel.from_column])
    out = grain.groupBy(*[a.name for a in attrs]).agg(*finals)
    summed = [m for m in measures if m.column is not None]
    if summed and not keep_blank_groups:
        any_value = F.lit(False)
        for m in summed:
            any_value = any_value | F.col(m.output).isNotNull()
        out = out.where(any_value)
    return out


def sliced(model: StarModel, measures: Sequence[Measure | str], attributes: Sequence[Attribute]) -> DataFrame:
    """Every measure by each of the attributes on its own: table_name, column_name, member, measure_name, value.

    ``member`` is the attribute's value as text; NULL stands for blank values and
    for fact rows without a dimension row. Slices without a value are left out.

    All slices come from one pass over the fact, which is aggregated by each of
    its keys at once. What is joined to the dimensions is never larger than they are.
    """
    measures = [m if isinstance(m, Measure) else model.measures[m] for m in measures]
    names = [f"_starloom_m{i}" for i in range(len(measures))]
    keys = {d: model.relationship(d) for d in dict.fromkeys(a.dimension for a in attributes)}
    grain = aggregate_by_each(model.fact, list(dict.fromkeys(r.from_column for r in keys.values())),
                              [m.partial().alias(n) for m, n in zip(measures, names)])
    members = blanks = None
    for dimension, rel in keys.items():
        own = [a for a in attributes if a.dimension == dimension]
        values = lambda text: F.array(*[F.struct(F.lit(dimension).alias("table_name"), F.lit(a.name).alias("column_name"),
                                                 text(a).alias("member")) for a in own])
        found = model.dimensions[dimension].select(
            F.lit(rel.from_column).alias("key_column"), F.col(rel.to_column).alias("key_value"),
            values(lambda a: F.col(a.column).cast("string")).alias("_members"))
        members = found if members is None else members.unionByName(found)
        blank = values(lambda a: F.lit(None).cast("string"))
        here = F.col("key_column") == rel.from_column
        blanks = F.when(here, blank) if blanks is None else F.when(here, blank).otherwise(blanks)
    placed = lookup_join(grain, members, ["key_column", "key_value"])
    by_member = (placed.select(F.explode(F.coalesce("_members", blanks)).alias("_m"), *names)
                 .groupBy("_m.table_name", "_m.column_name", "_m.member")
                 .agg(F.array(*[F.struct(F.lit(m.name).alias("measure_name"), m.final(F.col(n)).alias("value"))
                                for m, n in zip(measures, names)]).alias("_values")))
    return (by_member.select("table_name", "column_name", "member", F.explode("_values").alias("_v"))
            .select("table_name", "column_name", "member", "_v.*").where(F.col("value").isNotNull()))
