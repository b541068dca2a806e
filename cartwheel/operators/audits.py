"""Constraint audits: the declared NOT NULL, length, CHECK, key and reference rules as Spark jobs.

Each audit returns ``table_name, rule, violation_count`` with one row per
(table, rule), zero counts included, and can return the offending rows.
Row rules evaluate every rule of a table in one scan; key rules are one
aggregation per key; reference rules are anti-joins.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.schema import ALL_TABLES, TableSpec
from cartwheel.sources.tables import distinct_rows

Tables = Mapping[str, DataFrame]


def _tables(tables) -> dict[str, DataFrame]:
    if isinstance(tables, Mapping):
        return dict(tables)
    return {s.name: tables.table(s.name) for s in ALL_TABLES}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _rule_counts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Violations of each row rule. Copies are removed from the breaking rows only, so valid rows are not shuffled."""
    rules = spec.row_rules()
    names = list(rules)
    df = distinct_rows(df.filter(reduce(or_, (~rule for rule in rules.values()))), spec)
    wide = df.agg(*[F.count_if(~rules[n]).alias(f"c{i}") for i, n in enumerate(names)])
    pairs = [F.struct(F.lit(n).alias("rule"), F.col(f"c{i}").alias("violation_count")) for i, n in enumerate(names)]
    return wide.select(F.explode(F.array(*pairs)).alias("p")).select(
        F.lit(spec.name).alias("table_name"), "p.rule", F.col("p.violation_count").cast("bigint").alias("violation_count")
    )


def check_row_constraints(tables, specs: tuple[TableSpec, ...] = ALL_TABLES) -> DataFrame:
    """Rows breaking each NOT NULL, length and CHECK rule, counting identical repeated rows once."""
    t = _tables(tables)
    return _union([_rule_counts(t[s.name], s) for s in specs if s.name in t])


def row_rule_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The distinct rows breaking at least one row rule, with the names of the rules they break."""
    rules = spec.row_rules()
    broken = F.filter(
        F.array(*[F.when(~rule, F.lit(name)) for name, rule in rules.items()]), lambda x: x.isNotNull()
    )
    return distinct_rows(df, spec).withColumn("broken_rules", broken).filter(F.size("broken_rules") > 0)


def row_violations_total(df: DataFrame, spec: TableSpec) -> int:
    rules = spec.row_rules()
    any_broken = F.lit(False)
    for rule in rules.values():
        any_broken = any_broken | ~rule
    return int(df.agg(F.count_if(any_broken)).first()[0])


def _key_groups(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    present = F.lit(True)
    for c in key:
        present = present & F.col(c).isNotNull()
    return df.filter(present).groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences"))


def check_unique_keys(tables, specs: tuple[TableSpec, ...] = ALL_TABLES) -> DataFrame:
    """Key values held by more than one stored row, per primary or unique key; null parts are ignored."""
    t = _tables(tables)
    frames = []
    for s in specs:
        if s.name not in t:
            continue
        for key in s.keys:
            frames.append(
                _key_groups(t[s.name], key)
                .agg(F.count_if(F.col("occurrences") > 1).cast("bigint").alias("violation_count"))
                .select(F.lit(s.name).alias("table_name"), F.lit("unique:" + ",".join(key)).alias("rule"), "violation_count")
            )
    return _union(frames)


def repeated_keys(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """The repeated values of one key with how many stored rows hold each."""
    return _key_groups(df, key).filter(F.col("occurrences") > 1)


def orphan_rows(child: DataFrame, parent: DataFrame, spec: TableSpec, fk) -> DataFrame:
    """Distinct child rows whose non-null reference finds no parent row."""
    present = F.lit(True)
    for c in fk.columns:
        present = present & F.col(c).isNotNull()
    parent_keys = parent.select(*[F.col(p).alias(c) for c, p in zip(fk.columns, fk.parent_columns)])
    # Anti-join first, then drop copies keyed on (reference, row key): a shuffled
    # anti-join already clusters the child on the reference columns.
    orphans = child.filter(present).join(parent_keys, list(fk.columns), "left_anti")
    key = [*fk.columns, *[c for c in spec.row_key if c not in fk.columns]] if spec.row_key else None
    return distinct_rows(orphans, key=key)


def check_foreign_keys(tables, specs: tuple[TableSpec, ...] = ALL_TABLES) -> DataFrame:
    """Distinct child rows with no parent, per reference; a reference with a null part passes."""
    t = _tables(tables)
    frames = []
    for s in specs:
        if s.name not in t:
            continue
        for fk in s.references:
            if fk.parent not in t:
                continue
            frames.append(
                orphan_rows(t[s.name], t[fk.parent], s, fk)
                .agg(F.count(F.lit(1)).cast("bigint").alias("violation_count"))
                .select(F.lit(s.name).alias("table_name"), F.lit(fk.name).alias("rule"), "violation_count")
            )
    return _union(frames)
