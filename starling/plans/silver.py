"""Silver cleaning: newest version per key, value rules, exact types, foreign keys.

The order of the steps is part of the meaning: the newest version of a key is
chosen first, and only that survivor is tested, so a key whose newest version
breaks a rule disappears even when an older version was valid. Foreign keys
are checked against the parents' *clean* outputs, so drops cascade from
customers to orders to order lines to returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.functions.scalars import fold_text, line_total, parse_date, to_money
from starling.operators.dedup import latest_per_key
from starling.operators.filters import positive
from starling.operators.keys import DEFAULT_BROADCAST_KEYS, foreign_key_filter
from starling.plans.spec import SPECS, ForeignKey, TableSpec


def rules_pass(spec: TableSpec) -> Column:
    """True when a row passes the table's value rules, tested on stored values."""
    cond = positive(spec.positive)
    if spec.status:
        cond = cond & F.coalesce(fold_text(spec.status).isin(list(spec.allowed_status)), F.lit(False))
    return cond


def first_failed_rule(spec: TableSpec) -> Column:
    """``'rule:<column>'`` for the first value rule a row fails, NULL when it passes."""
    out = None
    for c in spec.positive:
        failed = ~positive([c])
        out = F.when(failed, F.lit(f"rule:{c}")) if out is None else out.when(failed, F.lit(f"rule:{c}"))
    if spec.status:
        failed = ~F.coalesce(fold_text(spec.status).isin(list(spec.allowed_status)), F.lit(False))
        label = F.lit(f"rule:{spec.status}")
        out = F.when(failed, label) if out is None else out.when(failed, label)
    return out if out is not None else F.lit(None).cast("string")


def apply_types(spec: TableSpec, df: DataFrame, strict: bool = True) -> DataFrame:
    """Normalise status text, cast money and dates, and add the line total, in one projection."""
    changes: dict[str, Column] = {}
    if spec.status:
        changes[spec.status] = fold_text(spec.status)
    for c in spec.money:
        changes[c] = to_money(c, strict)
    for c in spec.dates:
        changes[c] = parse_date(c, strict)
    cols = [changes[c].alias(c) if c in changes else F.col(c) for c in df.columns]
    if spec.line_total:
        cols.append(line_total(F.col("qty"), changes.get("price", F.col("price")), strict).alias("total_price"))
    return df.select(*cols) if changes or spec.line_total else df


def validated(spec: TableSpec, raw: DataFrame, strict: bool = True, deduplicated: bool = False) -> DataFrame:
    """Newest version per key that passes the value rules, with exact types.

    ``deduplicated`` says the rows already hold one newest version per key.
    """
    latest = raw if deduplicated else latest_per_key(raw, spec.key)
    if spec.rule_columns:
        latest = latest.filter(rules_pass(spec))
    return apply_types(spec, latest, strict)


def key_checks(spec: TableSpec) -> list[ForeignKey]:
    """A table's key checks in the order they run: those against bounded parents first."""
    return sorted(spec.foreign_keys, key=lambda fk: not SPECS[fk.parent].bounded)


def clean(
    spec: TableSpec,
    raw: DataFrame,
    parents: dict[str, DataFrame] | None = None,
    strict: bool = True,
    broadcast_max_keys: int = DEFAULT_BROADCAST_KEYS,
    deduplicated: bool = False,
) -> DataFrame:
    """The silver table of one entity from its bronze or raw rows.

    ``parents`` maps each parent entity to its silver DataFrame. Key checks
    against a bounded parent (the catalogue) come first and broadcast its key
    set behind a size check, which keeps the child partitioned on its other
    keys; the checks commute, so the result is the same in any order.
    """
    parents = parents or {}
    df = validated(spec, raw, strict, deduplicated)
    for fk in key_checks(spec):
        if fk.parent not in parents:
            raise ValueError(f"{spec.entity}: parent table {fk.parent} is required for the key check on {fk.column}")
        limit = broadcast_max_keys if SPECS[fk.parent].bounded else None
        df = foreign_key_filter(df, parents[fk.parent], fk.column, fk.parent_column, broadcast_max_keys=limit)
    return df


def clean_all(raw: dict[str, DataFrame], strict: bool = True) -> dict[str, DataFrame]:
    """All seven silver DataFrames, each checked against its parents' silver output."""
    out: dict[str, DataFrame] = {}
    for entity, spec in SPECS.items():
        out[entity] = clean(spec, raw[entity], {p: out[p] for p in spec.parents}, strict)
    return out


def annotate(spec: TableSpec, raw: DataFrame, parents: dict[str, DataFrame] | None = None,
             broadcast_max_keys: int = DEFAULT_BROADCAST_KEYS) -> DataFrame:
    """Newest version per key, tagged with what the silver build would do to it.

    Adds ``_rule`` (the first value rule it fails, else NULL) and, for the
    i-th key check in declared order, ``_has{i}`` (the parent has the key; a
    NULL key has no parent). The quarantine, orphan and audit reports are
    aggregates over this one frame. A bounded parent's key set is broadcast
    behind the same size check as in ``clean``.
    """
    parents = parents or {}
    df = latest_per_key(raw, spec.key).withColumn("_rule", first_failed_rule(spec))
    for i, fk in enumerate(spec.foreign_keys):
        keys = parents[fk.parent].select(F.col(fk.parent_column).alias(f"_pk{i}")).where(F.col(f"_pk{i}").isNotNull())
        if SPECS[fk.parent].bounded and keys.distinct().count() <= broadcast_max_keys:
            keys = F.broadcast(keys.distinct())
        else:
            # Keys alone take so few shuffled bytes that Spark would merge their partitions until one task sorts
            # many millions of them. It leaves a given number of partitions as it is.
            keys = keys.repartition(int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")), f"_pk{i}").distinct()
        keys = keys.withColumn(f"_has{i}", F.lit(True))
        df = df.join(keys, df[fk.column] == keys[f"_pk{i}"], "left").drop(f"_pk{i}")
        df = df.withColumn(f"_has{i}", F.coalesce(F.col(f"_has{i}"), F.lit(False)))
    return df


def passes_key_checks(spec: TableSpec, upto: int | None = None) -> Column:
    """True when the first ``upto`` key checks (all by default) found a parent."""
    n = len(spec.foreign_keys) if upto is None else upto
    cond = F.lit(True)
    for i in range(n):
        cond = cond & F.col(f"_has{i}")
    return cond


def first_failed_check(spec: TableSpec) -> Column:
    """``'rule:<col>'`` or ``'fk:<col>'`` for the first check an annotated row fails, NULL when kept."""
    out = F.when(F.col("_rule").isNotNull(), F.col("_rule"))
    for i, fk in enumerate(spec.foreign_keys):
        out = out.when(~F.col(f"_has{i}"), F.lit(f"fk:{fk.column}"))
    return out
