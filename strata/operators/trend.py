"""The size of the keyed tables after every round or day of merging, from one ordered pass.

Every element version has an interval in which it is the current one. Where
it begins, its tier and category enter the table, and those of the version
before leave it. The numbers of entering and leaving entities are summed for
each period and value before anything is ordered, so a running count needs
one small row for each value and period, however many entities share it. A
value counts while its running count is above zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.numeric import round_ratio
from strata.functions.text import group_key
from strata.operators import history, merge
from strata.operators.flatten import explode_all_children
from strata.session import cut_lineage
from strata.spec import CHILD_KINDS

FIGURES = ["total_entities", "total_powers", "total_gadgets", "total_categories", "total_tiers"]
# What the figures need of a page: no descriptions, and of the children only their ids.
TREND_DDL = (
    "struct<list: array<struct<id: bigint, name: string, rarity: struct<name: string>, class: struct<name: string>, "
    "starPowers: array<struct<id: bigint>>, gadgets: array<struct<id: bigint>>>>>"
)


def _steps(rows: DataFrame, **figures: Column) -> DataFrame:
    """One row per period: by how much each figure changes in it; figures that aren't named don't."""
    zero = F.lit(0).cast("long")
    return rows.groupBy("period").agg(*[F.sum(figures.get(f, zero)).cast("long").alias(f) for f in FIGURES])


def _value_steps(versions: DataFrame) -> DataFrame:
    """How the numbers of distinct tiers and categories change in each period."""
    def move(dim: str, value: Column, by: int) -> Column:
        return F.struct(F.lit(dim).alias("dim"), value.alias("value"), F.lit(by).alias("by"))

    moves = [m for dim in ("tier", "category") for m in (move(dim, F.col(dim), 1), move(dim, F.col("_before")[dim], -1))]
    raw = (
        versions.select("period", F.inline(F.array(*moves))).where(F.col("value").isNotNull())
        .groupBy("period", "dim", "value").agg(F.sum("by").alias("by"))
    )
    folded = raw.groupBy("period", "dim", group_key("value").alias("key")).agg(F.sum("by").alias("by"))
    now = F.sum("by").over(Window.partitionBy("dim", "key").orderBy(F.asc_nulls_first("period")))
    step = (now > 0).cast("int") - (now - F.col("by") > 0).cast("int")
    steps = folded.withColumn("step", step)
    return _steps(
        steps,
        total_tiers=F.when(F.col("dim") == "tier", F.col("step")).otherwise(0),
        total_categories=F.when(F.col("dim") == "category", F.col("step")).otherwise(0),
    )


def _child_steps(elements: DataFrame, children: dict[str, DataFrame], period: Column) -> DataFrame:
    """How many children are new in each period: those whose id no stored row and no earlier snapshot has."""
    first = (
        explode_all_children(elements, ["snapshot_id", "extracted_at"])
        .groupBy("kind", F.coalesce(F.col("c")["id"], F.lit(0)).alias("id"))
        .agg(F.min(F.struct("extracted_at", "snapshot_id")).alias("_first"))
        .select("kind", "id", "_first.*").withColumn("period", period)
    )
    one = {kind: F.when(F.col("kind") == kind, 1).otherwise(0) for kind in CHILD_KINDS}
    if children:
        stored = None
        for kind, table in children.items():
            rows = table.select(F.lit(kind).alias("kind"), "id")
            stored = rows if stored is None else stored.unionByName(rows)
        first = first.join(stored, ["kind", "id"], "left_anti").select("kind", "period").unionByName(
            stored.select("kind", F.lit(None).cast(first.schema["period"].dataType).alias("period"))
        )
    return _steps(first, total_powers=one["power"], total_gadgets=one["gadget"])


def figures_over_time(
    entities: DataFrame | None, children: dict[str, DataFrame], elements: DataFrame, periods: DataFrame, period: Column
) -> DataFrame:
    """The table sizes and distinct dimensions after each row of ``periods``.

    ``elements`` are accepted element rows, merged in the order of
    (extracted_at, snapshot_id) into the stored tables (None and {}: empty
    ones). ``period`` makes a period of those two columns, in the same order;
    ``periods`` has one column ``period``, each once.
    """
    w = Window.partitionBy("id").orderBy("_src", "extracted_at", "snapshot_id")
    versions = merge.flag_versions(entities, elements).select(
        F.when(F.col("_src") == 1, period).alias("period"),
        "tier", "category", "changed", "_src",
        F.lag(F.struct("tier", "category")).over(w).alias("_before"),
    ).where(F.col("changed") | (F.col("_src") == 0))
    versions = cut_lineage(versions, "versions")
    steps = (
        _steps(versions, total_entities=F.col("_before").isNull().cast("int"))
        .unionByName(_value_steps(versions))
        .unionByName(_child_steps(elements, children, period))
        .unionByName(periods.select("period", *[F.lit(0).cast("long").alias(f) for f in FIGURES]))
        .groupBy("period").agg(*[F.sum(f).alias(f) for f in FIGURES])
    )
    # One small row per period.
    so_far = Window.orderBy(F.asc_nulls_first("period")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return steps.select("period", *[F.sum(f).over(so_far).alias(f) for f in FIGURES]).join(periods, "period", "left_semi")


def daily_figures(docs: DataFrame) -> DataFrame:
    """The dashboard's figures after each day with an accepted snapshot, from empty tables on."""
    flagged = cut_lineage(history.flagged_elements(docs, ddl=TREND_DDL), "elements")
    verdicts = history.verdicts_of(flagged)
    elements = history.collapse_copies(history.accepted_of(flagged, verdicts))
    day = F.to_date("extracted_at")
    days = flagged.join(verdicts.where("loadable"), "snapshot_id", "left_semi").select(day.alias("period")).distinct()
    found = figures_over_time(None, {}, elements, days, day)
    return found.select(
        F.col("period").alias("day"),
        *FIGURES,
        round_ratio(F.col("total_powers"), F.col("total_entities"), 2).alias("avg_powers"),
        round_ratio(F.col("total_gadgets"), F.col("total_entities"), 2).alias("avg_gadgets"),
    )
