"""Report figures derived from the per-entity statistics.

These are the numbers behind the charts and the text report: rankings,
histograms, scatter points, complete-kit counts, the tier-by-category mean
matrix, label variants and name collisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.numeric import round_ratio
from strata.functions.text import accent_case_key, group_key


def histogram(stats: DataFrame, measure: str) -> DataFrame:
    """(measure, entity_count) for every value of ``measure`` that occurs."""
    return (
        stats.groupBy(measure)
        .agg(F.count(F.lit(1)).alias("entity_count"))
        .orderBy(measure)
    )


def top_k(stats: DataFrame, k: int) -> DataFrame:
    """rank, id, name, total_children of the ``k`` entities with most children.

    The order is total: total_children descending, the case- and
    accent-free name, the raw name, then id; ``orderBy().limit()`` is planned
    as a per-partition top-k (TakeOrderedAndProject), never a global sort.
    """
    keys = [F.desc("total_children"), F.col("_nk"), F.col("name"), F.col("id")]
    top = (
        stats.select("id", "name", "total_children", accent_case_key(F.col("name")).alias("_nk"))
        .orderBy(*keys)
        .limit(k)
    )
    w = Window.orderBy(*keys)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "id", "name", "total_children"
    )


def scatter_points(stats: DataFrame) -> DataFrame:
    """One point per entity: id, name, power_count, gadget_count, total_children."""
    return stats.select("id", "name", "power_count", "gadget_count", "total_children")


def complete_sets(stats: DataFrame, size: int = 2) -> DataFrame:
    """complete_powers and complete_gadgets: entities with exactly ``size`` of a kind."""
    return stats.agg(
        F.count_if(F.col("power_count") == size).cast("long").alias("complete_powers"),
        F.count_if(F.col("gadget_count") == size).cast("long").alias("complete_gadgets"),
    )


def label_pairs(raw: DataFrame, measures: dict[str, str]) -> DataFrame:
    """Regroup per-(tier, category) partial sums by loose tier and category groups.

    Each dimension is grouped on its own and every group gets one label, its
    smallest raw value, so a category keeps the same label under every tier.
    ``raw`` holds one row per raw (tier, category) pair, so the two label
    windows and the regroup run on few rows, in one pass over ``raw``.
    """
    keyed = raw.withColumns({"_tk": group_key(F.col("tier")), "_ck": group_key(F.col("category"))})
    labelled = keyed.withColumns(
        {
            "_tl": F.min("tier").over(Window.partitionBy("_tk")),
            "_cl": F.min("category").over(Window.partitionBy("_ck")),
        }
    )
    g = labelled.groupBy("_tk", "_ck").agg(
        F.first("_tl").alias("tier"),
        F.first("_cl").alias("category"),
        *[F.sum(c).alias(n) for n, c in measures.items()],
    )
    return g.select("tier", "category", *measures)


def mean_by_tier_category(stats: DataFrame) -> DataFrame:
    """tier, category, avg_children (4 decimals) where both are known."""
    known = stats.where(F.col("tier").isNotNull() & F.col("category").isNotNull())
    raw = known.groupBy("tier", "category").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_children").alias("_s")
    )
    g = label_pairs(raw, {"n": "_n", "s": "_s"})
    return g.select(
        "tier", "category", round_ratio(F.col("s"), F.col("n"), 4).alias("avg_children")
    )


def heatmap_pivot(means: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """One row per tier, one column per category (alphabetical); empty cells NULL.

    Without ``categories`` the column labels are discovered with a distinct
    scan of the (small) mean table.
    """
    if categories is None:
        categories = [r["category"] for r in means.select("category").distinct().orderBy("category").collect()]
    return (
        means.groupBy("tier")
        .pivot("category", categories)
        .agg(F.first("avg_children"))
        .orderBy("tier")
    )


def childless(entities: DataFrame, powers: DataFrame, gadgets: DataFrame) -> DataFrame:
    """Entities with neither powers nor gadgets: id, name, tier, category."""
    e = entities.select("id", "name", "tier", "category")
    for kids in (powers, gadgets):
        e = e.join(kids.select(F.col("entity_id").alias("id")), "id", "left_anti")
    return e


def label_variants(entities: DataFrame, col: str = "category") -> DataFrame:
    """Each distinct raw value with its group label, row count and group size."""
    raw = (
        entities.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("entity_count"))
        .withColumn("_key", group_key(F.col(col)))
    )
    w = Window.partitionBy("_key")
    return raw.select(
        F.col(col).alias(f"raw_{col}"),
        F.min(col).over(w).alias("label"),
        "entity_count",
        F.count(F.lit(1)).over(w).alias("variants"),
    )


def name_collisions(entities: DataFrame) -> DataFrame:
    """Names shared by two or more rows when compared like groups.

    name is the group's smallest raw name, entity_count its rows and ids its
    ids ascending. Rows are first counted per raw name (partial aggregation),
    so only names that occur are folded and regrouped.
    """
    raw = entities.groupBy("name").agg(
        F.count(F.lit(1)).alias("_n"), F.collect_list("id").alias("_ids")
    )
    g = raw.groupBy(group_key(F.col("name")).alias("_key")).agg(
        F.min("name").alias("name"),
        F.sum("_n").alias("entity_count"),
        F.flatten(F.collect_list("_ids")).alias("_ids"),
    )
    return g.where(F.col("entity_count") >= 2).select(
        "name", "entity_count", F.array_sort("_ids").alias("ids")
    )
