"""Gold and report jobs over heroes, hero_powers, hero_gadgets and snapshot_docs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import gold, history, merge, reports
from strata.operators.merge import find_orphans
from strata.operators.trend import daily_figures
from strata.sources.tables import read_table


def _entities(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "heroes")


def _stats(spark: SparkSession, root: str) -> DataFrame:
    return gold.entity_statistics(
        read_table(spark, root, "heroes"),
        read_table(spark, root, "hero_powers"),
        read_table(spark, root, "hero_gadgets"),
    )


def gold_by_category(
    spark: SparkSession, root: str, max_items: int | None = None, collation: str | None = None
) -> DataFrame:
    """Entities per category with their names, largest first."""
    return gold.by_category(_entities(spark, root), max_items=max_items, collation=collation)


def gold_by_tier(
    spark: SparkSession, root: str, max_items: int | None = None, collation: str | None = None
) -> DataFrame:
    """Entities per tier with their names, in ladder order."""
    return gold.by_tier(_entities(spark, root), max_items=max_items, collation=collation)


def gold_category_distribution(spark: SparkSession, root: str, collation: str | None = None) -> DataFrame:
    """Count and percentage of all entities per known category."""
    return gold.category_distribution(_entities(spark, root), collation=collation)


def gold_tier_distribution(spark: SparkSession, root: str, collation: str | None = None) -> DataFrame:
    """Count and percentage of all entities per known tier, ladder order."""
    return gold.tier_distribution(_entities(spark, root), collation=collation)


def gold_category_share(spark: SparkSession, root: str) -> DataFrame:
    """Pie shares per category, the NULL group included."""
    return gold.category_share(_entities(spark, root))


def gold_tier_colors(spark: SparkSession, root: str) -> DataFrame:
    """Chart colour of each tier group."""
    return gold.tier_colors(_entities(spark, root))


def gold_tier_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Entity counts per (tier, category) pair, NULLs included."""
    return gold.tier_category_counts(_entities(spark, root))


def gold_entity_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Distinct power and gadget counts per entity and their sum."""
    return gold.order_by_measure(_stats(spark, root), "total_children")


def gold_powers_per_entity(spark: SparkSession, root: str, max_items: int | None = None) -> DataFrame:
    """Number and names of each entity's powers."""
    return gold.children_per_entity(
        _entities(spark, root), read_table(spark, root, "hero_powers"), "power_count", "power_names", max_items
    )


def gold_gadgets_per_entity(spark: SparkSession, root: str, max_items: int | None = None) -> DataFrame:
    """Number and names of each entity's gadgets."""
    return gold.children_per_entity(
        _entities(spark, root), read_table(spark, root, "hero_gadgets"), "gadget_count", "gadget_names", max_items
    )


def gold_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row dashboard of table sizes, dimensions and the latest extraction."""
    return gold.summary(
        spark,
        _entities(spark, root),
        read_table(spark, root, "hero_powers"),
        read_table(spark, root, "hero_gadgets"),
        read_table(spark, root, "snapshot_docs"),
    )


def gold_children_per_entity(spark: SparkSession, root: str) -> DataFrame:
    """The summary plus average powers and gadgets per entity."""
    return gold.with_ratios(gold_summary(spark, root))


def gold_kpi_trend(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue size, categories, tiers and average kit after each day of the snapshot history."""
    return daily_figures(read_table(spark, root, "snapshot_docs"))


def gold_powers_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Entities per power count, zero included."""
    return reports.histogram(_stats(spark, root), "power_count")


def gold_gadgets_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Entities per gadget count, zero included."""
    return reports.histogram(_stats(spark, root), "gadget_count")


def gold_top10(spark: SparkSession, root: str) -> DataFrame:
    """The ten entities with the most children."""
    return reports.top_k(_stats(spark, root), 10)


def gold_top15(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen entities with the most children."""
    return reports.top_k(_stats(spark, root), 15)


def gold_scatter_points(spark: SparkSession, root: str) -> DataFrame:
    """Power count against gadget count per entity."""
    return reports.scatter_points(_stats(spark, root))


def gold_complete_sets(spark: SparkSession, root: str) -> DataFrame:
    """Entities with exactly two powers, and with exactly two gadgets."""
    return reports.complete_sets(_stats(spark, root))


def gold_mean_by_tier_category(spark: SparkSession, root: str) -> DataFrame:
    """Mean children per known (tier, category) pair."""
    return reports.mean_by_tier_category(_stats(spark, root))


def gold_heatmap_pivot(spark: SparkSession, root: str) -> DataFrame:
    """The tier-by-category mean matrix."""
    return reports.heatmap_pivot(gold_mean_by_tier_category(spark, root))


def gold_childless_entities(spark: SparkSession, root: str) -> DataFrame:
    """Entities with neither powers nor gadgets."""
    return reports.childless(
        _entities(spark, root),
        read_table(spark, root, "hero_powers"),
        read_table(spark, root, "hero_gadgets"),
    )


def category_label_variants(spark: SparkSession, root: str) -> DataFrame:
    """Raw category spellings per group."""
    return reports.label_variants(_entities(spark, root), "category")


def entity_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Names shared by different entity ids, compared loosely."""
    return reports.name_collisions(_entities(spark, root))


def silver_find_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Children whose parent entity is missing."""
    return find_orphans(
        _entities(spark, root),
        {"power": read_table(spark, root, "hero_powers"), "gadget": read_table(spark, root, "hero_gadgets")},
    )


def gold_top10_from_history(spark: SparkSession, root: str) -> DataFrame:
    """The ten entities with most children in the tables the whole history rebuilds.

    Crosses every layer in one plan: parse the snapshot history, merge it
    into entity and child tables, count children, rank.
    """
    elements = history.accepted_elements(read_table(spark, root, "snapshot_docs"))
    entities, kids = merge.merge_all(None, {}, elements)
    return reports.top_k(gold.entity_statistics(entities, kids["power"], kids["gadget"]), 10)


def silver_reconcile_state(spark: SparkSession, root: str) -> DataFrame:
    """Compare the stored heroes with the rows a replay of the whole history gives.

    One row per id found in either: status is 'match', 'differs' (with the
    differing columns), 'only_stored' or 'only_history'. Loads that were
    skipped, applied out of order or edited by hand show up here.
    """
    stored = read_table(spark, root, "heroes")
    elements = history.accepted_elements(read_table(spark, root, "snapshot_docs"))
    rebuilt = merge.merge_elements(None, elements)
    cols = ["name", "tier", "category", "created_at", "updated_at"]
    a = stored.select("id", *[F.col(c).alias(f"s_{c}") for c in cols], F.lit(True).alias("_s"))
    b = rebuilt.select("id", *[F.col(c).alias(f"h_{c}") for c in cols], F.lit(True).alias("_h"))
    j = a.join(b, "id", "full")
    diffs = F.array_compact(
        F.array(*[F.when(~F.col(f"s_{c}").eqNullSafe(F.col(f"h_{c}")), F.lit(c)) for c in cols])
    )
    status = (
        F.when(F.col("_h").isNull(), F.lit("only_stored"))
        .when(F.col("_s").isNull(), F.lit("only_history"))
        .when(F.size(diffs) > 0, F.lit("differs"))
        .otherwise(F.lit("match"))
    )
    return j.select(
        "id",
        status.alias("status"),
        F.when(F.col("_s").isNotNull() & F.col("_h").isNotNull(), diffs).otherwise(F.array().cast("array<string>")).alias("differing"),
    )
