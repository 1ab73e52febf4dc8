"""Gold aggregates over the keyed entity and child tables.

Dimension values (tier, category) are grouped ignoring case, accents and
trailing spaces, and each group is labelled by its smallest raw value in
code-point order. Counting is done in two steps: a hash aggregate on the raw
bytes (partial aggregation before the shuffle, a few rows out), then a
regroup of those few rows by the folded key. The fold therefore runs on the
distinct raw values, not on every row. Where a function takes ``collation``,
the name of a Spark collation (``UTF8_BINARY``, ``UNICODE_CI``, ``de_CI_AI``)
replaces this rule for grouping and for the order of names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.ladder import ladder_rank, lookup
from strata.functions.numeric import round_ratio
from strata.functions.text import accent_case_key, group_key
from strata.spec import DEFAULT_SPEC, FeedSpec


def _join_sorted(pairs: Column) -> Column:
    """Join the ``v`` fields of a sorted array of structs with ', '."""
    return F.array_join(F.transform(F.array_sort(pairs), lambda x: x.getField("v")), ", ")


def dimension_counts(entities: DataFrame, col: str, collation: str | None = None) -> DataFrame:
    """(label, _key, entity_count) per group of ``col``; NULL is its own group.

    ``_key`` is NULL for the NULL group; ``label`` is NULL there too.
    """
    raw = entities.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    return raw.groupBy(group_key(F.col(col), collation).alias("_key")).agg(
        F.min(col).alias("label"), F.sum("_n").alias("entity_count")
    )


def first_items(rows: DataFrame, group: str, order: list[str], max_items: int) -> DataFrame:
    """``group`` and ``items``: the values of ``_v`` in the first ``max_items`` rows of each group, joined with ', '.

    Each task passes on no more than ``max_items`` rows of a group, so no full
    list is ever built.
    """
    place = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    first = rows.where(F.col("_v").isNotNull()).withColumn("_place", place).where(F.col("_place") <= max_items)
    pairs = F.collect_list(F.struct(F.col("_place").alias("k"), F.col("_v").alias("v")))
    return first.groupBy(group).agg(_join_sorted(pairs).alias("items"))


def dimension_members(
    entities: DataFrame, col: str, max_items: int | None = None, collation: str | None = None
) -> DataFrame:
    """Per group of ``col``: label, _key, entity_count and members.

    members joins every name of the group with ', ', ordered by the case- and
    accent-free name and then by code points; duplicates are kept. With
    ``max_items`` it has the first names only, and the count stays that of
    the whole group. Without it the list is never cut. The ordering then is a range-partitioned shuffle on
    (group, folded name, name), so a large group is spread over several
    tasks; each task joins its slice of every group into one chunk, and the
    final aggregate only concatenates a group's chunks in partition order.
    The members value itself is one string per group.
    """
    keyed = entities.select(
        group_key(F.col(col), collation).alias("_key"),
        F.col(col).alias("_raw"),
        accent_case_key(F.col("name"), collation).alias("_k"),
        F.col("name").alias("_v"),
    )
    if max_items is not None:
        members = first_items(keyed, "_key", ["_k", "_v"], max_items).withColumnRenamed("_key", "_of")
        counts = dimension_counts(entities, col, collation)
        return counts.join(members, F.col("_key").eqNullSafe(F.col("_of")), "left").select(
            "_key", "label", "entity_count", F.col("items").alias("members")
        )
    ranged = keyed.repartitionByRange("_key", "_k", "_v").withColumn("_part", F.spark_partition_id())
    chunks = ranged.groupBy("_key", "_part").agg(
        F.min("_raw").alias("_label"),
        F.count(F.lit(1)).alias("_n"),
        F.count("_v").alias("_named"),
        F.collect_list(F.struct(F.col("_k").alias("k"), F.col("_v").alias("v"))).alias("_pairs"),
    )
    chunks = chunks.select(
        "_key", "_part", "_label", "_n",
        F.when(F.col("_named") > 0, _join_sorted(F.col("_pairs"))).alias("_chunk"),
    )
    g = chunks.groupBy("_key").agg(
        F.min("_label").alias("label"),
        F.sum("_n").alias("entity_count"),
        F.collect_list(F.struct(F.col("_part").alias("k"), F.col("_chunk").alias("v"))).alias("_parts"),
    )
    return g.select("_key", "label", "entity_count", _join_sorted(F.col("_parts")).alias("members"))


def by_category(
    entities: DataFrame, spec: FeedSpec = DEFAULT_SPEC, max_items: int | None = None, collation: str | None = None
) -> DataFrame:
    """category, entity_count, members (the first ``max_items``, if given); NULL shown as 'Unknown'; largest first."""
    g = dimension_members(entities, "category", max_items, collation)
    return (
        g.select(
            F.coalesce("label", F.lit(spec.null_label)).alias("category"),
            "entity_count",
            "members",
            F.col("_key").isNull().alias("_null"),
        )
        .orderBy(F.desc("entity_count"), "category", "_null")
        .drop("_null")
    )


def by_tier(
    entities: DataFrame, spec: FeedSpec = DEFAULT_SPEC, max_items: int | None = None, collation: str | None = None
) -> DataFrame:
    """tier, entity_count, members (the first ``max_items``, if given), tier_rank; ladder order, then label."""
    g = dimension_members(entities, "tier", max_items, collation)
    label = F.coalesce("label", F.lit(spec.null_label))
    rank = ladder_rank(label, [*spec.ladder, spec.null_label])
    return (
        g.select(
            label.alias("tier"),
            "entity_count",
            "members",
            rank.alias("tier_rank"),
            F.col("_key").isNull().alias("_null"),
        )
        .orderBy("tier_rank", "tier", "_null")
        .drop("_null")
    )


def distribution(entities: DataFrame, col: str, decimals: int = 2, collation: str | None = None) -> DataFrame:
    """Non-NULL groups of ``col`` with count and percentage of all rows.

    The denominator counts every row, NULLs included, so percentages can sum
    to less than 100.
    """
    total = entities.select(F.count(F.lit(1))).scalar()
    g = dimension_counts(entities, col, collation).where(F.col("_key").isNotNull())
    pct = round_ratio(F.col("entity_count"), total, decimals, factor=100)
    return g.select(
        F.col("label").alias(col), F.col("entity_count").alias("count"), pct.alias("percentage")
    )


def category_distribution(entities: DataFrame, collation: str | None = None) -> DataFrame:
    """category, count, percentage (of all entities, 2 decimals); largest first."""
    d = distribution(entities, "category", collation=collation)
    return d.orderBy(F.desc("count"), "category")


def tier_distribution(
    entities: DataFrame, spec: FeedSpec = DEFAULT_SPEC, collation: str | None = None
) -> DataFrame:
    """tier, count, percentage, tier_rank (ladder only; others 0); ladder order."""
    d = distribution(entities, "tier", collation=collation)
    return d.withColumn("tier_rank", ladder_rank(F.col("tier"), spec.ladder)).orderBy(
        "tier_rank", "tier"
    )


def category_share(entities: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """category, entity_count, share_pct (1 decimal) including the NULL group."""
    total = entities.select(F.count(F.lit(1))).scalar()
    g = dimension_counts(entities, "category")
    return g.select(
        F.coalesce("label", F.lit(spec.null_label)).alias("category"),
        "entity_count",
        round_ratio(F.col("entity_count"), total, 1, factor=100).alias("share_pct"),
    ).orderBy(F.desc("entity_count"), "category")


def tier_colors(entities: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """tier, entity_count, color: exact label match with a grey fallback."""
    g = dimension_counts(entities, "tier")
    label = F.coalesce("label", F.lit(spec.null_label))
    return g.select(
        label.alias("tier"),
        "entity_count",
        lookup(label, spec.colors, spec.fallback_color).alias("color"),
    )


def tier_category_counts(entities: DataFrame) -> DataFrame:
    """tier, category, entity_count over both groupings; NULL stays NULL."""
    from strata.operators.reports import label_pairs

    raw = entities.groupBy("tier", "category").agg(F.count(F.lit(1)).alias("_n"))
    return label_pairs(raw, {"entity_count": "_n"})


def child_counts(children: DataFrame, name: str, distinct: bool = True) -> DataFrame:
    """entity_id and the number of (distinct) child ids per entity."""
    agg = F.count_distinct("id") if distinct else F.count(F.lit(1))
    return children.groupBy("entity_id").agg(agg.alias(name))


def entity_statistics(
    entities: DataFrame, powers: DataFrame, gadgets: DataFrame
) -> DataFrame:
    """id, name, tier, category, power_count, gadget_count, total_children.

    Children are aggregated per entity before the two left joins, so the
    joins never multiply the two child sets.
    """
    pc = child_counts(powers, "power_count")
    gc = child_counts(gadgets, "gadget_count")
    e = entities.select("id", "name", "tier", "category")
    j = e.join(pc.withColumnRenamed("entity_id", "id"), "id", "left").join(
        gc.withColumnRenamed("entity_id", "id"), "id", "left"
    )
    p = F.coalesce("power_count", F.lit(0)).cast("long")
    g = F.coalesce("gadget_count", F.lit(0)).cast("long")
    return j.select(
        "id", "name", "tier", "category",
        p.alias("power_count"), g.alias("gadget_count"), (p + g).alias("total_children"),
    )


def order_by_measure(df: DataFrame, measure: str) -> DataFrame:
    """Sort by ``measure`` descending, then name (case/accent-free, raw), then id."""
    return df.orderBy(F.desc(measure), accent_case_key(F.col("name")), "name", "id")


def children_per_entity(
    entities: DataFrame, children: DataFrame, count_name: str, names_name: str, max_items: int | None = None
) -> DataFrame:
    """Per entity: number of child rows and their names in ascending child id, the first ``max_items`` if given."""
    if max_items is None:
        pairs = F.collect_list(F.struct(F.col("id").alias("k"), F.col("name").alias("v")))
        agg = children.groupBy("entity_id").agg(F.count(F.lit(1)).alias(count_name), _join_sorted(pairs).alias("_names"))
    else:
        names = first_items(children.select("entity_id", "id", F.col("name").alias("_v")), "entity_id", ["id"], max_items)
        agg = children.groupBy("entity_id").agg(F.count(F.lit(1)).alias(count_name)).join(
            names.withColumnRenamed("items", "_names"), "entity_id", "left"
        )
    e = entities.select("id", "name", "tier", "category")
    j = e.join(agg.withColumnRenamed("entity_id", "id").withColumnRenamed("name", "_n"), "id", "left")
    out = j.select(
        "id", "name", "tier", "category",
        F.coalesce(count_name, F.lit(0)).cast("long").alias(count_name),
        F.col("_names").alias(names_name),
    )
    return order_by_measure(out, count_name)


def summary(
    spark: SparkSession,
    entities: DataFrame,
    powers: DataFrame,
    gadgets: DataFrame,
    docs: DataFrame,
) -> DataFrame:
    """Always one row of table sizes, distinct dimensions and the latest extraction.

    Each figure is an uncorrelated scalar subquery over its own table, so no
    table is joined to another.
    """
    def distinct_dim(col: str) -> Column:
        raw = entities.select(col).where(F.col(col).isNotNull()).distinct()
        return raw.select(F.count_distinct(group_key(F.col(col)))).scalar()

    return spark.range(1).select(
        entities.select(F.count(F.lit(1))).scalar().alias("total_entities"),
        powers.select(F.count(F.lit(1))).scalar().alias("total_powers"),
        gadgets.select(F.count(F.lit(1))).scalar().alias("total_gadgets"),
        distinct_dim("category").alias("total_categories"),
        distinct_dim("tier").alias("total_tiers"),
        docs.select(F.max("extracted_at")).scalar().alias("last_update"),
    )


def with_ratios(summary_row: DataFrame) -> DataFrame:
    """The summary plus average powers and gadgets per entity (2 decimals)."""
    return summary_row.select(
        "*",
        round_ratio(F.col("total_powers"), F.col("total_entities"), 2).alias("avg_powers"),
        round_ratio(F.col("total_gadgets"), F.col("total_entities"), 2).alias("avg_gadgets"),
    )

