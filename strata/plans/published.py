"""The layer tables and gold views under lasting names in Spark's catalogue.

Publishing creates a database with one table for each layer table, which
points at the files where they lie, and one view for each gold aggregate,
defined in SQL. A metastore keeps these by itself. Where a session has none,
its catalogue ends with it; so the statements are also kept in the warehouse,
and ``open_catalog`` runs them in a later session.

No rows are copied. Views read the tables whenever they are asked, so they
follow changes; a session that was open while another one wrote runs
``REFRESH TABLE`` first, as for any table in Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.functions.text import decomposition_table, hangul_tables
from strata.plans.silver import commit_merge, store_for
from strata.session import warehouse_root
from strata.sources.tables import VersionedTables, empty_layers, table_path
from strata.spec import DEFAULT_SPEC, FeedSpec

DATABASE = "strata"
LAYER_TABLES = ("snapshot_docs", "heroes", "hero_powers", "hero_gadgets")
KEYED_TABLES = LAYER_TABLES[1:]

# {db} is the database, {ladder} the tier ladder as an array, {unknown} the label of missing values.
VIEWS = {
    "gold_by_category": """
        SELECT coalesce(min(category), {unknown}) AS category, count(*) AS entity_count,
               listagg(name, ', ') WITHIN GROUP (ORDER BY plain_name, name) AS members
        FROM (SELECT *, {db}.plain(name) AS plain_name FROM {db}.heroes) GROUP BY {db}.plain(rtrim(category))
        ORDER BY entity_count DESC, category""",
    "gold_by_tier": """
        SELECT tier, entity_count, members,
               CAST(coalesce(array_position(array_append({ladder}, lower({unknown})), {db}.plain(rtrim(tier))), 0) AS INT) AS tier_rank
        FROM (SELECT coalesce(min(tier), {unknown}) AS tier, count(*) AS entity_count,
                     listagg(name, ', ') WITHIN GROUP (ORDER BY plain_name, name) AS members
              FROM (SELECT *, {db}.plain(name) AS plain_name FROM {db}.heroes) GROUP BY {db}.plain(rtrim(tier)))
        ORDER BY tier_rank, tier""",
    "gold_category_distribution": """
        SELECT min(category) AS category, count(*) AS count, {db}.percentage(count(*), (SELECT count(*) FROM {db}.heroes)) AS percentage
        FROM {db}.heroes WHERE category IS NOT NULL GROUP BY {db}.plain(rtrim(category))
        ORDER BY count DESC, category""",
    "gold_tier_distribution": """
        SELECT *, CAST(coalesce(array_position({ladder}, {db}.plain(rtrim(tier))), 0) AS INT) AS tier_rank
        FROM (SELECT min(tier) AS tier, count(*) AS count, {db}.percentage(count(*), (SELECT count(*) FROM {db}.heroes)) AS percentage
              FROM {db}.heroes WHERE tier IS NOT NULL GROUP BY {db}.plain(rtrim(tier)))
        ORDER BY tier_rank, tier""",
    "gold_entity_statistics": """
        SELECT id, name, tier, category, coalesce(p.n, 0) AS power_count, coalesce(g.n, 0) AS gadget_count,
               coalesce(p.n, 0) + coalesce(g.n, 0) AS total_children
        FROM (SELECT *, {db}.plain(name) AS plain_name FROM {db}.heroes)
        LEFT JOIN (SELECT entity_id, count(DISTINCT id) AS n FROM {db}.hero_powers GROUP BY entity_id) p ON p.entity_id = id
        LEFT JOIN (SELECT entity_id, count(DISTINCT id) AS n FROM {db}.hero_gadgets GROUP BY entity_id) g ON g.entity_id = id
        ORDER BY total_children DESC, plain_name, name, id""",
    "gold_powers_per_entity": """
        SELECT id, name, tier, category, coalesce(n, 0) AS power_count, names AS power_names
        FROM (SELECT *, {db}.plain(name) AS plain_name FROM {db}.heroes)
        LEFT JOIN (SELECT entity_id, count(*) AS n, listagg(name, ', ') WITHIN GROUP (ORDER BY id) AS names
                   FROM {db}.hero_powers GROUP BY entity_id) ON entity_id = id
        ORDER BY power_count DESC, plain_name, name, id""",
    "gold_gadgets_per_entity": """
        SELECT id, name, tier, category, coalesce(n, 0) AS gadget_count, names AS gadget_names
        FROM (SELECT *, {db}.plain(name) AS plain_name FROM {db}.heroes)
        LEFT JOIN (SELECT entity_id, count(*) AS n, listagg(name, ', ') WITHIN GROUP (ORDER BY id) AS names
                   FROM {db}.hero_gadgets GROUP BY entity_id) ON entity_id = id
        ORDER BY gadget_count DESC, plain_name, name, id""",
    "gold_summary": """
        SELECT (SELECT count(*) FROM {db}.heroes) AS total_entities,
               (SELECT count(*) FROM {db}.hero_powers) AS total_powers,
               (SELECT count(*) FROM {db}.hero_gadgets) AS total_gadgets,
               (SELECT count(DISTINCT {db}.plain(rtrim(category))) FROM {db}.heroes) AS total_categories,
               (SELECT count(DISTINCT {db}.plain(rtrim(tier))) FROM {db}.heroes) AS total_tiers,
               (SELECT max(extracted_at) FROM {db}.snapshot_docs) AS last_update""",
}


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _function_statements(database: str) -> list[str]:
    """SQL functions that the views share: text without case and accents, and exact percentages."""
    letters = ", ".join(f"translate(c, {_quoted(src)}, {_quoted(dst)})" for src, dst in hangul_tables())
    source, base = map(_quoted, decomposition_table())
    syllables = "[가-힣]"
    return [
        f"CREATE OR REPLACE FUNCTION {database}.letters(s STRING) RETURNS STRING RETURN CASE WHEN s RLIKE '{syllables}' THEN "
        f"array_join(transform(split(s, ''), c -> CASE WHEN c BETWEEN '가' AND '힣' THEN concat({letters}) ELSE c END), '') ELSE s END",
        f"CREATE OR REPLACE FUNCTION {database}.plain(s STRING) RETURNS STRING "
        f"RETURN lower(regexp_replace(translate({database}.letters(s), {source}, {base}), r'\\p{{M}}+', ''))",
        f"CREATE OR REPLACE FUNCTION {database}.percentage(part BIGINT, whole BIGINT) RETURNS DOUBLE "
        "RETURN CAST(round(try_divide(CAST(part * 100 AS DECIMAL(20, 0)), CAST(whole AS DECIMAL(20, 0))), 2) AS DOUBLE)",
    ]


def catalog_statements(locations: dict[str, str], database: str = DATABASE, spec: FeedSpec = DEFAULT_SPEC) -> list[str]:
    """The SQL that defines the whole catalogue over tables at the given places."""
    ladder = f"array({', '.join(_quoted(tier.lower()) for tier in spec.ladder)})"
    tables = []
    for name, path in locations.items():
        tables += [f"DROP TABLE IF EXISTS {database}.{name}", f"CREATE TABLE {database}.{name} USING parquet LOCATION {_quoted(path)}"]
    views = [
        f"CREATE OR REPLACE VIEW {database}.{name} AS {sql.format(db=database, ladder=ladder, unknown=_quoted(spec.null_label))}"
        for name, sql in VIEWS.items()
    ]
    return [f"CREATE DATABASE IF NOT EXISTS {database}", *tables, *_function_statements(database), *views]


def _definitions(spark: SparkSession, database: str) -> VersionedTables:
    return VersionedTables(spark, f"{warehouse_root(spark)}/catalogs/{database}")


def _run(spark: SparkSession, statements: list[str], database: str) -> None:
    """Run the statements, unless a table of that name holds rows of its own, which dropping it would delete."""
    for name in LAYER_TABLES:
        full = f"{database}.{name}"
        if spark.catalog.databaseExists(database) and spark.catalog.tableExists(full) and spark.catalog.getTable(full).tableType != "EXTERNAL":
            raise ValueError(f"{full} exists and wasn't published here")
    for statement in statements:
        spark.sql(statement)


def publish_catalog(spark: SparkSession, locations: dict[str, str], database: str = DATABASE) -> None:
    """Define the catalogue over the tables at ``locations``, in this session and for later ones."""
    statements = catalog_statements(locations, database)
    _run(spark, statements, database)
    rows = spark.createDataFrame(list(enumerate(statements)), "place int, statement string").coalesce(1)
    _definitions(spark, database).commit({"statements": rows})


def open_catalog(spark: SparkSession, database: str = DATABASE) -> None:
    """Define the catalogue that an earlier session published; all its names then work in SQL."""
    rows = _definitions(spark, database).read("statements").orderBy("place").collect()
    _run(spark, [r["statement"] for r in rows], database)


def relation_sizes(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """name, kind and row_count of the twelve relations."""
    kinds = [*((name, "table") for name in LAYER_TABLES), *((name, "view") for name in VIEWS)]
    counts = [f"SELECT '{name}' AS name, '{kind}' AS kind, count(*) AS row_count FROM {database}.{name}" for name, kind in kinds]
    return spark.sql(" UNION ALL ".join(counts))


def publish_layer_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Publish the four layer tables and the eight gold views under lasting names."""
    publish_catalog(spark, {name: table_path(root, name) for name in LAYER_TABLES})
    return relation_sizes(spark)


def _publish_keyed(spark: SparkSession, store: VersionedTables, version: int, history_path: str, database: str) -> None:
    publish_catalog(spark, {"snapshot_docs": history_path, **{t: store.path(t, version) for t in KEYED_TABLES}}, database)


def reset_catalog(spark: SparkSession, store: VersionedTables, database: str = DATABASE) -> None:
    """Let all four table names stand for empty, typed tables in ``store``; the old tables' files stay where they are."""
    version = store.commit(empty_layers(spark))
    _publish_keyed(spark, store, version, store.path("snapshot_docs", version), database)


def rebuild_catalog(spark: SparkSession, store: VersionedTables, history_path: str, database: str = DATABASE) -> DataFrame:
    """Fill the keyed tables anew from the published history; every relation's size before and after.

    The new tables are complete before any name points at them, so a rebuild
    that fails changes nothing. ``store`` also gets ``skipped``, the
    snapshots that were left out, with the reason.
    """
    before = {r["name"]: r["row_count"] for r in relation_sizes(spark, database).collect()}  # twelve rows
    version = commit_merge(store, spark.table(f"{database}.snapshot_docs"), None, {})
    _publish_keyed(spark, store, version, history_path, database)
    rows = [(r["name"], r["kind"], before[r["name"]], r["row_count"]) for r in relation_sizes(spark, database).collect()]
    return spark.createDataFrame(rows, "name string, kind string, rows_before long, rows_after long")


def rebuild_layer_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Publish the layer tables, then start their keyed tables afresh from the whole history."""
    publish_catalog(spark, {name: table_path(root, name) for name in LAYER_TABLES})
    return rebuild_catalog(spark, store_for(spark, "rebuild_layer_catalog", root), table_path(root, "snapshot_docs"))
