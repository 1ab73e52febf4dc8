"""Whole crawls in one call: fetch, append, load and summarise, round by round."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import history, merge
from strata.operators.trend import FIGURES, figures_over_time
from strata.plans.landing import _history_for, source_fetch_json
from strata.plans.silver import store_for
from strata.plans.views import register_views
from strata.session import cut_lineage
from strata.sources import landing
from strata.sources.tables import VersionedTables, read_table


def merge_rounds(pages: DataFrame, entities: DataFrame, children: dict[str, DataFrame], store: VersionedTables) -> int:
    """Load the pages of any number of rounds, one round after another, and commit; returns the version.

    The three keyed tables and ``rounds``, the figures after every round, are
    written together. All rounds are merged in one pass over their elements:
    the state after each of them follows from where versions begin and end.
    A round with a bad element changes no keyed table and is listed with
    ``loaded`` false.
    """
    flagged = cut_lineage(history.flagged_elements(pages), "round-elements")
    verdicts = history.verdicts_of(flagged)
    elements = history.collapse_copies(history.accepted_of(flagged, verdicts))
    merged, kids = merge.merge_all(entities, children, elements)
    period = F.struct("extracted_at", "snapshot_id")
    rounds = flagged.select(period.alias("period")).distinct()
    figures = figures_over_time(entities, children, elements, rounds, period).select("period.*", *FIGURES)
    outcome = verdicts.select("snapshot_id", F.col("loadable").alias("loaded"), "reason")
    return store.commit(
        {
            "heroes": merged,
            "hero_powers": kids["power"],
            "hero_gadgets": kids["gadget"],
            "rounds": figures.join(outcome, "snapshot_id"),
        }
    )


def pipeline_end_to_end(spark: SparkSession, root: str) -> DataFrame:
    """Fetch the requested pages, append complete new rounds, load each and give the summary after it.

    Each step keeps what it did: fetched requests aren't fetched again, pages
    are appended once, and rounds that were loaded in an earlier run over the
    same tables are only reported. The gold views are published over the new
    keyed tables. ``landing.source_fetch_json``, ``landing.ingest_landed_fetches``
    and ``merge_rounds`` run the steps one by one.
    """
    fetched, docs = source_fetch_json(spark, root), read_table(spark, root, "snapshot_docs")
    appended, store = _history_for(spark, root), store_for(spark, "pipeline_end_to_end", root)
    if store.latest() is None:
        pages = cut_lineage(landing.complete_round_pages(fetched, docs), "round-pages")
        appended.append(pages)
        landing.quarantine(fetched, docs).write.mode("overwrite").parquet(f"{appended.root}/crawl-quarantine")
        children = {"power": read_table(spark, root, "hero_powers"), "gadget": read_table(spark, root, "hero_gadgets")}
        merge_rounds(pages, read_table(spark, root, "heroes"), children, store)
    register_views(spark, *[store.read(t) for t in ("heroes", "hero_powers", "hero_gadgets")], appended.read())
    newest = docs.select(F.max("extracted_at")).scalar()
    return store.read("rounds").select(
        F.col("snapshot_id").alias("round_id"), "extracted_at", "loaded", *FIGURES,
        # Rounds are appended in the order of extracted_at.
        F.greatest(newest, "extracted_at").alias("last_update"),
    )
