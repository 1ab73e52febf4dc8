"""The landing zone: raw crawl responses, one row per HTTP attempt.

A round (one crawl of one source) becomes a snapshot once every page it
requested has a usable attempt: HTTP 200 and a body that parses as a JSON
object. Each page then takes its usable attempt with the latest
requested_at, ties to the higher fetch_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.documents import is_json_object


def usable(col_status: str = "http_status", col_body: str = "body"):
    """True for an attempt with status 200 and a JSON-object body."""
    return (F.col(col_status) == 200) & is_json_object(col_body)


def attempts(landing: DataFrame) -> DataFrame:
    """Distinct attempts (repeated deliveries count once) with a ``usable`` flag instead of the body."""
    flagged = landing.withColumn("usable", F.coalesce(usable(), F.lit(False)))
    return flagged.drop("body").dropDuplicates(["fetch_id"])


def round_status(landing: DataFrame, docs: DataFrame) -> DataFrame:
    """Per round: pages, attempts, failures, completeness and whether it is loaded."""
    a = attempts(landing)
    loaded = docs.select(F.col("snapshot_id").alias("round_id")).distinct().withColumn("loaded", F.lit(True))
    g = a.groupBy("round_id").agg(
        F.min_by("source", "fetch_id").alias("source"),
        F.count_distinct("page_no").alias("pages"),
        F.count_distinct("fetch_id").alias("attempts"),
        F.count_if(~F.col("usable")).cast("long").alias("failed_attempts"),
        F.count_distinct(F.when(F.col("usable"), F.col("page_no"))).alias("usable_pages"),
        F.max("requested_at").alias("last_requested_at"),
    )
    return g.join(loaded, "round_id", "left").select(
        "round_id", "source", "pages", "attempts", "failed_attempts", "usable_pages",
        (F.col("usable_pages") == F.col("pages")).alias("complete"),
        F.coalesce("loaded", F.lit(False)).alias("loaded"),
        "last_requested_at",
    )


def new_rounds(landing: DataFrame, docs: DataFrame) -> DataFrame:
    """Attempts of rounds whose id is not yet a snapshot_id of the history."""
    known = docs.select(F.col("snapshot_id").alias("round_id")).distinct()
    return attempts(landing).join(known, "round_id", "left_anti")


def complete_round_pages(landing: DataFrame, docs: DataFrame) -> DataFrame:
    """Snapshot rows of every complete new round, one per page.

    extracted_at is the latest requested_at among the round's chosen
    attempts; the payload is the chosen body exactly as received. Attempts are
    chosen by their keys, and only then meet their bodies.
    """
    a = new_rounds(landing, docs)
    w = Window.partitionBy("round_id", "page_no").orderBy(F.desc("requested_at"), F.desc("fetch_id"))
    chosen = a.where("usable").withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    per_round = a.groupBy("round_id").agg(
        F.count_distinct("page_no").alias("_pages"),
        F.count_distinct(F.when(F.col("usable"), F.col("page_no"))).alias("_usable"),
    )
    complete = per_round.where(F.col("_pages") == F.col("_usable")).select("round_id")
    picked = chosen.join(complete, "round_id", "left_semi")
    stamp = picked.groupBy("round_id").agg(F.max("requested_at").alias("extracted_at"))
    bodies = landing.where(usable()).select("fetch_id", "body")
    whole = picked.join(stamp, "round_id").join(bodies, "fetch_id").dropDuplicates(["fetch_id"])
    return whole.select(
        F.col("round_id").alias("snapshot_id"),
        F.col("page_no").alias("part_no"),
        "source",
        "extracted_at",
        F.col("body").alias("payload"),
    )


def quarantine(landing: DataFrame, docs: DataFrame) -> DataFrame:
    """Pages of incomplete new rounds that have no usable attempt, with the reason."""
    a = new_rounds(landing, docs)
    per_page = a.groupBy("round_id", "page_no").agg(
        F.first("source").alias("source"),
        F.bool_or("usable").alias("_ok"),
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(F.struct("http_status", "content_type"), F.struct("requested_at", "fetch_id")).alias("_last"),
    )
    reason = (
        F.when(F.col("_last.http_status").isNull(), F.lit("timeout"))
        .when(F.col("_last.http_status") != 200, F.concat(F.lit("http "), F.col("_last.http_status").cast("string")))
        .otherwise(F.lit("body is not a JSON object"))
    )
    return per_page.where(~F.col("_ok")).select(
        "round_id", "page_no", "source", "attempts", reason.alias("reason")
    )
