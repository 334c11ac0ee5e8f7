"""Jobs about single shoppers: alerts, recent interests, search results and erasure."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.text import normalize_term
from basketflow.functions.times import day_ends
from basketflow.operators.alerts import cart_alerts
from basketflow.operators.asof import enrich_asof
from basketflow.operators.changelog import version_history
from basketflow.operators.clicks import weighted
from basketflow.operators.erasure import erase_from_table, value_owner, without_owners, without_users
from basketflow.operators.sessions import searches_followed
from basketflow.operators.signals import decayed_at_cutoffs
from basketflow.plans import inputs
from basketflow.plans.params import FIRST_DAY, LAST_DAY, param
from basketflow.session import configure, path_exists
from basketflow.sources.topics import CLICKSTREAM, read_topic
from basketflow.streaming.landing import BATCH

HALF_LIFE_DAYS = 7
ERASED_ENDING = "1"


def cart_product_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shoppers to tell that a product in their cart got cheaper or is available again."""
    return cart_alerts(inputs.clicks(spark, tables_dir), inputs.product_changes(spark, tables_dir))


def decayed_category_affinity(spark: SparkSession, tables_dir: str, half_life_days: int | None = None) -> DataFrame:
    """Each shopper's category affinity at every day's end, older engagement counting less."""
    history = version_history(inputs.product_changes(spark, tables_dir), "product_id")
    clicks = enrich_asof(weighted(inputs.clicks(spark, tables_dir)), history, fields=("category",)).filter(F.col("version").isNotNull())
    half_life = timedelta(days=half_life_days or param(spark, "half_life_days", HALF_LIFE_DAYS))
    cutoffs = day_ends(param(spark, "first_day", FIRST_DAY), param(spark, "last_day", LAST_DAY))
    return decayed_at_cutoffs(clicks, cutoffs, ["user_id", "category"], half_life)


def search_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products reached and bought after each search term; a null product counts searches that led nowhere."""
    found = searches_followed(inputs.clicks(spark, tables_dir, extra=("query",)))
    terms = found.withColumn("term", normalize_term(F.col("query"))).filter(F.col("term") != "")
    return terms.groupBy("term", "product_id").agg(F.count("*").alias("searches"), F.sum("purchases").alias("purchases"))


def shoppers_ending_in(records: DataFrame, ending: str) -> DataFrame:
    """Ids of all shoppers in the click topic whose number ends so."""
    ids = records.select(F.explode(F.array(F.col("record_key").cast("string"), value_owner(F.col("record_value")))).alias("id"))
    return ids.filter(F.col("id").rlike(f"^[0-9]*{ending}$")).select(F.expr("try_cast(id as bigint)").alias("user_id")).na.drop().distinct()


def erase_shoppers(spark: SparkSession, tables_dir: str, users: DataFrame | None = None, jobs: tuple[str, ...] = ()) -> DataFrame:
    """The click topic without the given shoppers; erases them from the folders of landing and recommendation jobs too.

    Without ``users``, all whose number ends in 1 go. ``jobs`` are the working
    folders of stopped streaming jobs.
    """
    configure(spark)
    records = read_topic(spark, tables_dir, CLICKSTREAM)
    users = shoppers_ending_in(records, ERASED_ENDING) if users is None else users
    for root in jobs:
        erase_from_job(spark, root, users)
    return without_owners(records, users)


def erase_from_job(spark: SparkSession, root: str, users: DataFrame) -> None:
    """Erase shoppers from a stopped job: landed clicks, rejected records, state and recommendation lists."""
    erase_from_table(spark, f"{root}/clicks", ["event_date", BATCH], users)
    # Jobs that read several topics have a quarantine folder for each.
    several = [name for name in ("clicks", "clickstream") if path_exists(spark, f"{root}/quarantine/{name}")]
    erase_from_table(spark, "/".join([f"{root}/quarantine", *several]), [BATCH], users, without_owners)
    erase_from_table(spark, f"{root}/state", [BATCH], users)
    for table in ("affinity", "bought", "lists"):
        for kind in ("changes", "whole"):
            erase_from_table(spark, f"{root}/{table}/{kind}", [BATCH], users)
    for records in ("records", "published"):
        erase_from_table(spark, f"{root}/{records}", ["batch"], users, lambda rows, gone: without_users(rows, gone, "key"))
