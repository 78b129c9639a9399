"""Views across services: one scorecard for each region, and checks between the municipality sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.functions.numeric import sum_or_zero
from civicpulse.operators.aggregates import align_metrics
from civicpulse.operators.joins import fill_dimension
from civicpulse.plans.catalog import REGIONS, catalog_by_region, catalog_reuse_by_region
from civicpulse.plans.coverage import INSTALLED
from civicpulse.plans.migration import migration_state
from civicpulse.sources.tables import read_table


def digital_services_by_region(
    spark: SparkSession, rollout: DataFrame, migration: DataFrame, entries: DataFrame, registry: DataFrame,
) -> DataFrame:
    """Card coverage, registry migration and software reuse of all twenty regions side by side.

    ``migration`` has one state row per municipality. Each service is summed by
    region first, so only a few rows of each are aligned. Percentages are null
    for regions without inhabitants or municipalities.
    """
    cards = rollout.groupBy("regione").agg(
        sum_or_zero(F.col("popolazione")).alias("population"),
        sum_or_zero(F.when(F.col("stato_comune") == INSTALLED, F.col("popolazione"))).alias("reached"),
        sum_or_zero(F.col("totale_cie_emesse")).alias("cards"))
    moved = migration.groupBy("regione").agg(F.count("*").alias("municipalities"), F.count_if("in_subentro").alias("migrated"))
    published = catalog_by_region(spark, entries, registry).withColumnsRenamed({"num_pas": "publishing_pas", "num_softwares": "softwares"})
    counts = ["population", "reached", "cards", "municipalities", "migrated", "publishing_pas", "softwares", "reusing_pas"]
    aligned = align_metrics([cards, moved, published, catalog_reuse_by_region(spark, entries, registry)], "regione", counts)
    pct = lambda part, whole: F.try_divide(F.col(part) * F.lit(100.0), F.col(whole))
    return fill_dimension(spark, REGIONS, "regione", aligned, counts).select(
        "regione", "population", "reached", "cards", pct("reached", "population").alias("pct_reached"),
        "municipalities", "migrated", pct("migrated", "municipalities").alias("pct_migrated"),
        "publishing_pas", "softwares", "reusing_pas")


def municipality_sources_check(rollout: DataFrame, migration: DataFrame) -> DataFrame:
    """Municipalities that only one source has, and names, provinces or regions on which the two differ.

    ``migration`` has one state row per municipality. Texts are compared without
    regard to case and outer spaces; a null text equals an empty one.
    """
    cards = rollout.where("codice_istat IS NOT NULL").select(
        "codice_istat", F.struct(F.col("comune").alias("name"), F.col("provincia").alias("province"), F.col("regione").alias("region")).alias("card"))
    states = migration.select(
        "codice_istat", F.struct(F.col("nome").alias("name"), F.col("provincia").alias("province"), F.col("regione").alias("region")).alias("state"))
    plain = lambda text: F.lower(F.trim(F.coalesce(text, F.lit(""))))
    in_cards, in_states = F.col("card").isNotNull(), F.col("state").isNotNull()

    def broken(rule: str, when: Column, part: str) -> Column:
        return F.when(when, F.struct(
            F.lit(rule).alias("rule"), F.col(f"card.{part}").alias("card_value"), F.col(f"state.{part}").alias("migration_value")))

    found = F.array(
        broken("only_cards", ~in_states, "name"), broken("only_migration", ~in_cards, "name"),
        *[broken(part, in_cards & in_states & (plain(F.col(f"card.{part}")) != plain(F.col(f"state.{part}"))), part)
          for part in ("name", "province", "region")])
    return cards.join(states, "codice_istat", "full").select("codice_istat", F.inline(F.array_compact(found)))


# ---------------------------------------------------------------- jobs over a table folder

def digital_services_by_region_job(spark: SparkSession, root: str) -> DataFrame:
    return digital_services_by_region(
        spark, read_table(spark, root, "card_rollout"), migration_state(read_table(spark, root, "migration_records")),
        read_table(spark, root, "catalogue_entries"), read_table(spark, root, "pa_registry"))


def municipality_sources_check_job(spark: SparkSession, root: str) -> DataFrame:
    return municipality_sources_check(
        read_table(spark, root, "card_rollout"), migration_state(read_table(spark, root, "migration_records")))
