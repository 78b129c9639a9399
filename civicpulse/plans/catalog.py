"""Open-source software catalogue, PA registry and onboarding statistics.

The catalogue is a list of nested records; ``list_pos`` is the position in
that list and is the order used by "first seen" metrics. PA codes are
compared lower-cased everywhere. The PA registry is reduced to one row per
lower-cased code (its latest export row) before any join, so joins never
multiply entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.functions.dates import date_lit, day_of_text
from civicpulse.functions.numeric import array_mean, sum_or_zero
from civicpulse.operators.aggregates import align_metrics, first_seen_count
from civicpulse.operators.joins import exists_flag, fill_dimension
from civicpulse.operators.reshape import any_rule_broken, explode_with_ordinal, rule_violations
from civicpulse.sources.sinks import publish_table, published_row_counts
from civicpulse.sources.tables import fresh_dir, read_table, shared_dir

# The twenty Italian regions, as the catalogue dashboards name them.
REGIONS = [
    "Abruzzo", "Basilicata", "Calabria", "Campania", "Emilia-Romagna", "Friuli-Venezia Giulia",
    "Lazio", "Liguria", "Lombardia", "Marche", "Molise", "Piemonte", "Puglia", "Sardegna",
    "Sicilia", "Toscana", "Trentino-Alto Adige/Südtirol", "Umbria",
    "Valle d'Aosta/Vallée d'Aoste", "Veneto",
]

ONBOARDING_DEFAULT_DAY = "2019-05-01"


def _ipa() -> Column:
    return F.col("publiccode.it.riuso.codiceIPA")


def _used_by() -> Column:
    return F.col("publiccode.usedBy")


DAILY_COLUMNS = [
    "timestamp", "num_pas", "num_softwares", "num_softwares_reuse", "num_softwares_reusing",
    "vitality", "num_pas_reusing",
]


def dated_entries(entries: DataFrame) -> DataFrame:
    """Entries with a release ``day`` (first ten characters of releaseDate)."""
    return entries.withColumn("day", day_of_text(F.col("publiccode.releaseDate"))).where(F.col("day").isNotNull())


def _used_codes(entries: DataFrame) -> DataFrame:
    """One row per entry and non-null usedBy element, lower-cased as ``code``."""
    return entries.select("list_pos", "day", F.explode(_used_by()).alias("code")).where(
        F.col("code").isNotNull()
    ).withColumn("code", F.lower("code"))


def catalog_daily(entries: DataFrame) -> DataFrame:
    """Per release day: entries, reuse, usage, vitality and PAs seen first (list order)."""
    dated = dated_entries(entries)
    base = dated.groupBy(F.col("day").alias("timestamp")).agg(
        F.count(F.lit(1)).alias("num_softwares"),
        F.count_if(_ipa().isNotNull()).alias("num_softwares_reuse"),
        F.count_if(F.coalesce(F.array_size(_used_by()), F.lit(0)) > 0).alias("num_softwares_reusing"),
        F.avg(F.coalesce(array_mean(F.col("vitalityDataChart")), F.lit(0.0))).alias("vitality"),
    )
    pas = first_seen_count(dated, F.lower(_ipa()), F.col("day"), F.col("list_pos"), "num_pas", "timestamp")
    used = _used_codes(dated)
    reusing = first_seen_count(used, F.col("code"), F.col("day"), F.col("list_pos"), "num_pas_reusing", "timestamp")
    counts = align_metrics([pas, reusing], "timestamp", ["num_pas", "num_pas_reusing"])
    return base.join(counts, "timestamp", "left").select(
        "timestamp",
        F.coalesce("num_pas", F.lit(0)).cast("bigint").alias("num_pas"),
        "num_softwares", "num_softwares_reuse", "num_softwares_reusing", "vitality",
        F.coalesce("num_pas_reusing", F.lit(0)).cast("bigint").alias("num_pas_reusing"),
    )


def catalog_first_seen_by_date(entries: DataFrame) -> DataFrame:
    """PAs publishing or reusing for the first time, on their earliest release day."""
    dated = dated_entries(entries)
    days = dated.select(F.col("day").alias("timestamp")).distinct()
    pas = (
        dated.where(_ipa().isNotNull()).groupBy(F.lower(_ipa()).alias("code"))
        .agg(F.min("day").alias("timestamp")).groupBy("timestamp").agg(F.count(F.lit(1)).alias("num_pas"))
    )
    reusing = (
        _used_codes(dated).groupBy("code").agg(F.min("day").alias("timestamp"))
        .groupBy("timestamp").agg(F.count(F.lit(1)).alias("num_pas_reusing"))
    )
    counts = align_metrics([days, pas, reusing], "timestamp", ["num_pas", "num_pas_reusing"])
    return counts.select("timestamp", "num_pas", "num_pas_reusing")


def catalog_reuse_ratios(entries: DataFrame) -> DataFrame:
    """Catalogue-wide fractions of entries released for reuse and used by a PA."""
    dated = dated_entries(entries)
    n = F.count(F.lit(1)).cast("double")
    return dated.agg(
        F.try_divide(F.count_if(_ipa().isNotNull()).cast("double"), n).alias("num_reuse_percent"),
        F.try_divide(F.count_if(F.coalesce(F.array_size(_used_by()), F.lit(0)) > 0).cast("double"), n).alias(
            "num_reusing_percent"
        ),
    )


def registry_regions(registry: DataFrame) -> DataFrame:
    """PA code -> region: the latest export row per lower-cased code wins.

    Returns ``code``, ``regione`` (as written) and ``registry_rows``; codes
    whose winning region is null or empty are dropped.
    """
    return (
        registry.where(F.col("cod_amm").isNotNull())
        .groupBy(F.lower("cod_amm").alias("code"))
        .agg(F.max_by("Regione", "reg_pos").alias("regione"), F.count(F.lit(1)).alias("registry_rows"))
        .where(F.col("regione").isNotNull() & (F.col("regione") != ""))
    )


def pa_registry_conflicts(registry: DataFrame) -> DataFrame:
    """Lower-cased codes listed more than once, with their distinct regions and latest region."""
    return (
        registry.where(F.col("cod_amm").isNotNull())
        .groupBy(F.lower("cod_amm").alias("code"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            (F.count_distinct("Regione") + F.max(F.when(F.col("Regione").isNull(), 1).otherwise(0))).cast("bigint")
            .alias("regions"),
            F.max_by("Regione", "reg_pos").alias("latest_region"),
        )
        .where(F.col("rows") >= 2)
    )


def catalog_by_region(spark: SparkSession, entries: DataFrame, registry: DataFrame) -> DataFrame:
    """Publishing PAs and entries per region, for all twenty regions."""
    regions = registry_regions(registry).select("code", "regione")
    published = entries.where(_ipa().isNotNull()).select(F.lower(_ipa()).alias("code"))
    per_region = published.join(regions, "code", "inner").groupBy("regione").agg(
        F.count_distinct("code").alias("num_pas"), F.count(F.lit(1)).alias("num_softwares")
    )
    return fill_dimension(spark, REGIONS, "regione", per_region, ["num_pas", "num_softwares"])


def catalog_reuse_by_region(spark: SparkSession, entries: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct reusing PAs and entries they use, per region of the reusing PA."""
    regions = registry_regions(registry).select("code", "regione")
    used = entries.select("list_pos", F.explode(_used_by()).alias("code")).where(F.col("code").isNotNull())
    per_region = used.withColumn("code", F.lower("code")).join(regions, "code", "inner").groupBy("regione").agg(
        F.count_distinct("code").alias("reusing_pas"), F.count_distinct("list_pos").alias("used_entries")
    )
    return fill_dimension(spark, REGIONS, "regione", per_region, ["reusing_pas", "used_entries"])


def catalog_categories(entries: DataFrame) -> DataFrame:
    """One row per entry and category position, keyed ``slug_n``; the latest entry wins a key."""
    return explode_with_ordinal(
        entries, F.col("slug"), F.col("publiccode.categories"), "list_pos", "slug", "software_categories"
    )


def catalog_audiences(entries: DataFrame) -> DataFrame:
    """One row per entry and intended-audience position, keyed ``slug_n``."""
    return explode_with_ordinal(
        entries, F.col("slug"), F.col("publiccode.intendedAudience.scope"), "list_pos", "slug", "software_audiences"
    )


def catalog_category_counts(entries: DataFrame) -> DataFrame:
    """Entries and distinct publishing PAs per category across the catalogue."""
    listed = entries.select(
        "list_pos", F.lower(_ipa()).alias("code"), F.explode(F.array_distinct("publiccode.categories")).alias("category")
    ).where(F.col("category").isNotNull())
    return listed.groupBy("category").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("code").alias("pas")
    )


def catalog_vitality_by_category(entries: DataFrame) -> DataFrame:
    """Per category: entries listing it and their mean vitality (a null or empty chart counts as 0)."""
    listed = entries.select(
        "list_pos",
        F.coalesce(array_mean(F.col("vitalityDataChart")), F.lit(0.0)).alias("_v"),
        F.explode(F.array_distinct("publiccode.categories")).alias("category"),
    ).where(F.col("category").isNotNull())
    return listed.groupBy("category").agg(F.count(F.lit(1)).alias("entries"), F.avg("_v").alias("vitality"))


def registration_day(registrations: DataFrame) -> DataFrame:
    """Registrations with their ``day``; a missing timestamp gives 2019-05-01."""
    day = F.when(F.col("timestamp").isNull(), date_lit(ONBOARDING_DEFAULT_DAY)).otherwise(day_of_text("timestamp"))
    return registrations.withColumn("day", day)


def onboarding_daily(registrations: DataFrame, entries: DataFrame) -> DataFrame:
    """Daily registrations and those whose PA has any catalogue entry (semi-join flag)."""
    regs = registration_day(registrations).where(F.col("day").isNotNull())
    codes = entries.select(F.lower(_ipa()).alias("code"))
    flagged = exists_flag(regs, F.lower("ipa"), codes, "code", "has_software")
    return flagged.groupBy(F.col("day").alias("timestamp")).agg(
        F.count(F.lit(1)).alias("num_pas"), F.count_if("has_software").alias("num_pas_with_softwares")
    )


def onboarding_first_registrations(registrations: DataFrame) -> DataFrame:
    """Per day: PAs registering for the first time (lower-cased code) and repeat registrations."""
    regs = registration_day(registrations).where(F.col("day").isNotNull())
    totals = regs.groupBy(F.col("day").alias("timestamp")).agg(F.count(F.lit(1)).alias("_rows"))
    firsts = first_seen_count(regs, F.lower("ipa"), F.col("day"), F.col("entry_pos"), "new_pas", "timestamp")
    return firsts.join(totals, "timestamp", "inner").select(
        "timestamp", "new_pas", (F.col("_rows") - F.col("new_pas")).alias("repeat_registrations")
    )


def pa_adoption_profile(registry: DataFrame, registrations: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per PA: registry name and region, first registration, and software published and reused.

    Each source gives narrow rows by lower-cased code, and one aggregate joins
    them, so a PA known to any source has a row. Of several registry rows the
    latest counts. An entry that lists a PA twice is reused once.
    """
    named = registry.select(
        F.lower("cod_amm").alias("code"), "reg_pos", F.struct(F.col("des_amm").alias("name"), F.col("Regione").alias("regione")).alias("pa"))
    registered = registration_day(registrations).select(F.lower("ipa").alias("code"), F.col("day").alias("registered"))
    published = entries.select(
        F.lower(_ipa()).alias("code"), day_of_text(F.col("publiccode.releaseDate")).alias("first_release"), F.lit(1).alias("published"))
    reused = entries.select(F.explode(F.array_distinct(F.transform(_used_by(), F.lower))).alias("code"), F.lit(1).alias("reused"))
    rows = named
    for other in (registered, published, reused):
        rows = rows.unionByName(other, allowMissingColumns=True)
    return rows.where("code IS NOT NULL").groupBy("code").agg(
        F.max_by("pa", "reg_pos").alias("pa"), F.min("registered").alias("registered"), F.min("first_release").alias("first_release"),
        sum_or_zero(F.col("published")).alias("published"), sum_or_zero(F.col("reused")).alias("reused"),
    ).select("code", "pa.name", "pa.regione", "registered", "first_release", "published", "reused")


def _entry_rules(entries: DataFrame, registry: DataFrame) -> tuple[DataFrame, list]:
    """Entries with registry and repeated-slug flags, and the rules of the strict job."""
    known = registry.where(F.col("cod_amm").isNotNull()).select(F.lower("cod_amm").alias("code"))
    repeated = (
        entries.where(F.col("slug").isNotNull()).groupBy("slug").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1).select("slug", F.lit(True).alias("_repeated"))
    )
    checked = exists_flag(entries, F.lower(_ipa()), known, "code", "_registered").join(repeated, "slug", "left")
    release = F.col("publiccode.releaseDate")
    rules = [
        ("release_date", day_of_text(release).isNull(), release),
        ("vitality", F.coalesce(F.array_size("vitalityDataChart"), F.lit(0)) == 0, F.lit(None)),
        ("used_by", _used_by().isNull(), F.lit(None)),
        ("ipa_unregistered", _ipa().isNotNull() & ~F.col("_registered"), _ipa()),
        ("slug_repeated", F.coalesce(F.col("_repeated"), F.lit(False)), F.col("slug")),
    ]
    return checked, rules


def catalogue_entry_check(entries: DataFrame, registry: DataFrame) -> DataFrame:
    """Entries and the rules they break: release date, vitality, usedBy, unregistered PA, repeated slug."""
    checked, rules = _entry_rules(entries, registry)
    return rule_violations(checked, ["list_pos"], rules)


# ---------------------------------------------------------------- jobs over a table folder

def catalog_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_daily(read_table(spark, root, "catalogue_entries"))


def catalog_first_seen_by_date_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_first_seen_by_date(read_table(spark, root, "catalogue_entries"))


def catalog_reuse_ratios_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_reuse_ratios(read_table(spark, root, "catalogue_entries"))


def catalog_by_region_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_by_region(spark, read_table(spark, root, "catalogue_entries"), read_table(spark, root, "pa_registry"))


def catalog_reuse_by_region_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_reuse_by_region(
        spark, read_table(spark, root, "catalogue_entries"), read_table(spark, root, "pa_registry")
    )


def catalog_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_categories(read_table(spark, root, "catalogue_entries"))


def catalog_audiences_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_audiences(read_table(spark, root, "catalogue_entries"))


def catalog_category_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_category_counts(read_table(spark, root, "catalogue_entries"))


def catalog_vitality_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_vitality_by_category(read_table(spark, root, "catalogue_entries"))


def registry_region_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    """The PA code to region dimension, the latest registry row winning per lower-cased code."""
    return registry_regions(read_table(spark, root, "pa_registry"))


def pa_registry_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return pa_registry_conflicts(read_table(spark, root, "pa_registry"))


def pa_adoption_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return pa_adoption_profile(
        read_table(spark, root, "pa_registry"), read_table(spark, root, "onboarding_registrations"),
        read_table(spark, root, "catalogue_entries"))


def onboarding_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return onboarding_daily(
        read_table(spark, root, "onboarding_registrations"), read_table(spark, root, "catalogue_entries")
    )


def onboarding_first_registrations_job(spark: SparkSession, root: str) -> DataFrame:
    return onboarding_first_registrations(read_table(spark, root, "onboarding_registrations"))


def catalogue_entry_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Rule report over the catalogue; flagged entries are written to a quarantine table."""
    entries = read_table(spark, root, "catalogue_entries")
    checked, rules = _entry_rules(entries, read_table(spark, root, "pa_registry"))
    checked.where(any_rule_broken(rules)).select(*entries.columns).write.mode("errorifexists").parquet(
        fresh_dir(spark, "quarantine/catalogue_entries")
    )
    return rule_violations(checked, ["list_pos"], rules)


def catalogue_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the five catalogue tables, each from a scan of only the fields it uses."""
    entries = read_table(spark, root, "catalogue_entries")
    registry = read_table(spark, root, "pa_registry")
    onboarding = read_table(spark, root, "onboarding_registrations")
    target = f"{shared_dir(spark)}/civicpulse/published"
    tables = {
        "catalog_daily": catalog_daily(entries),
        "catalog_by_region": catalog_by_region(spark, entries, registry),
        "catalog_categories": catalog_categories(entries),
        "catalog_audiences": catalog_audiences(entries),
        "onboarding_daily": onboarding_daily(onboarding, entries),
    }
    written = {name: publish_table(df, name, target) for name, df in tables.items()}
    return published_row_counts(spark, written)
