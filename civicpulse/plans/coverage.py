"""Electronic ID card rollout: municipality cleaning and coverage by geography.

One row per municipality in; every coverage table is a single conditional
aggregate (one shuffle), and the national row is a global aggregate over the
regional rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.functions.dates import date_lit, month_start, parse_dmy
from civicpulse.functions.numeric import percent_2dp, sum_or_zero
from civicpulse.functions.text import is_blank, is_digits
from civicpulse.operators.ordered import running_total
from civicpulse.operators.reshape import any_rule_broken, rule_violations
from civicpulse.sources.sinks import publish_table, published_row_counts
from civicpulse.sources.tables import fresh_dir, read_table, shared_dir

DATE_COLUMNS = [
    "installazione_prevista_dal", "installazione_prevista_al", "data_prima_installazione",
    "data_ultima_installazione", "data_prima_attivazione_smart_card_operatore", "data_prima_emissione",
]
COUNT_COLUMNS = [
    "minuti_impiegati_per_emissione", "totale_cie_in_spedizione", "totale_cie_emesse_ultimi_3_mesi",
    "totale_cie_emesse", "smart_card_operatore_attivate", "totale_cittadini_registrati_in_agendacie",
    "percentuale_cie_emesse_ultimi_3_mesi",
]
NO_DATE = "1900-01-01"
INSTALLED = "Installato"


def _installed() -> Column:
    return F.col("stato_comune") == INSTALLED


def card_municipalities(rollout: DataFrame) -> DataFrame:
    """Fill missing dates (1900-01-01) and counts (0) and parse the day/month/year dates."""
    dates = {
        c: F.when(F.col(c).isNull() | (F.col(c) == ""), date_lit(NO_DATE)).otherwise(parse_dmy(c))
        for c in DATE_COLUMNS
    }
    counts = {c: F.coalesce(F.col(c), F.lit(0).cast(rollout.schema[c].dataType)) for c in COUNT_COLUMNS}
    return rollout.withColumns({**dates, **counts})


def card_coverage_regions(municipalities: DataFrame, keep_unreached: bool = False) -> DataFrame:
    """Per region: population, population reached, cards issued and three percentage pairs.

    Regions without any installed municipality are left out unless
    ``keep_unreached``; municipalities without a region are not counted.
    """
    per = municipalities.where(F.col("regione").isNotNull()).groupBy(F.col("regione").alias("Regione")).agg(
        sum_or_zero(F.col("popolazione")).alias("Popolazione"),
        sum_or_zero(F.when(_installed(), F.col("popolazione"))).alias("Raggiunta"),
        sum_or_zero(F.col("totale_cie_emesse")).alias("CIE"),
        F.count_if(_installed()).alias("_n_installed"),
    )
    if not keep_unreached:
        per = per.where(F.col("_n_installed") > 0)
    reached = percent_2dp(F.col("Raggiunta"), F.col("Popolazione"))
    cards = percent_2dp(F.col("CIE"), F.col("Popolazione"))
    cards_reached = percent_2dp(F.col("CIE"), F.col("Raggiunta"))
    return per.select(
        "Regione", "Popolazione", "Raggiunta", "CIE",
        reached.alias("%Raggiunta"), (F.lit(100.0) - reached).alias("%Non Raggiunta"),
        cards.alias("%CIE"), (F.lit(100.0) - cards).alias("%NoCIE"),
        cards_reached.alias("%CIE Pop raggiunta"), (F.lit(100.0) - cards_reached).alias("%CIE Pop non raggiunta"),
    )


def card_coverage_national(regions: DataFrame) -> DataFrame:
    """National totals over the regional rows, with two percentage pairs."""
    sums = regions.agg(
        sum_or_zero(F.col("Popolazione")).alias("Popolazione"),
        sum_or_zero(F.col("Raggiunta")).alias("Raggiunta"),
        sum_or_zero(F.col("CIE")).alias("CIE"),
    )
    reached = percent_2dp(F.col("Raggiunta"), F.col("Popolazione"))
    cards = percent_2dp(F.col("CIE"), F.col("Popolazione"))
    return sums.select(
        "Popolazione", "Raggiunta", "CIE",
        reached.alias("%Raggiunta"), (F.lit(100.0) - reached).alias("%NonRaggiunta"),
        cards.alias("%CIE"), (F.lit(100.0) - cards).alias("%NonCIE"),
    )


def card_coverage_by_province(rollout: DataFrame) -> DataFrame:
    """Per (region, province): municipalities, installed, population, reached, cards, share reached."""
    per = rollout.groupBy(F.col("regione").alias("Regione"), F.col("provincia").alias("Provincia")).agg(
        F.count(F.lit(1)).alias("municipalities"),
        F.count_if(_installed()).alias("installed"),
        sum_or_zero(F.col("popolazione")).alias("Popolazione"),
        sum_or_zero(F.when(_installed(), F.col("popolazione"))).alias("Raggiunta"),
        sum_or_zero(F.col("totale_cie_emesse")).alias("CIE"),
    )
    return per.withColumn("pct_reached", percent_2dp(F.col("Raggiunta"), F.col("Popolazione")))


def card_installations_monthly(municipalities: DataFrame) -> DataFrame:
    """Municipalities reaching card issuance per month of first installation, with the running total."""
    first = F.col("data_prima_installazione")
    installed = municipalities.where(_installed() & first.isNotNull() & (first != date_lit(NO_DATE)))
    monthly = installed.groupBy("regione", month_start(first).alias("month")).agg(
        F.count(F.lit(1)).alias("installed"), sum_or_zero(F.col("popolazione")).alias("population")
    )
    return running_total(monthly, ["regione"], "month", "installed", "cumulative_installed")


def card_rollout_rules() -> list:
    """The rules that would distort coverage: code, region, population, state, date."""
    bad_dates = [
        F.when(F.col(c).isNotNull() & (F.col(c) != "") & parse_dmy(c).isNull(), F.col(c)) for c in DATE_COLUMNS
    ]
    first_bad = F.coalesce(*bad_dates)
    state = F.col("stato_comune")
    rules = [
        ("code", ~is_digits("codice_istat"), F.col("codice_istat")),
        ("region", is_blank("regione"), F.col("regione")),
        ("population", F.col("popolazione").isNull() | (F.col("popolazione") == 0), F.col("popolazione")),
        ("state", state.isNull() | ((F.lower(F.trim(state)) == "installato") & (state != INSTALLED)), state),
        ("date", first_bad.isNotNull(), first_bad),
    ]
    return rules


def card_rollout_check(rollout: DataFrame) -> DataFrame:
    """Municipalities and the rules they break, one row per broken rule."""
    return rule_violations(rollout, ["codice_istat"], card_rollout_rules())


# ---------------------------------------------------------------- jobs over a table folder

def _rollout(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "card_rollout")


def card_municipalities_job(spark: SparkSession, root: str) -> DataFrame:
    return card_municipalities(_rollout(spark, root))


def card_coverage_regions_job(spark: SparkSession, root: str) -> DataFrame:
    return card_coverage_regions(card_municipalities(_rollout(spark, root)))


def card_coverage_national_job(spark: SparkSession, root: str) -> DataFrame:
    return card_coverage_national(card_coverage_regions_job(spark, root))


def card_coverage_by_province_job(spark: SparkSession, root: str) -> DataFrame:
    return card_coverage_by_province(_rollout(spark, root))


def card_installations_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    return card_installations_monthly(card_municipalities(_rollout(spark, root)))


def card_rollout_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Rule report over the rollout file; flagged municipalities go to a quarantine table."""
    rollout = _rollout(spark, root)
    rollout.where(any_rule_broken(card_rollout_rules())).write.mode("errorifexists").parquet(
        fresh_dir(spark, "quarantine/card_rollout")
    )
    return card_rollout_check(rollout)


def card_coverage_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish municipality, region and national coverage; each derives from the published level below."""
    target = f"{shared_dir(spark)}/civicpulse/published"
    written = {"card_municipalities": publish_table(card_municipalities(_rollout(spark, root)), "card_municipalities", target)}
    municipalities = spark.read.parquet(written["card_municipalities"])
    written["card_coverage_regions"] = publish_table(card_coverage_regions(municipalities), "card_coverage_regions", target)
    regions = spark.read.parquet(written["card_coverage_regions"])
    written["card_coverage_national"] = publish_table(card_coverage_national(regions), "card_coverage_national", target)
    return published_row_counts(spark, written)
