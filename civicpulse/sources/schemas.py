"""Declared schemas of the landed input tables.

Every job reads its inputs with these schemas instead of trusting whatever a
file happens to carry, so a renamed or retyped column fails at the scan and
codes such as ``codice_istat`` are never re-inferred as numbers.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_PROVIDERS_DDL = ", ".join(
    f"{name} BIGINT"
    for name in (
        "aurora_id", "boreale_id", "corallo_id", "delta_id", "eridano",
        "fenice", "girasole", "helios", "iride", "lince",
    )
)

TABLE_DDL: dict[str, str] = {
    "identity_weekly": f"feed STRING, year INT, week INT, {_PROVIDERS_DDL}, total BIGINT",
    "identity_requests": (
        "UID BIGINT, NUM_SETTIMANA STRING, COMUNE STRING, FASCIA_ETA INT, SESSO INT, "
        "MODALITA_RILASCIO INT, ID_RICHIESTE BIGINT, ID_RILASCIATE BIGINT, "
        "ID_LAVORAZIONE BIGINT, RICHIESTE_CANCELLATE BIGINT, ID_CANCELLATE BIGINT, "
        "TEMPI_MEDI BIGINT, NOTE STRING"
    ),
    "card_rollout": (
        "codice_istat STRING, comune STRING, provincia STRING, regione STRING, "
        "stato_comune STRING, popolazione BIGINT, installazione_prevista_dal STRING, "
        "installazione_prevista_al STRING, data_prima_installazione STRING, "
        "data_ultima_installazione STRING, data_prima_attivazione_smart_card_operatore STRING, "
        "data_prima_emissione STRING, minuti_impiegati_per_emissione DOUBLE, "
        "totale_cie_in_spedizione BIGINT, totale_cie_emesse_ultimi_3_mesi BIGINT, "
        "totale_cie_emesse BIGINT, smart_card_operatore_attivate BIGINT, "
        "totale_cittadini_registrati_in_agendacie BIGINT, "
        "percentuale_cie_emesse_ultimi_3_mesi DOUBLE"
    ),
    "pa_registry": "reg_pos BIGINT, cod_amm STRING, des_amm STRING, Regione STRING",
    "catalogue_entries": (
        "list_pos BIGINT, slug STRING, vitalityDataChart ARRAY<DOUBLE>, "
        "publiccode STRUCT<releaseDate: STRING, usedBy: ARRAY<STRING>, "
        "categories: ARRAY<STRING>, intendedAudience: STRUCT<scope: ARRAY<STRING>>, "
        "it: STRUCT<riuso: STRUCT<codiceIPA: STRING>>>"
    ),
    "onboarding_registrations": "entry_pos BIGINT, ipa STRING, timestamp STRING",
    "code_records": (
        "rec_id BIGINT, endpoint STRING, repo STRING, login STRING, created_at STRING, "
        "commit STRUCT<author: STRUCT<name: STRING, date: STRING>>, "
        "pull_request MAP<STRING, STRING>, landed_at TIMESTAMP"
    ),
    "forum_records": (
        "kind STRING, id BIGINT, created_at STRING, last_seen_at STRING, reads BIGINT, "
        "actions_summary ARRAY<STRUCT<id: INT, count: BIGINT>>"
    ),
    "chat_records": (
        "kind STRING, channel_id STRING, member_id STRING, is_bot BOOLEAN, "
        "is_deleted BOOLEAN, created BIGINT, is_archived BOOLEAN, ts STRING, "
        "replies ARRAY<STRING>"
    ),
    "newsletter_members": (
        "item_pos BIGINT, address STRING, subscribed BOOLEAN, vars MAP<STRING, STRING>"
    ),
    "report_rows": "report STRING, site STRING, day STRING, row_pos INT, cells ARRAY<STRING>",
    "chat_member_runs": "landing_pos BIGINT, run_at TIMESTAMP, member_id STRING, is_bot BOOLEAN, is_deleted BOOLEAN",
    "migration_records": "record_pos BIGINT, feed STRING, fields MAP<STRING, STRING>",
}


def schema_of(table: str) -> StructType:
    """The declared :class:`StructType` of a landed table."""
    return StructType.fromDDL(TABLE_DDL[table])
