"""The metric store, its reports and the views across services.

Names, codes, places and days in the rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from civicpulse.plans import catalog, community, regions
from civicpulse.sources.schemas import schema_of

day = dt.date.fromisoformat
ROWS = "source string, timestamp date, metric string, value double"


def test_contributor_retention(spark):
    commits = [("Ada", "2022-01-31"), ("Ada", "2022-01-31"), ("Ada", "2022-03-01"), ("ada", "2022-03-02"), ("Bo", "2022-01-01"),
               (None, "2022-01-01"), ("Cy", "no date"), ("Bo", "2023-01-01")]
    rows = [(i, "commits", "r", None, None, {"author": {"name": name, "date": at}}, None, dt.datetime(2023, 1, 5)) for i, (name, at) in enumerate(commits)]
    got = {tuple(r) for r in community.code_contributor_retention(spark.createDataFrame(rows, schema_of("code_records"))).collect()}
    january, march = day("2022-01-01"), day("2022-03-01")
    assert got == {(january, 0, 2, 2, 1.0), (january, 2, 2, 1, 0.5), (march, 0, 1, 1, 1.0)}


def test_municipality_sources_check(spark):
    text = "codice_istat string, {} string, provincia string, regione string"
    cards = spark.createDataFrame([
        ("1", " FORLÌ", "FC", None), ("2", "Alba", "CN", "Piemonte"), ("3", None, "TO", "Piemonte"), (None, "x", "x", "x"),
    ], text.format("comune"))
    states = spark.createDataFrame([("1", "Forlì", "fc ", ""), ("2", "Alba", None, "Lazio"), ("4", "Bra", "CN", "Piemonte")], text.format("nome"))
    assert {tuple(r) for r in regions.municipality_sources_check(cards, states).collect()} == {
        ("2", "province", "CN", None), ("2", "region", "Piemonte", "Lazio"), ("3", "only_cards", None, None), ("4", "only_migration", None, "Bra")}


def test_pa_adoption_profile(spark):
    registry = spark.createDataFrame([(1, "C_1", "Old", "Lazio"), (2, "c_1", "New", None), (3, None, "x", "x")], schema_of("pa_registry"))
    joined = spark.createDataFrame([(1, "c_1", "2020-02-02T00:00"), (2, "C_1", None), (3, "c_2", "soon")], schema_of("onboarding_registrations"))
    entry = lambda pos, code, release, used: {
        "list_pos": pos, "publiccode": {"it": {"riuso": {"codiceIPA": code}}, "releaseDate": release, "usedBy": used}}
    entries = spark.createDataFrame(
        [entry(1, "C_1", "2021-01-01", ["c_3", "C_3", None]), entry(2, "c_1", None, ["c_3"]), entry(3, None, "2019-01-01", None)],
        schema_of("catalogue_entries"))
    assert {tuple(r) for r in catalog.pa_adoption_profile(registry, joined, entries).collect()} == {
        ("c_1", "New", None, day("2019-05-01"), day("2021-01-01"), 2, 0), ("c_2", None, None, None, None, 0, 0),
        ("c_3", None, None, None, None, 0, 2)}
