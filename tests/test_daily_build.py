"""Days, places and discounts of the daily build, and its checks, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from promocat.functions.days import WEEKDAYS
from promocat.operators import history, quality
from promocat.operators.rows import text_days
from promocat.plans import build
from promocat.sources.feeds import read_feed
from promocat.sources.tables import latest_date_rows, table

DAY = dt.date(2026, 3, 2)


def test_days_inside_texts(spark):
    cases = {"Lunes a Viernes. 40% de dcto": WEEKDAYS[:5], "jue. 25% de dcto": ["Jueves"], "L-V. Hasta $15.000": WEEKDAYS[:5],
             "JUEVES 19:00": ["Jueves"], "lun y Ju. Tope": ["Lunes", "Jueves"], "Válido de sábado a lunes con tarjeta":
             ["Lunes", "Sábado", "Domingo"], "20% los martes y de jueves a sábado": ["Martes", "Jueves", "Viernes", "Sábado"],
             "Consultar en local": None, "": None, None: None}
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", text_days(F.col("t")).alias("d"))
    assert {r["t"]: r["d"] for r in rows.collect()} == cases


def feed_rows(spark, data_dir, rows):
    """Feed records with the given fields, all others NULL."""
    schema = table(spark, f"{data_dir}/sf0.001", "feed_records").schema
    full = [{**{f.name: None for f in schema}, "record_id": i, "record_pos": i, "dt": DAY, "run_id": "r1", **r}
            for i, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r[f.name] for f in schema) for r in full], schema)


def test_no_offer_is_lost(spark, data_dir, tmp_path):
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(tmp_path))
    feed = feed_rows(spark, data_dir, [
        {"source": "oriente", "title": "Mesa Uno", "location": "Varios", "description": "En Nelén", "discount_number": "20"},
        {"source": "oriente", "title": "Mesa Dos", "location": None, "description": None, "discount_number": "20"},
        {"source": "norte", "title": "Mesa Tres", "commune": "Coremi", "recurrence": "Martes"},
        {"source": "central", "title": "Mesa Cuatro", "discount_number": "30", "active_days": ["LU"],
         "location_details": [("Coremi", None), ("Nelén", "Martes y jueves")]},
        {"source": "valle", "title": "Mesa Cinco", "discount_text": "10% dcto", "conditions": "Solo los jueves en Coremi",
         "recurrence": "Martes"}])
    places = spark.createDataFrame([("nelen", "Nelén"), ("coremi", "Coremi")], "location_id string, commune string")
    cards = spark.createDataFrame([("c1", "oriente", "Visa Oro", 1)], "card_type_id string, bank_id string, card_name string, tier int")
    vocab = spark.createDataFrame([], "vocab string, term string, label string, position int")
    rows = build.normalize_sources(feed, places, cards, vocab).select("bank_id", "location_id", "valid_days", "discount_pct")
    found = {tuple(r)[:3] for r in rows.collect()}
    assert {f for f in found if f[0] != "oriente"} == {
        ("norte", "coremi", "Martes"), ("central", "coremi", "Lunes"), ("central", "nelen", "Martes"),
        ("central", "nelen", "Jueves"), ("valle", "coremi", "Jueves")}
    assert {f[1] for f in found if f[0] == "oriente"} == {"nelen", "stgo"}


def test_facts_of_each_source(spark, data_dir, tmp_path):
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(tmp_path))
    when = dt.datetime(2026, 3, 2, 6)
    feed = feed_rows(spark, data_dir, [
        {"source": "norte", "title": "Mesa Uno", "commune": "Coremi", "recurrence": "Martes", "discount_text": "20%",
         "conditions": "Tope máximo $5.000", "description": "Tarjetas Legend"},
        {"source": "norte", "title": "Mesa Uno", "commune": "Coremi", "recurrence": "Martes", "discount_text": "20%",
         "conditions": "Tope máximo $5.000", "description": "Tarjetas Black"},
        {"source": "central", "title": "Mesa Dos", "discount_number": "30%", "active_days": ["LU"], "address": "Uno 1, Coremi y Dos 2, Nelén",
         "card_types": ["Elite"]},
        {"source": "cordillera", "title": "Mesa Tres", "discount_text": "10%", "location": "Coremi, Nelén", "recurrence": "vie",
         "conditions": "Débito o Signature", "scraped_at": when}])
    places = spark.createDataFrame([("nelen", "Nelén", "commune"), ("coremi", "Coremi", "commune")], "location_id string, commune string, location_type string")
    cards = spark.createDataFrame([("n1", "norte", "Tarjetas Black", 1), ("n2", "norte", "Tarjetas Legend", 2), ("c1", "central", "Elite", 1),
                                   ("d1", "cordillera", "Tarjeta Débito", 1), ("d2", "cordillera", "Signature", 2)],
                                  "card_type_id string, bank_id string, card_name string, tier int")
    vocab = spark.createDataFrame([], "vocab string, term string, label string, position int")
    rows = build.source_facts(feed, places, cards, vocab)
    found = sorted(tuple(r) for r in rows.select("bank_id", "location_id", "valid_days", "discount_pct", "card_type_id", "discount_cap", "address").collect())
    assert found == [("central", "coremi", "Lunes", 30, "c1", None, "Uno 1, Coremi"), ("central", "nelen", "Lunes", 30, "c1", None, "Dos 2, Nelén"),
                     ("cordillera", "coremi", "Viernes", 10, "d2", None, None), ("cordillera", "nelen", "Viernes", 10, "d2", None, None),
                     ("norte", "coremi", "Martes", 20, "n2", 5000, None)]
    assert rows.select("offer_id").distinct().count() == 5


def test_diff_needs_both_dates(spark):
    row = lambda day, offer: (dt.date(2026, 3, day), offer, "v", "b", "c", "p", "Lunes", 10, None)
    snaps = spark.createDataFrame([row(2, "a"), row(4, "b")], "snapshot_date date, offer_id string, restaurant_id string, "
                                  "bank_id string, card_type_id string, location_id string, valid_days string, discount_pct int, "
                                  "discount_cap int")
    kinds = lambda day: sorted((r["diff_type"], r["offer_id"]) for r in history.diff_for_date(snaps, day).collect())
    assert kinds("2026-03-02") == [] and kinds("2026-03-03") == []
    assert kinds("2026-03-04") == [("added", "b"), ("removed", "a")]


def test_latest_date_prunes_a_partitioned_store(spark, tmp_path):
    rows = spark.createDataFrame([(1, DAY), (2, dt.date(2026, 3, 3))], "n int, snapshot_date date")
    history.write_partitioned(rows, str(tmp_path / "s"), "snapshot_date")
    latest = latest_date_rows(spark.read.parquet(str(tmp_path / "s")))
    assert [r["n"] for r in latest.collect()] == [2]
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan and "ubquery" in plan.split("PartitionFilters:")[1][:120]


def test_feed_files_of_one_array(spark, tmp_path):
    (tmp_path / "a.json").write_text(json.dumps([{"title": "Uno", "n": 1}, {"title": "Dos"}]))
    (tmp_path / "b.json").write_text("[]")
    schema = spark.createDataFrame([], "title string, n int").schema
    rows = read_feed(spark, str(tmp_path), schema).select("record_pos", "title", "n").collect()
    assert sorted(map(tuple, rows)) == [(0, "Uno", 1), (1, "Dos", None)]


@pytest.mark.parametrize("check, offer, record, status", [
    ("M1", None, {}, "FAIL"), ("M2", {"location_id": None}, {}, "FAIL"), ("M3", {"valid_days": "Consultar"}, {}, "FAIL"),
    ("M4", {"card_type_id": None}, {}, "FAIL"), ("M5", {"discount_pct": 120}, {}, "FAIL"),
    ("M6", {}, {"cap_unlimited": True, "discount_cap": "5000"}, "FAIL"), ("M7", {}, {"expiration_date": None}, "WARN")])
def test_each_quality_check_can_change(spark, data_dir, check, offer, record, status):
    good = {"bank_id": "b", "dt": DAY, "run_id": "r1", "location_id": "p", "valid_days": "Lunes", "card_type_id": "c",
            "discount_pct": 10, "discount_cap": None}
    kinds = "bank_id string, dt date, run_id string, location_id string, valid_days string, card_type_id string, discount_pct int, discount_cap int"

    def statuses(offers, record):
        feed = feed_rows(spark, data_dir, [{"source": "b", "expiration_date": "2026-04-01", **record}])
        frame = spark.createDataFrame([tuple(o.values()) for o in offers], kinds)
        checks = quality.quality_checks(frame, ["bank_id", "dt", "run_id"], runs=quality.feed_run_stats(feed))
        return {k: v["status"] for k, v in checks.first()["checks"].items()}

    found = statuses([good], {})
    name = next(k for k in found if k.startswith(check))
    assert found[name] == "PASS"
    assert statuses([] if offer is None else [{**good, **offer}], record)[name] == status
