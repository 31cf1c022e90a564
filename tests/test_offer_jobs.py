"""History, best offers, venue links, audits and publishing against plain versions over the stored tables."""

from __future__ import annotations

import datetime as dt
import itertools
import re
import unicodedata
from collections import defaultdict

import pytest

from promocat.operators.best_offers import best_banks
from promocat.operators.venues import link_names
from promocat.plans import feed_jobs, offer_jobs
from promocat.sources import publishing
from tests.oracle import duck, rows

DAYS = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir) -> str:
    return f"{data_dir}/{request.param}"


def by_text(found) -> list[tuple]:
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in found), key=lambda row: tuple(map(str, row)))


def plain_days(label: str | None) -> set[str]:
    fold = lambda t: "".join(c for c in unicodedata.normalize("NFD", t or "") if not unicodedata.combining(c)).lower()
    text, names = fold(label), [fold(d) for d in DAYS]
    if "todos los dias" in text:
        return set(DAYS)
    found = {d for d, n in zip(DAYS, names) if n in text}
    for a, b in re.findall("(" + "|".join(names) + ") a (" + "|".join(names) + ")", text):
        i = names.index(a)
        while names[i % 7] != b:
            found.add(DAYS[i % 7])
            i += 1
    return found


def test_offer_history(spark, root) -> None:
    fields = "restaurant_id, bank_id, card_type_id, location_id, valid_days, discount_pct, discount_cap"
    stored = rows(duck(root, f"SELECT offer_id, snapshot_date, {fields} FROM offer_snapshots ORDER BY ALL"))
    dates = sorted({r[1] for r in stored})
    expected = []
    for offer, own in itertools.groupby(stored, key=lambda r: r[0]):
        versions: list[list] = []
        for _, date, *same in own:
            at = dates.index(date)
            if versions and versions[-1][1] == at - 1 and versions[-1][4] == same:
                versions[-1][1:3] = at, versions[-1][2] + 1
            else:
                reason = "new" if not versions else "returned" if versions[-1][1] < at - 1 else "changed"
                versions.append([at, at, 1, reason, same])
        expected += [(offer, i, dates[a], dates[b], n, b == len(dates) - 1, reason, *same) for i, (a, b, n, reason, same) in enumerate(versions, 1)]
    found = offer_jobs.offer_history(spark, root).collect()
    assert by_text(found) == by_text(expected)
    assert sum(r["snapshots"] for r in found) == len(stored)


def current(root: str) -> list[tuple]:
    return rows(duck(root, "SELECT offer_id, restaurant_id, bank_id, location_id, valid_days, discount_pct FROM offer_snapshots "
                           "WHERE snapshot_date = (SELECT max(snapshot_date) FROM offer_snapshots) AND discount_pct BETWEEN 1 AND 100"))


def test_best_offers_by_day(spark, root) -> None:
    places = {r[0] for r in rows(duck(root, "SELECT location_id FROM places"))} - {"all"}
    usable = defaultdict(list)
    for offer, venue, bank, place, label, pct in current(root):
        for day in plain_days(label):
            for at in places if place == "all" else {place} & places:
                usable[bank, at, day].append((-pct, offer, venue))
    expected = [(*k, len(v), min(v)[1], min(v)[2], -min(v)[0]) for k, v in usable.items()]
    assert by_text(offer_jobs.best_offers_by_day(spark, root).collect()) == by_text(expected)


def test_best_bank_wallet(spark, root) -> None:
    names = sorted(r[0] for r in rows(duck(root, "SELECT bank_id FROM banks")))
    best: dict[tuple, dict] = defaultdict(dict)
    for _, venue, bank, _, label, pct in current(root):
        for day in plain_days(label) if venue and bank in names else ():
            best[venue, day][bank] = max(pct, best[venue, day].get(bank, 0))
    found, before = offer_jobs.best_bank_wallet(spark, root).orderBy("size").collect(), 0
    assert [r["size"] for r in found] == list(range(1, len(names) + 1))
    for row in found:
        value, chosen = 0, None
        for banks in itertools.combinations(names, row["size"]):
            own = sum(max((p for b, p in offers.items() if b in banks), default=0) for offers in best.values())
            if chosen is None or own > value:
                value, chosen = own, banks
        assert tuple(row) == (row["size"], list(chosen), value, value - before)
        before = value


def test_too_many_banks(spark) -> None:
    offers = spark.createDataFrame([], "restaurant_id string, bank_id string, valid_days string, discount_pct int")
    with pytest.raises(ValueError):
        best_banks(offers, spark.range(30).selectExpr("string(id) AS bank_id"))


def test_daily_summary(spark, root) -> None:
    venues = {r["restaurant_id"]: r for r in feed_jobs.build_venues_job(spark, root).collect()}
    stored = rows(duck(root, "SELECT snapshot_date, bank_id, restaurant_id, location_id, valid_days, discount_pct, discount_cap FROM offer_snapshots"))
    dates, usable = sorted({r[0] for r in stored}), defaultdict(list)
    for date, bank, venue, place, label, pct, cap in stored:
        if venue in venues and pct is not None and 1 <= pct <= 100 and DAYS[date.weekday()] in plain_days(label):
            usable[date, bank, venue].append((pct, cap, place))
    expected = []
    for (date, bank, venue), offers in usable.items():
        pct = max(o[0] for o in offers)
        caps, places = zip(*[o[1:] for o in offers if o[0] == pct])
        everywhere = "all" in places or venues[venue]["category"] == "Antojo"
        before = [d for d in dates if d < date and d.weekday() == date.weekday()]
        last = max((o[0] for o in usable.get((before[-1], bank, venue), ())), default=None) if before else None
        change = "new" if last is None else "better" if pct > last else "worse" if pct < last else "same"
        expected.append((date, bank, venue, venues[venue]["name"], pct, None if None in caps else max(caps),
                         ("all",) if everywhere else tuple(sorted(set(places))), change))
    assert by_text(offer_jobs.daily_summary(spark, root).collect()) == by_text(expected)


def test_link_venue_names(spark, root) -> None:
    found = offer_jobs.link_venue_names(spark, root).collect()
    ids = {r["normalized_name"]: r["restaurant_id"] for r in found}
    roots = {n: min([(len(m), m) for m in ids if len(m) >= 8 and m in n], default=(0, n))[1] for n in ids}
    assert {r["normalized_name"]: (r["root_id"], r["variants"]) for r in found} == {
        n: (ids[r], sum(other == r for other in roots.values())) for n, r in roots.items()}


def test_names_with_a_frequent_beginning(spark) -> None:
    names = [f"CAFETERIA{i:04}" for i in range(300)] + ["PROMOCAFETERIA0007", "CAFE", "CAFE0007"]
    found = link_names(spark.createDataFrame([(n.lower(), n) for n in names], "restaurant_id string, normalized_name string"))
    assert {r["restaurant_id"]: r["variants"] for r in found.filter("root_id <> restaurant_id OR variants > 1").collect()} == {
        "cafeteria0007": 2, "promocafeteria0007": 2}


def test_audit_against_pages(spark, root) -> None:
    keys = {r["title"]: r for r in feed_jobs.venue_keys(spark, root).collect()}
    pcts = {r["record_id"]: r["discount_pct"] for r in feed_jobs.extract_discount(spark, root).collect()}
    runs, feed = defaultdict(set), {}
    for record, source, day, run, title in rows(duck(root, "SELECT record_id, source, dt, run_id, title FROM feed_records WHERE title IS NOT NULL")):
        if keys[title]["normalized_name"] and (pcts[record] or 0) > 0:
            runs[source, keys[title]["restaurant_id"], day, run].add(pcts[record])
    for (source, venue, *_), found in sorted(runs.items()):
        feed[source, venue] = sorted(found)
    got = {(r["source"], r["restaurant_id"]): r for r in offer_jobs.audit_against_pages(spark, root).collect()}
    assert {k: r["feed_pcts"] for k, r in got.items() if r["feed_pcts"]} == feed
    newest: dict[tuple, tuple] = {}
    for source, url, fetched, page, status, html in rows(duck(root, "SELECT source, url, fetched_at, page_id, http_status, html FROM venue_pages")):
        key = source, url.split("?")[0]
        newest[key] = max(newest.get(key, (dt.datetime.min, 0, 0, "")), (fetched, page, status, html or ""))
    shown = [re.search(r'class="banner"><h1>([^<]+)</h1><div class="pct">([0-9]+)', html) for _, _, status, html in newest.values() if status == 200]
    assert sum(len(r["page_pcts"]) for r in got.values()) <= len([s for s in shown if s]) and any(r["page_pcts"] for r in got.values()) == any(shown)
    for row in got.values():
        a, b = row["feed_pcts"], row["page_pcts"]
        assert row["verdict"] == ("no page" if not b else "no feed" if not a else "agree" if a == b else "overstated" if a[-1] > b[-1] else "differ")


def test_publishing_twice_adds_nothing(spark, root, tmp_path) -> None:
    store, live = str(tmp_path / "store"), {}
    first = by_text(offer_jobs.publish_versions(spark, root, store).collect())
    for bank, version, action, day, run, _, is_live in sorted(first, key=lambda r: (r[0], r[1])):
        own = live.setdefault(bank, [])
        assert version == len(own) + 1 and (action == "publish" or (day, run) == own[-2])
        own.append((day, run))
    assert all(is_live == (version == len(live[bank])) for bank, version, *_, is_live in first)
    assert by_text(offer_jobs.publish_versions(spark, root, store).collect()) == first
    expected = sum(r[5] for r in first if r[6])
    assert publishing.live_records(spark, store).count() == expected


def test_rollback_needs_two_versions(spark, tmp_path) -> None:
    store, day = str(tmp_path / "store"), dt.date(2026, 3, 2)
    records = spark.createDataFrame([("a", day, "r1", 1), ("a", day, "r2", 2), ("a", day, "r2", 2), ("b", day, "r1", 3)],
                                    "bank_id string, dt date, run_id string, record_id int")
    publishing.publish(store, records.select("bank_id", "dt", "run_id"), records)
    publishing.roll_back(spark, store, "wrong caps")
    publishing.roll_back(spark, store, "wrong caps")
    found = publishing.versions(spark, store).select("bank_id", "version", "action", "run_id", "records", "is_live").collect()
    assert by_text(found) == [("a", 1, "publish", "r1", 1, False), ("a", 2, "publish", "r2", 1, False), ("a", 3, "rollback", "r1", 1, True),
                              ("b", 1, "publish", "r1", 1, True)]
    assert sorted(r["record_id"] for r in publishing.live_records(spark, store).collect()) == [1, 3]
