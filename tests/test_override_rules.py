"""Ordered hand corrections against a plain-Python application of the same rules.

Offers, venues and rules are small rows built here (made up for the test), with
odd rows: NULL offer values, an offer without a venue, upper-case accented
names, rules that match nothing, rules that match several times.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re

from pyspark.sql import functions as F

from promocat.operators import overrides as ov

DAY = dt.date(2026, 3, 31)
RUN_TS = dt.datetime(2026, 3, 31, 6, 0, 0)
OFFER_COLS = ["offer_id", "restaurant_id", "bank_id", "card_type_id", "location_id", "address", "valid_days",
              "discount_pct", "discount_cap", "venue_name", "category", "is_chain", "cuisine_type", "instagram",
              "snapshot_date", "scraped_at"]
OFFER_TYPES = ("offer_id string, restaurant_id string, bank_id string, card_type_id string, location_id string, "
               "address string, valid_days string, discount_pct int, discount_cap int, venue_name string, "
               "category string, is_chain boolean, cuisine_type string, instagram string, snapshot_date date, "
               "scraped_at timestamp_ntz")
VENUE_TYPES = ("restaurant_id string, normalized_name string, name string, category string, cuisine_type string, "
               "is_chain boolean, instagram string")

VENUES = [
    ("v1", "CHURRERIA", "CHURRERÍA del Centro", "Antojo", "Churros", False, None),
    ("v2", "PIZZAMIA", "Pizza Mía", "Restaurante", None, True, None),
    ("v3", "SUSHIYA", "Sushi Ya", "Restaurante", None, False, None),
    ("v4", "ELNANDU", "El Ñandú", None, None, False, None),
]
OFFERS = [
    ("o1", "v1", "andino", "c1", "stgo", None, "Lunes", 20, 5000),
    ("o2", "v2", "andino", "c2", "nunoa", None, "Martes", 30, None),
    ("o3", "v2", "pacifico", "c3", "stgo", None, "Todos los días", 25, 10000),
    ("o4", "v3", "pacifico", None, None, None, None, None, None),
    ("o5", "v4", "sur", "c4", "all", "Calle 1", "Viernes", 15, 3000),
    ("o6", "v9", "sur", "c4", "stgo", None, "Lunes", 10, None),
    ("o7", "v1", "sur", "c5", "stgo", None, "Lunes", 20, 5000),
]
RULE_COLS = ["rule_id", "seq", "action", "bank_id", "venue_pattern", "when_days", "when_location", "when_discount",
             "set_column", "set_value", "branch_address", "branch_location", "valid_until"]
RULES = [
    (1, 1, "patch_offer", "andino", "(?i)churrería", None, None, None, "discount_pct", "35", None, None, None),
    (2, 2, "patch_offer", None, "Pizza", "Martes", None, None, "location_id", "prov", None, None, None),
    (3, 3, "patch_offer", None, ".*", None, None, None, "valid_days", "Domingo", None, None, None),
    (4, 4, "patch_offer", None, "Sushi", None, None, 99, "discount_pct", "1", None, None, None),
    (5, 5, "patch_until", None, "Pizza", None, "stgo", None, "discount_pct", "40", None, None, dt.date(2026, 4, 30)),
    (6, 6, "patch_until", None, "Ñandú", None, None, None, "discount_pct", "50", None, None, dt.date(2026, 1, 1)),
    (7, 7, "patch_venue", None, "(?i)pizza", None, None, None, "category", "Italiana", None, None, None),
    (8, 8, "patch_venue", "sur", "(?i)churrer", None, None, None, "name", "Churrería Sur", None, None, None),
    (16, 8, "patch_venue", None, "Churrería Sur", None, None, None, "cuisine_type", "Dulces", None, None, None),
    (9, 9, "patch_venue", "pacifico", "Ñandú", None, None, None, "is_chain", "true", None, None, None),
    (10, 10, "suppress", None, "Sushi", None, None, None, None, None, None, None, None),
    (11, 11, "suppress", "sur", "Nada", None, None, None, None, None, None, None, None),
    (12, 12, "clone", None, "Ñandú", None, None, None, None, "lascondes", None, None, None),
    (13, 13, "expand", None, "Pizza", None, None, None, None, None, "Av. Uno 1", "prov", None),
    (14, 14, "expand", "pacifico", "Pizza", None, None, None, None, None, "Av. Dos 2", "stgo", None),
    (15, 15, "patch_offer", None, "Churrería Sur", None, None, None, "address", "Local 3", None, None, None),
]


def md5(s: str) -> str:
    return hashlib.md5(s.encode()).hexdigest()


def holds(rule: dict, offer: dict, check_venue: bool = True) -> bool:
    checks = [("bank_id", "bank_id"), ("when_days", "valid_days"), ("when_location", "location_id"),
              ("when_discount", "discount_pct")]
    for r_key, o_key in checks:
        if rule[r_key] is not None and (offer[o_key] is None or offer[o_key] != rule[r_key]):
            return False
    if check_venue:
        name = offer["venue_name"]
        if name is None or re.search(rule["venue_pattern"], name) is None:
            return False
    return True


def cast(value: str, column: str):
    if column in ("discount_pct",):
        return int(value)
    if column == "is_chain":
        return value == "true"
    return value


def brute_force(offers: list[dict], venues: dict[str, dict], rules: list[dict]) -> list[dict]:
    steps: list[tuple[str, list[dict]]] = []
    for r in rules:
        kind = "patch" if r["action"] in ("patch_offer", "patch_until") else r["action"]
        if steps and steps[-1][0] == kind:
            steps[-1][1].append(r)
        else:
            steps.append((kind, [r]))
    for kind, block in steps:
        if kind == "patch":
            for r in block:
                if r["action"] == "patch_until" and not (r["valid_until"] and DAY <= r["valid_until"]):
                    continue
                for o in offers:
                    if holds(r, o):
                        o[r["set_column"]] = cast(r["set_value"], r["set_column"])
        elif kind == "suppress":
            offers = [o for o in offers if not any(holds(r, o) for r in block)]
        elif kind == "clone":
            for r in block:
                copies = []
                for o in offers:
                    copies.append(o)
                    if holds(r, o):
                        copies.append({**o, "offer_id": md5(o["offer_id"] + "#clone#" + r["set_value"]),
                                       "location_id": r["set_value"]})
                offers = copies
        elif kind == "expand":
            out = []
            for o in offers:
                hits = [r for r in block if holds(r, o)]
                if not hits:
                    out.append(o)
                for r in hits:
                    parts = [p for p in ("branch", o["offer_id"], r["branch_address"], o["valid_days"]) if p is not None]
                    new = dict(o)
                    new.update(offer_id=md5("|".join(parts)), address=r["branch_address"],
                               location_id=r["branch_location"], scraped_at=RUN_TS)
                    out.append(new)
            offers = out
        elif kind == "patch_venue":
            for r in block:
                for vid, v in venues.items():
                    if re.search(r["venue_pattern"], v["name"]) is None:
                        continue
                    if any(r[k] is not None for k in ("bank_id", "when_days", "when_location", "when_discount")):
                        if not any(o["restaurant_id"] == vid and holds(r, o, check_venue=False) for o in offers):
                            continue
                    venues[vid][r["set_column"]] = cast(r["set_value"], r["set_column"])
            for o in offers:
                v = venues.get(o["restaurant_id"])
                o["venue_name"] = v["name"] if v else None
                for c in ("category", "is_chain", "cuisine_type", "instagram"):
                    o[c] = v[c] if v else None
    return offers


def _frames(spark):
    venues = spark.createDataFrame(VENUES, VENUE_TYPES)
    offers = spark.createDataFrame(
        [o + (None,) * 7 for o in OFFERS],
        "offer_id string, restaurant_id string, bank_id string, card_type_id string, location_id string, "
        "address string, valid_days string, discount_pct int, discount_cap int, x1 string, x2 string, x3 string, "
        "x4 string, x5 string, x6 string, x7 string").select(*[c for c in OFFER_COLS[:9]])
    offers = offers.withColumn("snapshot_date", F.lit(DAY)) \
        .withColumn("scraped_at", F.lit(None).cast("timestamp_ntz"))
    offers = ov.with_venue_columns(offers, venues).select(*OFFER_COLS)
    rules = spark.createDataFrame(RULES, "rule_id int, seq int, action string, bank_id string, venue_pattern string, "
                                         "when_days string, when_location string, when_discount int, "
                                         "set_column string, set_value string, branch_address string, "
                                         "branch_location string, valid_until date")
    return offers, venues, rules


def _expected_inputs():
    venues = {v[0]: dict(zip(["restaurant_id", "normalized_name", "name", "category", "cuisine_type", "is_chain",
                              "instagram"], v)) for v in VENUES}
    offers = []
    for o in OFFERS:
        row = dict(zip(OFFER_COLS[:9], o))
        v = venues.get(row["restaurant_id"])
        row.update(venue_name=v["name"] if v else None, category=v["category"] if v else None,
                   is_chain=v["is_chain"] if v else None, cuisine_type=v["cuisine_type"] if v else None,
                   instagram=None, snapshot_date=DAY, scraped_at=None)
        offers.append(row)
    rules = [dict(zip(RULE_COLS, r)) for r in RULES]
    return offers, venues, rules


def _key(row: dict) -> tuple:
    return tuple(repr(row[c]) for c in OFFER_COLS)


def test_rules_in_order_match_plain_python(spark):
    offers, venues, rules = _frames(spark)
    out, patched = ov.apply_override_rules(offers, venues, ov.load_rules(rules), as_of=F.col("snapshot_date"),
                                           run_ts=ov.run_time(F.col("snapshot_date")))
    got = sorted((_key(r.asDict()) for r in out.collect()))
    exp_offers, exp_venues, exp_rules = _expected_inputs()
    expected = sorted(_key(o) for o in brute_force(exp_offers, exp_venues, exp_rules))
    assert got == expected
    got_venues = {r["restaurant_id"]: r.asDict() for r in patched.collect()}
    assert got_venues == exp_venues


def test_each_action_alone_matches_plain_python(spark):
    offers, venues, rules = _frames(spark)
    for action in ("patch_offer", "patch_until", "suppress", "clone", "expand", "patch_venue"):
        chosen = ov.load_rules(rules, (action,))
        out, _ = ov.apply_override_rules(offers, venues, chosen, as_of=F.col("snapshot_date"),
                                         run_ts=ov.run_time(F.col("snapshot_date")))
        exp_offers, exp_venues, exp_rules = _expected_inputs()
        expected = brute_force(exp_offers, exp_venues, [r for r in exp_rules if r["action"] == action])
        assert sorted(_key(r.asDict()) for r in out.collect()) == sorted(_key(o) for o in expected), action


def test_unicode_case_folding_in_patterns(spark):
    offers, venues, rules = _frames(spark)
    chosen = ov.load_rules(rules.filter("rule_id = 1"))
    out = ov.patch_offers(offers, chosen)
    patched = {r["offer_id"]: r["discount_pct"] for r in out.collect()}
    # (?i)churrería matches the upper-case accented CHURRERÍA only with Unicode case folding.
    assert patched["o1"] == 35 and patched["o7"] == 20
