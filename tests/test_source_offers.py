"""Offer facts of each source against plain-Python versions over the stored tables."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict

import pytest

from promocat.plans import source_jobs
from tests.oracle import duck, rows

DAYS = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]
SHORT = [("lunes", "lun", "lu"), ("martes", "mar", "ma"), ("miercole", "mie", "mi"), ("jueve", "jue", "ju"), ("vierne", "vie", "vi"),
         ("sabado", "sab", "sa"), ("domingo", "dom", "do")]


def fold(text: str | None) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", text or "") if not unicodedata.category(c).startswith("M")).lower()


FULL = [fold(d) for d in DAYS]


def weekday(token: str | None) -> str | None:
    key = re.sub("s$", "", fold(token).strip())
    return next((d for d, forms in zip(DAYS, SHORT) if key in [re.sub("s$", "", f) for f in forms]), None)


def spoken(text: str, phrases: list[str]) -> list[str] | None:
    for phrase in phrases:
        if phrase in text:
            if phrase in ("todos los dias", "lunes a domingo"):
                return DAYS
            named = [FULL.index(w) for w in re.findall("[a-z]+", phrase) if w in FULL]
            if " a " in phrase:
                return [DAYS[i % 7] for i in range(named[0], named[1] + (7 if named[1] < named[0] else 0) + 1)]
            return [DAYS[i] for i in named]
    return None


def full(text: str) -> list[str] | None:
    return [d for d, name in zip(DAYS, FULL) if name in text] or None


def any_form(text: str) -> list[str] | None:
    words = [weekday(w) for w in re.findall(r"\w+", text)]
    return [d for d in DAYS if d in words or d in (full(text) or [])] or None


def number(text: str | None, pattern: str = "([0-9]+)") -> int | None:
    found = re.search(pattern, text or "")
    return int(found[1]) if found and int(found[1]) < 2**31 else None


class Tables:
    def __init__(self, root: str) -> None:
        read = lambda sql: duck(root, sql)
        self.places = [(fold(name.strip()), i, kind, name.strip().lower()) for i, name, kind in rows(read("SELECT location_id, commune, location_type FROM places"))]
        self.places.sort(key=lambda p: (-len(p[0]), p[1]))
        terms = rows(read("SELECT vocab, term FROM vocab_terms WHERE term IS NOT NULL"))
        self.terms = {k: [t for v, t in terms if v == k] for k in ("blocklist", "chain", "chain_exception")}
        feed = read("SELECT * FROM (SELECT DISTINCT ON (record_id) * FROM feed_records)")
        self.records = defaultdict(list)
        for record in feed.to_dict("records"):
            clean = {k: (None if v is None or v != v else v) if not hasattr(v, "tolist") or hasattr(v, "date") else list(v) for k, v in record.items()}
            self.records[clean["source"]].append(clean)

    def blocked(self, title: str | None) -> bool:
        return title is None or any(t.lower() in title.lower() for t in self.terms["blocklist"])

    def chain(self, title: str) -> bool:
        return (any(fold(t) in fold(title) for t in self.terms["chain"])
                and not any(t.lower() in title.lower() for t in self.terms["chain_exception"]))

    def inside(self, text: str, keep=lambda p: True) -> list[str]:
        return [p[1] for p in self.places if p[0] and p[0] in text and keep(p)]

    def called(self, text: str) -> list[str]:
        return sorted(p[1] for p in self.places if p[0] == text.strip())


def poniente(t: Tables, r: dict):
    pct = number(r["discount_number"], r"^\s*([0-9]+)\s*$") if re.fullmatch(r"\s*[0-9]+\s*", r["discount_number"] or "") else None
    pct = pct if pct is not None else number(r["discount_text"])
    if pct is None and r["discount_text"] == "Ver detalle":
        pct = number(r["description"], r"([0-9]+)\s*%")
    if len(r["title"].strip()) < 3 or not pct or r["location"] is None:
        return
    text = fold(r["description"])
    days = spoken(text, ["todos los dias", "lunes a domingo", "lunes a viernes", "lunes a sabado", "lunes a jueves", "martes a sabado",
                         "domingo a miercoles"]) or any_form(text) or ["Todos los días"]
    for address in [a.strip() for a in r["location"].split(" | ")]:
        place = fold(address)
        ids = ["all"] if t.chain(r["title"]) else t.called(place.split(",")[-1]) or t.inside(place) or ["stgo"]
        for day in days:
            yield (r["title"], r["discount_text"], r["description"], address, day), (r["record_id"], address, day, ids[0], pct)


def cordillera(t: Tables, r: dict):
    terms = fold(r["conditions"])
    pct = number(r["discount_text"])
    pct = pct if pct is not None else number(terms, r"([0-9]+)\s*% (?:de )?dcto") or 0
    if not pct and "dcto" not in terms:
        return
    url = re.sub("[^a-z]", "", fold(r["url"]))
    ids = {p[1] for p in t.places if p[0] in fold(r["location"]) or (len(p[0]) > 4 and re.sub("[^a-z]", "", p[0]) in url)}
    ids |= {"all"} if t.chain(r["title"]) else set()
    text = fold(r["recurrence"])
    days = DAYS if not text.strip() else spoken(text, ["todos los dias", "lunes a viernes"]) or [
        weekday(p) or p.strip() for p in re.split("(?i),| y ", r["recurrence"])]
    cards = fold(r["card_type"]) + " " + terms
    group = "premium" if re.search("signature|infinite|black", cards) else "debit" if "debito" in cards else "credit"
    for place in ids or {"stgo"}:
        for day in days:
            yield (r["title"], pct, place, day, group), (r["record_id"], place, day, group, pct)


def litoral(t: Tables, r: dict):
    lines = (r["description"] or "").split("\n") + [""] * 4
    title, pct, text = lines[2], number(r["discount_text"]), fold(r["description"])
    if not title.strip() or t.blocked(title) or not pct:
        return
    ids = {p[1] for p in t.places if p[0] in fold(r["location"]) or (len(p[0]) > 5 and p[0] in text)}
    printed = fold(lines[3])
    days = spoken(printed, ["todos los dias", "lunes a domingo", "lunes a viernes", "lunes a sabado", "domingo a miercoles", "domingo a jueves",
                            "miercoles a sabado"]) or any_form(printed) or full(text) or [None]
    group = "premium" if "signature" in text or "infinite" in text else "limitless" if "limitless" in text else "credit"
    for place in ids:
        for day in days:
            yield (title, pct, place, day, group), (r["record_id"], place, day, title, group, pct)


def central(t: Tables, r: dict):
    pct, address, raw = number(r["discount_number"]), r["address"] or "", r["raw_text"] or ""
    if not pct:
        return
    details, branches = r["location_details"] or [], []
    if details and "excluye" not in fold(details[0]["location"]):
        branches += [(d["location"] or "", d["days"], True) for d in details]
    if re.search("(?i) y | / ", address):
        branches += [(a.strip(), None, True) for a in re.split("(?i) y ", address, maxsplit=1)]
    if not branches:
        section = re.search("(?is)locales:(.*?)condiciones:", raw)
        branches = [(b.strip(), None, True) for b in re.split(r"[\n\r.]", section[1] if section else "") if b.strip()]
    codes = [weekday(d) for d in r["active_days"] or [] if weekday(d)] or ["Todos los días"]
    for branch, own, several in branches or [(r["location"] or "", None, False)]:
        days = [own] if full(fold(own)) or "dia" in fold(own) or "fin de semana" in fold(own) else codes
        name = fold(branch).strip()
        ids = [p[1] for p in t.places if p[1] not in ("stgo", "all") and several and (p[0] in name or name in p[0])]
        ids = ids or (["all"] if t.chain(r["title"]) else t.inside(
            " ".join([fold(address), fold(r["steps"]), fold(r["title"])]), lambda p: p[1] not in ("stgo", "all"))) or ["stgo"]
        for day in days:
            yield (r["title"], r["discount_number"], str(r["card_types"] or []), address, branch, day), (r["record_id"], branch, day, ids[0], pct)


def andino(t: Tables, r: dict):
    terms, text = fold(r["conditions"]), fold(r["recurrence"])
    group = "infinite" if "infinite" in terms else "visa" if re.search("signature|platinum", terms) else "general"
    pct = next((p for p in (number(r["discount_text"]), number(text, r"([0-9]+)\s*%"), {"infinite": 50, "visa": 40}.get(group)) if p is not None), 0)
    if not pct:
        return
    place = fold(r["location"])
    ids = ["all"] if t.chain(r["title"]) else t.called(place.split("-")[-1]) or t.inside(place) or ["stgo"]
    days = [weekday(d) or d for d in r["active_days"] or []] or spoken(text, ["todos los dias", "lunes a viernes"]) or full(text) or ["Todos los días"]
    for day in days:
        yield (r["title"], r["discount_text"], r["conditions"], r["location"], day), (r["record_id"], day, ids[0], group, pct)


def pacifico(t: Tables, r: dict):
    pct, said, cap = number(r["discount_text"]), fold(r["validity"]).strip(), r["discount_cap"]
    if not pct or r["location"] is None:
        return
    days = DAYS if said == "todos los dias" else [DAYS[FULL.index(said)]] if said in FULL else ["Todos los días"]
    for token in set(r["location"].split("|")):
        place = fold(token)
        ids = ["all"] if t.chain(r["title"]) else ["stgo"] if "metropolitana" in place else t.inside(place) or ["stgo"]
        for day in days:
            yield (r["title"], r["discount_text"], token, day), (r["record_id"], token, day, ids[0], pct, int(cap) if re.fullmatch("[0-9]+", cap or "") else None)


def austral(t: Tables, r: dict):
    pct, text = number(r["discount_text"]), fold(r["recurrence"])
    if not pct or r["location"] is None:
        return
    days = spoken(text, ["todos los dias", "lunes a viernes", "lunes a jueves", "jueves y viernes", "lunes y miercoles"]) or full(
        text + " " + fold(r["conditions"])) or [None]
    for address in [a.strip() for a in r["location"].split(" - ")]:
        ids = ["all"] if t.chain(r["title"]) else [p[1] for p in t.places if p[3] in address.lower()] or ["stgo"]
        for day in days:
            yield (r["title"], r["discount_text"], address, day), (r["record_id"], address, day, ids[0], pct)


def valle(t: Tables, r: dict):
    pct, terms, text = number(r["discount_text"]), fold(r["conditions"]), fold(r["recurrence"])
    if not pct:
        return
    whole = lambda s: [p[1] for p in t.places if re.search(rf"(?<!\w){re.escape(p[0])}(?!\w)", s)]
    ids = whole(terms) or whole(fold(r["location"])) or ["stgo"]
    days = (spoken(terms, ["lunes a sabado", "lunes, martes y miercoles"]) or full(terms)
            or spoken(text, ["todos los dias", "lunes a sabado"]) or full(text) or ["Consultar"])
    for day in days:
        yield (r["title"], r["discount_text"], r["location"], day), (r["record_id"], day, ids[0], pct)


def sur(t: Tables, r: dict):
    pct, place, text = number(r["discount_text"]), fold(r["location"]), fold(r["recurrence"])
    if not pct:
        return
    inside = re.search(r"\(([^)]*)\)", place)
    if t.chain(r["title"]) or "todo chile" in place or "todas las sucursales" in place:
        ids = {"all"}
    else:
        ids = {(t.called(part) or ["stgo"])[0] for part in (inside[1] if inside else "").split("/")}
    listed = r["active_days"] or []
    days = (len(listed) == 1 and spoken(fold(listed[0]), ["todos los dias", "lunes a domingo", "lunes a viernes", "lunes a jueves",
                                                          "miercoles a domingo", "jueves a domingo", "viernes a domingo"])) or [weekday(d) or d for d in listed]
    days = days or spoken(text, ["todos los dias", "lunes a viernes", "lunes a jueves"]) or full(text) or ["Todos los días"]
    for place in ids:
        for day in days:
            yield (r["title"], r["discount_text"], place, day), (r["record_id"], place, day, pct)


CASES = {poniente: "record_id address valid_days location_id discount_pct", cordillera: "record_id location_id valid_days card_group discount_pct",
         litoral: "record_id location_id valid_days title card_group discount_pct", central: "record_id branch valid_days location_id discount_pct",
         andino: "record_id valid_days location_id card_group discount_pct", pacifico: "record_id place_token valid_days location_id discount_pct discount_cap",
         austral: "record_id address valid_days location_id discount_pct", valle: "record_id valid_days location_id discount_pct",
         sur: "record_id location_id valid_days discount_pct"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def stored(request, data_dir) -> tuple[str, Tables]:
    return f"{data_dir}/{request.param}", Tables(f"{data_dir}/{request.param}")


def same(found, columns: list[str], expected: list[tuple]) -> None:
    order = lambda row: tuple(str(v) for v in row)
    got = sorted((tuple(r[c] for c in columns) for r in found.collect()), key=order)
    assert got == sorted(expected, key=order)


@pytest.mark.parametrize("plain", CASES, ids=lambda f: f.__name__)
def test_source_matches_plain_version(spark, stored, plain) -> None:
    root, tables = stored
    kept: dict[tuple, tuple] = {}
    newest = plain in (cordillera, litoral)
    for r in tables.records[plain.__name__]:
        if plain is not litoral and tables.blocked(r["title"]):
            continue
        rank = (-r["scraped_at"].timestamp(), -r["record_id"]) if newest else (r["record_pos"], r["record_id"])
        for alike, row in plain(tables, r):
            alike = (r["dt"], r["run_id"], *alike)
            if alike not in kept or rank < kept[alike][0]:
                kept[alike] = rank, row
    same(source_jobs.source_offers(spark, root, plain.__name__), CASES[plain].split(), [row for _, row in kept.values()])


def test_oriente_places_unmatched_titles_in_a_second_pass(spark, stored) -> None:
    root, t = stored
    listed, rest = {}, []
    for r in t.records["oriente"]:
        text = (r["discount_number"] or "").strip()
        pct = int(text) if re.fullmatch("[0-9]+", text) else number(r["discount_text"])
        if not t.blocked(r["title"]) and pct:
            found = {i for part in fold(r["location"]).split(",") for i in t.called(part)}
            listed.setdefault((r["dt"], r["run_id"], r["title"]), []).append((r, found, pct))
    kept = {}
    for run, entries in listed.items():
        second = not any(found for _, found, _ in entries)
        for r, found, pct in entries:
            named = [p[1] for p in t.places if p[3] in (r["description"] or "").lower()]
            for place in found or ({(named or (["all"] if t.chain(r["title"]) else ["stgo"]))[0]} if second else set()):
                alike = *run, r["discount_text"], r["card_type"], place, r["recurrence"]
                rank = r["record_pos"], r["record_id"]
                if alike not in kept or rank < kept[alike][0]:
                    kept[alike] = rank, (r["record_id"], place, r["recurrence"], pct)
    same(source_jobs.offers_oriente(spark, root), ["record_id", "location_id", "valid_days", "discount_pct"], [row for _, row in kept.values()])


def test_norte_merges_listings_by_card(spark, stored) -> None:
    root, t = stored
    merged = defaultdict(list)
    for r in t.records["norte"]:
        if t.blocked(r["title"]):
            continue
        place, text = fold(r["commune"]) if (r["commune"] or "").strip() else fold(r["location"]), fold(r["recurrence"])
        ids = ["all"] if t.chain(r["title"]) else t.inside(place, lambda p: p[2] == "commune") or ["stgo"]
        for day in (spoken(text, ["todos los dias", "lunes a viernes", "lunes a sabado", "domingo a miercoles"]) or any_form(text)
                    or any_form(fold(r["description"])) or ["Todos los días"]):
            merged[r["dt"], r["run_id"], r["title"], r["location"], ids[0], day, number(r["discount_text"])].append(r)
    expected = []
    for offer, listings in merged.items():
        text = " ".join(fold(r["conditions"] + " " + r["description"]) for r in listings if r["conditions"] is not None and r["description"] is not None)
        legend, black = "tarjetas legend" in text, "tarjetas black" in text
        expected.append((*offer[2:], len(listings), "combined" if legend and black else "legend" if legend else "black" if black else "general"))
    same(source_jobs.offers_norte(spark, root), ["title", "location", "location_id", "valid_days", "discount_pct", "records", "card_group"], expected)
