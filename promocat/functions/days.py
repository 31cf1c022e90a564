"""Weekday expressions: canonical day names, day phrases and final day labels."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from promocat.functions.text import fold, once, sentence_case, trim_blanks

# The seven Spanish day names, Monday first.
WEEKDAYS = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]
EVERY_DAY = "Todos los días"
UNKNOWN_DAYS = "Consultar"

# Printed forms (folded, lower case, one trailing "s" removed) of each day name.
DAY_TOKENS = {
    "lune": "Lunes", "lun": "Lunes", "lu": "Lunes",
    "marte": "Martes", "mar": "Martes", "ma": "Martes",
    "miercole": "Miércoles", "mie": "Miércoles", "mi": "Miércoles",
    "jueve": "Jueves", "jue": "Jueves", "ju": "Jueves",
    "vierne": "Viernes", "vie": "Viernes", "vi": "Viernes",
    "sabado": "Sábado", "sab": "Sábado", "sa": "Sábado",
    "domingo": "Domingo", "dom": "Domingo", "do": "Domingo",
}

# Lower-case, accent-free stems of the day names, used to find days mentioned in text.
DAY_STEMS = ["lunes", "martes", "miercoles", "jueves", "viernes", "sabado", "domingo"]


def _literal_map(d: dict[str, str]) -> Column:
    return _map_of(tuple(d.items()))


@lru_cache(maxsize=None)
def _map_of(items: tuple[tuple[str, str], ...]) -> Column:
    # A literal map is an immutable expression, so one Column serves every use.
    return F.create_map(*[F.lit(x) for kv in items for x in kv])


def day_token_key(token: Column) -> Column:
    """Folded, lower-cased, trimmed token with one trailing ``s`` removed."""
    key = trim_blanks(F.lower(fold(token)))
    return F.regexp_replace(key, r"s\z", "")


def canonical_weekday(token: Column) -> Column:
    """One of the seven day names for a printed day token (``LU``, ``sábados`` ...); else NULL."""
    return F.try_element_at(_literal_map(DAY_TOKENS), day_token_key(token))


def day_index(name: Column) -> Column:
    """1 for Lunes ... 7 for Domingo; NULL for anything else."""
    return F.try_element_at(_literal_map({d: str(i) for i, d in enumerate(WEEKDAYS, 1)}), name).cast("int")


__all__ = ["WEEKDAYS", "EVERY_DAY", "UNKNOWN_DAYS", "DAY_TOKENS", "canonical_weekday",
           "day_token_key", "day_index", "day_span", "parse_day_label", "sentence_case"]


# Two dashed codes printed by some sources, with the label they stand for.
DASHED_CODES = {"l-v": "Lunes a Viernes", "l-d": "Todos los días", "l-s": "Lunes a Sábado"}
# Phrases that mean every day of the week (accent-free, lower case).
EVERY_DAY_KEYS = ["todos los dias", "lunes a domingo", "de lunes a domingo", "diario", "toda la semana",
                  "todos los dias de la semana"]
WEEKEND_KEYS = ["fin de semana", "fines de semana"]
# Words that mark an address or a place rather than days.
ADDRESS_WORDS = r"\b(piso|local|calle|avenida|av|mall|nivel|consultar)\b"


def _key(label: Column) -> Column:
    return F.lower(fold(trim_blanks(label)))


def _day_array(days: list[str]) -> Column:
    return _array_of(tuple(days))


@lru_cache(maxsize=None)
def _array_of(days: tuple[str, ...]) -> Column:
    return F.array(*[F.lit(d) for d in days])


def day_span(a: Column, b: Column) -> Column:
    """Day names from day ``a`` to day ``b`` (names), wrapping past Sunday."""
    ia, ib = day_index(a), day_index(b)
    steps = F.pmod(ib - ia, F.lit(7))
    names = _day_array(WEEKDAYS)
    return F.transform(F.sequence(F.lit(0), steps),
                       lambda i: F.element_at(names, F.pmod(ia - 1 + i, F.lit(7)) + 1))


def _join_days(arr: Column) -> Column:
    """``Lunes``, ``Lunes y Martes``, ``Lunes, Martes y Jueves``."""
    n = F.size(arr)
    head = F.array_join(F.slice(arr, 1, F.greatest(n - 1, F.lit(1))), ", ")
    return F.when(n == 1, F.element_at(arr, 1)).otherwise(F.concat(head, F.lit(" y "), F.element_at(arr, -1)))


def day_key(label: Column) -> Column:
    """Folded, lower-cased, trimmed day text (the form ``parse_day_label`` compares)."""
    return _key(label)


def parse_day_label(label: Column, key: Column | None = None) -> Column:
    """Struct(``label``, ``days``) for a printed day text.

    ``label`` is the normalized label: a day name, ``Todos los días``, a range
    ``A a B``, a list ``A, B y C``, ``Consultar`` for texts with digits that are
    not a clock time or with address words, else the text in sentence case
    (NULL stays NULL).  ``days`` are the weekdays it covers (NULL when unknown).
    ``key`` may pass a column already holding ``day_key(label)``, so that the
    folding is computed once.
    """
    key = _key(label) if key is None else key
    bare = F.regexp_replace(key, r"^(de |todos los |todas las |los |las |cada )", "")
    single = canonical_weekday(bare)
    rng = r"^([a-z]+)\s*(?:a|al|-|hasta)\s*([a-z]+)$"
    ra = canonical_weekday(F.regexp_extract(bare, rng, 1))
    rb = canonical_weekday(F.regexp_extract(bare, rng, 2))
    is_range = bare.rlike(rng) & ra.isNotNull() & rb.isNotNull()
    parts = F.transform(F.split(bare, r"\s*(?:,|\by\b|\be\b|/|&)\s*"), canonical_weekday)
    is_list = (F.size(parts) >= 2) & F.forall(parts, lambda x: x.isNotNull())
    listed = F.array_distinct(parts)
    every = key.isin(*EVERY_DAY_KEYS) | (is_range & (ra == "Lunes") & (rb == "Domingo"))
    weekend = key.isin(*WEEKEND_KEYS)
    dashed = F.try_element_at(_literal_map(DASHED_CODES), key)
    garbage = (key.rlike(r"[0-9]") & ~key.rlike(r"[0-9]{1,2}:[0-9]{2}")) | key.rlike(ADDRESS_WORDS)
    text = F.when(label.isNull(), F.lit(None).cast("string")) \
        .when(single.isNotNull(), single) \
        .when(every | (dashed == EVERY_DAY), F.lit(EVERY_DAY)) \
        .when(dashed.isNotNull(), dashed) \
        .when(weekend, F.lit("Sábado y Domingo")) \
        .when(is_range, F.concat(ra, F.lit(" a "), rb)) \
        .when(is_list, _join_days(listed)) \
        .when(garbage, F.lit(UNKNOWN_DAYS)) \
        .otherwise(sentence_case(trim_blanks(label)))
    dashed_days = F.when(dashed == "Lunes a Viernes", _day_array(WEEKDAYS[:5])) \
        .when(dashed == "Lunes a Sábado", _day_array(WEEKDAYS[:6]))
    days = F.when(label.isNull(), F.lit(None).cast("array<string>")) \
        .when(single.isNotNull(), F.array(single)) \
        .when(every | (dashed == EVERY_DAY), _day_array(WEEKDAYS)) \
        .when(dashed.isNotNull(), dashed_days) \
        .when(weekend, _day_array(WEEKDAYS[5:])) \
        .when(is_range, day_span(ra, rb)) \
        .when(is_list, listed)
    return F.struct(text.alias("label"), days.alias("days"))


def normalize_day_label(label: Column) -> Column:
    """Final day label of a printed day text (see ``parse_day_label``)."""
    return parse_day_label(label)["label"]


def first_phrase(key: Column, phrases: list[str]) -> Column:
    """Days of the first of ``phrases`` that the folded text ``key`` contains; NULL if it has none.

    A phrase means every day (``todos los días``), a range (``martes a sábado``, which may pass Sunday) or the days it names.
    """
    def days(phrase: str) -> Column:
        at = [WEEKDAYS.index(d.capitalize()) for d in phrase.replace(",", "").split(" ") if d.capitalize() in WEEKDAYS]
        if " a " in phrase:
            at = [(at[0] + i) % 7 for i in range((at[1] - at[0]) % 7 + 1)]
        return _day_array([WEEKDAYS[i] for i in at] or WEEKDAYS)

    return once(key, lambda k: F.coalesce(*[F.when(k.contains(F.lower(fold(F.lit(p)))), days(p)) for p in phrases]))


def named_days(key: Column, short: bool = False) -> Column:
    """Days whose full names the folded text ``key`` contains, in week order; NULL if it has none.

    With ``short``, the short forms of ``canonical_weekday`` count too where they stand as whole words.
    """
    def pattern(stem: str, day: str) -> str:
        forms = "|".join(token for token, name in DAY_TOKENS.items() if name == day)
        return rf"{stem}|\b(?:{forms})s?\b" if short else stem

    named = once(key, lambda k: F.array_compact(F.array(
        *[F.when(k.rlike(pattern(stem, day)), F.lit(day)) for stem, day in zip(DAY_STEMS, WEEKDAYS)])))
    return F.when(F.size(named) > 0, named)
