"""Column expressions for Spanish free text.

Everything here returns a Spark ``Column`` built from JVM built-ins, so the
expressions stay inside whole-stage code generation.  No Python runs per row.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: ColumnOrName, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` refers to it, also for every element of a list."""
    return F.get(F.transform(F.array(_col(value)), use), F.lit(0))


def _accent_table() -> tuple[str, str]:
    """Precomposed letters and the base letter left after canonical decomposition.

    The table is derived from the Unicode database: a character is mapped when
    its NFD form is one base character followed only by combining marks.
    """
    src, dst = [], []
    for cp in range(0x80, 0x30000):  # no character beyond decomposes
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(c for c in decomposed if not unicodedata.category(c).startswith("M"))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _BASE = _accent_table()

# Spanish month names, January first; the list index + 1 is the month number.
SPANISH_MONTHS = [
    "enero", "febrero", "marzo", "abril", "mayo", "junio",
    "julio", "agosto", "septiembre", "octubre", "noviembre", "diciembre",
]

# A money amount: digits, optionally grouped by dots as thousands separators.
AMOUNT = r"[0-9]+(?:\.[0-9]+)*"


def fold(c: ColumnOrName) -> Column:
    """Remove accents: decompose, drop combining marks, keep every other character.

    ``ñ`` becomes ``n`` and ``á`` becomes ``a``; ``ø`` and ``ß`` stay.  Text that
    already carries combining marks loses them too.
    """
    return F.regexp_replace(F.translate(_col(c), _ACCENTED, _BASE), r"\p{M}", "")


def trim_blanks(c: ColumnOrName) -> Column:
    """Trim Unicode space separators (blank, no-break space, em space ...) at both ends."""
    return F.regexp_replace(_col(c), r"^\p{Zs}+|\p{Zs}+$", "")


def fold_key(c: ColumnOrName, trim: bool = True) -> Column:
    """Lower-cased, accent-free form used to compare place names and texts."""
    c = _col(c)
    if trim:
        c = trim_blanks(c)
    return F.lower(fold(c))


def replace_first(c: ColumnOrName, pattern: str, replacement: str = "") -> Column:
    """Replace only the leftmost match of ``pattern``.

    Spark's ``regexp_replace`` replaces every match.  Anchoring a lazy prefix at
    the start makes the engine stop at the first position where the pattern
    matches, and the prefix is put back.  ``pattern`` must not use group
    references, since the prefix takes group 1.
    """
    return F.regexp_replace(_col(c), rf"^([\s\S]*?)(?:{pattern})", "$1" + replacement)


def amount_value(c: ColumnOrName) -> Column:
    """Integer value of an amount such as ``25.000`` (dots dropped); NULL if out of INT range."""
    return F.regexp_replace(_col(c), r"\.", "").try_cast("int")


def first_int(c: ColumnOrName, pattern: str = "[0-9]+", group: int = 0) -> Column:
    """First match of ``pattern`` as INT; NULL if absent or out of range."""
    found = F.regexp_extract(_col(c), pattern, group)
    return F.when(found != "", found.try_cast("int"))


def is_amount(c: ColumnOrName) -> Column:
    """True when the whole text, trimmed, is an amount."""
    return trim_blanks(_col(c)).rlike(rf"^{AMOUNT}\z")


def sentence_case(c: ColumnOrName) -> Column:
    """Upper-case the first character and lower-case the rest (not ``initcap``)."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))
