"""Offer fields cut out of feed text: discount, cap, expiry, sections, place token, id.

Each function takes a DataFrame and column names and adds columns built from
``regexp_extract``/``try_cast``-style built-ins, so a whole feed is handled
in one projection per stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promocat.functions.text import AMOUNT, SPANISH_MONTHS, amount_value, first_int, is_amount, trim_blanks

# Words that announce a cap amount (matched in any case).
CAP_CUES = ["tope", "hasta", "máximo", "maximo"]
_CUE = "(?:" + "|".join(CAP_CUES) + ")"
NO_CAP = "sin tope"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def discount_expr(number: Column | None, text: Column | None,
                  description: Column | None = None) -> Column:
    """Whole-percent discount: the numeric field, else the first digit run of the text,
    else ``N%`` in the description when the text is ``Ver detalle``."""
    steps = []
    if number is not None:
        trimmed = trim_blanks(number)
        steps.append(F.when(trimmed.rlike(r"^[0-9]+\z"), trimmed.try_cast("int")))
    if text is not None:
        steps.append(first_int(text))
        if description is not None:
            steps.append(F.when(text == "Ver detalle", first_int(description, r"([0-9]+)\s*%", 1)))
    return F.coalesce(*steps) if len(steps) > 1 else steps[0]


def extract_discount(df: DataFrame, number: str | None = "discount_number",
                     text: str | None = "discount_text",
                     description: str | None = "description") -> DataFrame:
    """Add ``discount_pct``: ``2x1`` gives 2, ``Gratis`` NULL, ``120%`` 120."""
    return df.withColumn("discount_pct", discount_expr(
        _c(number) if number else None, _c(text) if text else None,
        _c(description) if description else None))


def filter_valid_offers(df: DataFrame, discount: str = "discount_pct", title: str = "title",
                        min_title: int = 3, allow_zero: Column | None = None,
                        any_discount: Column | None = None) -> DataFrame:
    """Keep rows with a positive discount and a title of at least ``min_title`` characters.

    ``allow_zero`` and ``any_discount`` are optional predicates under which a discount of 0, or
    any discount and none, is kept.
    """
    positive = F.col(discount) > 0
    if allow_zero is not None:
        positive = positive | ((F.col(discount) == 0) & allow_zero)
    if any_discount is not None:
        positive = F.coalesce(positive, F.lit(False)) | any_discount
    usable = F.length(trim_blanks(F.col(title))) >= min_title
    return df.filter(positive & usable)


def _no_cap(text: Column) -> Column:
    return F.coalesce(F.lower(text).contains(NO_CAP), F.lit(False))


def cap_currency(field: Column | None, text: Column) -> tuple[Column, Column]:
    """(cap, unlimited) in currency mode: *sin tope* beats the field, and a text
    amount must follow a cue and a ``$`` sign."""
    pattern = rf"(?iu){_CUE}[^0-9$]{{0,20}}\$\s*({AMOUNT})"
    found = F.regexp_extract(text, pattern, 1)
    has_text = F.coalesce(found != "", F.lit(False))
    field_ok = F.lit(False) if field is None else F.coalesce(
        is_amount(field) & (F.regexp_replace(trim_blanks(field), r"\.", "").try_cast("decimal(38,0)") > 0),
        F.lit(False))
    field_value = F.lit(None).cast("int") if field is None else amount_value(trim_blanks(field))
    cap = (F.when(_no_cap(text), F.lit(None).cast("int"))
           .when(field_ok, field_value)
           .when(has_text, amount_value(found)))
    unlimited = (F.when(_no_cap(text), F.lit(True))
                 .when(field_ok | has_text, F.lit(False)))
    return cap, unlimited


def cap_number(field: Column | None, text: Column) -> tuple[Column, Column]:
    """(cap, unlimited) in number mode: the field beats *sin tope*, and any amount
    within 20 non-digit characters after a cue counts (``hasta el 31`` gives 31)."""
    pattern = rf"(?iu){_CUE}[^0-9]{{0,20}}({AMOUNT})"
    found = F.regexp_extract(text, pattern, 1)
    has_text = F.coalesce(found != "", F.lit(False))
    field_ok = F.lit(False) if field is None else F.coalesce(
        is_amount(field) & (F.regexp_replace(trim_blanks(field), r"\.", "").try_cast("decimal(38,0)") > 0),
        F.lit(False))
    field_value = F.lit(None).cast("int") if field is None else amount_value(trim_blanks(field))
    cap = (F.when(field_ok, field_value)
           .when(_no_cap(text), F.lit(None).cast("int"))
           .when(has_text, amount_value(found)))
    unlimited = (F.when(field_ok, F.lit(False))
                 .when(_no_cap(text), F.lit(True))
                 .when(has_text, F.lit(False)))
    return cap, unlimited


def extract_cap(df: DataFrame, text: str = "conditions", field: str | None = "discount_cap",
                mode: str = "currency") -> DataFrame:
    """Add ``discount_cap`` and ``discount_cap_is_unlimited`` (modes ``currency``, ``number``)."""
    fn = cap_currency if mode == "currency" else cap_number
    cap, unlimited = fn(_c(field) if field else None, _c(text))
    return df.withColumn("discount_cap", cap).withColumn("discount_cap_is_unlimited", unlimited)


def month_number(word: Column) -> Column:
    """Month number of a Spanish month name in any case; NULL for other words."""
    lowered = F.lower(word)
    out = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(SPANISH_MONTHS, start=1))):
        out = F.when(lowered == name, F.lit(i)).otherwise(out)
    return out


def earliest_month(text: Column) -> Column:
    """Earliest calendar month (January first) whose Spanish name occurs in ``text``."""
    lowered = F.lower(text)
    return F.coalesce(*[F.when(lowered.contains(name), F.lit(i))
                        for i, name in enumerate(SPANISH_MONTHS, start=1)])


def safe_date(year: Column, month: Column, day: Column) -> Column:
    """The date of the parts, or NULL when any is missing or the date does not exist."""
    text = F.concat_ws("-", F.lpad(year.cast("string"), 4, "0"),
                       F.lpad(month.cast("string"), 2, "0"), F.lpad(day.cast("string"), 2, "0"))
    return F.when(year.isNotNull() & month.isNotNull() & day.isNotNull(),
                  F.try_to_date(text, "yyyy-MM-dd"))


ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
LONG_DATE = r"([0-9]{1,2}) de (\p{L}+)(?: de | )([0-9]{4})"


def iso_date(field: Column) -> Column:
    """A trimmed ``yyyy-mm-dd`` field that is a real date, else NULL."""
    trimmed = trim_blanks(field)
    return F.when(trimmed.rlike(ISO_DATE), F.try_to_date(trimmed, "yyyy-MM-dd"))


def long_date(text: Column) -> Column:
    """First ``D de <mes> [de] YYYY`` in the text.  An unknown month word or an
    impossible date gives NULL rather than a later match."""
    found = F.regexp_extract(text, LONG_DATE, 0)
    day = F.regexp_extract(text, LONG_DATE, 1).try_cast("int")
    month = month_number(F.regexp_extract(text, LONG_DATE, 2))
    year = F.regexp_extract(text, LONG_DATE, 3).try_cast("int")
    return F.when(found != "", safe_date(year, month, day))


def expiry_expr(field: Column | None, text: Column | None) -> Column:
    """ISO field first, then the first long-form Spanish date of the text."""
    steps = []
    if field is not None:
        steps.append(iso_date(field))
    if text is not None:
        steps.append(long_date(text))
    return F.coalesce(*steps) if len(steps) > 1 else steps[0]


def extract_expiry(df: DataFrame, field: str | None = "expiration_date",
                   text: str | None = "conditions") -> DataFrame:
    """Add ``expiration_date`` from an ISO field, else the text's long-form date."""
    return df.withColumn("expiration_date", expiry_expr(
        _c(field) if field else None, _c(text) if text else None))


YEAR_20XX = r"(?:^|[^0-9])(20[0-9]{2})(?:[^0-9]|\z)"
DAY_RUN = r"(?:^|[^0-9])([0-9]{1,2})(?:[^0-9]|\z)"


def loose_expiry_expr(text: Column) -> Column:
    """Date from parts found independently: the first four-digit ``20xx`` run, the
    earliest calendar month named, the first one- or two-digit run."""
    year = F.regexp_extract(text, YEAR_20XX, 1)
    day = F.regexp_extract(text, DAY_RUN, 1)
    return safe_date(F.when(year != "", year.try_cast("int")), earliest_month(text),
                     F.when(day != "", day.try_cast("int")))


def extract_expiry_loose(df: DataFrame, text: str = "conditions") -> DataFrame:
    """Add ``expiration_date`` assembled from independent parts of ``text``."""
    return df.withColumn("expiration_date", loose_expiry_expr(F.col(text)))


def month_end_expr(text: Column, default_year: int = 2026) -> Column:
    """Last day of the earliest month named; the year is the first ``202x``, else the default."""
    year = F.regexp_extract(text, "202[0-9]", 0)
    year = F.when(year != "", year.try_cast("int")).otherwise(F.lit(default_year))
    month = earliest_month(text)
    return F.when(month.isNotNull(), F.last_day(F.make_date(year, month, F.lit(1))))


def extract_expiry_month_end(df: DataFrame, text: str = "conditions",
                             default_year: int = 2026) -> DataFrame:
    """Add ``expiration_date`` as a month end (``diciembre 2027 y febrero 2028`` → 2027-02-28)."""
    return df.withColumn("expiration_date", month_end_expr(F.col(text), default_year))


def extract_sections(df: DataFrame, col: str = "description",
                     lines: dict[str, int] | None = None) -> DataFrame:
    """Add one column per named line number of a multi-line text (NULL if too short)."""
    lines = lines or {"venue_line": 3, "day_line": 4}
    parts = F.split(F.col(col), "\n")
    for name, n in lines.items():
        df = df.withColumn(name, F.try_element_at(parts, F.lit(n)))
    return df


def place_after_last_dash(location: Column) -> Column:
    """Text after the last ``-`` (all of it when there is none), trimmed."""
    return trim_blanks(F.substring_index(location, "-", -1))


def place_in_parentheses(location: Column) -> Column:
    """Text between the first ``(`` and the next ``)``; NULL when absent."""
    pattern = r"\(([^)]*)\)"
    return F.when(location.rlike(pattern), F.regexp_extract(location, pattern, 1))


def extract_place_token(df: DataFrame, col: str = "location", style: str = "dash") -> DataFrame:
    """Add ``place_token`` cut from ``col`` in the given style (``dash`` or ``parentheses``)."""
    fn = place_after_last_dash if style == "dash" else place_in_parentheses
    return df.withColumn("place_token", fn(F.col(col)))


def offer_id_expr(source_id: Column, parts: list[Column]) -> Column:
    """Offer id: MD5 of the source id and identity fields, unseparated, NULLs skipped."""
    return F.md5(F.concat_ws("", source_id, *parts))


def run_time(dt: Column, hour: int = 6) -> Column:
    """The run's time stamp: its date at the scheduled hour (no time zone)."""
    return F.make_timestamp_ntz(F.year(dt), F.month(dt), F.dayofmonth(dt),
                                F.lit(hour), F.lit(0), F.lit(0))


def stamp_offers(df: DataFrame, source_id: str, id_cols: list[str], dt: str = "dt") -> DataFrame:
    """Add ``offer_id``, ``valid_month`` (English month name of the run) and ``scraped_at``."""
    return (df.withColumn("offer_id", offer_id_expr(F.lit(source_id), [F.col(c) for c in id_cols]))
              .withColumn("valid_month", F.date_format(F.col(dt), "MMMM"))
              .withColumn("scraped_at", run_time(F.col(dt))))
