"""Ordered hand corrections: patch, time-limited patch, venue patch, suppress, clone, expand.

Rules are rows of ``override_rules`` (``seq`` order; ``action``; optional
conditions ``bank_id``, ``venue_pattern``, ``when_days``, ``when_location``,
``when_discount``; targets ``set_column``/``set_value``; branch rows
``branch_address``/``branch_location``; ``valid_until``).

The rule table is written by hand, so it is read once and compiled into column expressions in ``seq`` order: a later
rule sees the values that earlier rules wrote.  Offers are never collected;
each rule is a projection, a filter or an ``explode`` over the distributed
offers.  A condition whose offer value is NULL does not hold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promocat.operators.fields import run_time

__all__ = ["Rule", "load_rules", "apply_override_rules", "run_time"]

OFFER_TARGETS = {"location_id": "string", "address": "string", "card_type_id": "string",
                 "valid_days": "string", "discount_pct": "int"}
VENUE_TARGETS = {"name": "string", "category": "string", "is_chain": "boolean", "cuisine_type": "string",
                 "instagram": "string"}


@dataclass(frozen=True)
class Rule:
    rule_id: int
    seq: int
    action: str
    bank_id: str | None
    venue_pattern: str
    when_days: str | None
    when_location: str | None
    when_discount: int | None
    set_column: str | None
    set_value: str | None
    branch_address: str | None
    branch_location: str | None
    valid_until: object


def load_rules(rules: DataFrame, actions: tuple[str, ...] | None = None) -> list[Rule]:
    """The rules in ``seq`` order (optionally only some actions)."""
    if actions is not None:
        rules = rules.filter(F.col("action").isin(*actions))
    rows = rules.orderBy("seq", "rule_id").collect()
    fields = Rule.__dataclass_fields__
    return [Rule(**{k: r[k] for k in fields}) for r in rows]


def unicode_pattern(pattern: str) -> str:
    """The pattern with Unicode case folding, so ``(?i)Churrería`` also matches ``CHURRERÍA``."""
    return "(?u)" + pattern


def offer_condition(rule: Rule, venue_name: str = "venue_name", check_venue: bool = True) -> Column:
    """True where every non-NULL condition of the rule holds for the offer row."""
    cond = F.lit(True)
    if rule.bank_id is not None:
        cond = cond & (F.col("bank_id") == F.lit(rule.bank_id))
    if check_venue:
        cond = cond & F.col(venue_name).rlike(unicode_pattern(rule.venue_pattern))
    if rule.when_days is not None:
        cond = cond & (F.col("valid_days") == F.lit(rule.when_days))
    if rule.when_location is not None:
        cond = cond & (F.col("location_id") == F.lit(rule.when_location))
    if rule.when_discount is not None:
        cond = cond & (F.col("discount_pct") == F.lit(rule.when_discount))
    return F.coalesce(cond, F.lit(False))


def _has_offer_conditions(rule: Rule) -> bool:
    return any(v is not None for v in (rule.bank_id, rule.when_days, rule.when_location, rule.when_discount))


def patch_offers(offers: DataFrame, rules: list[Rule], as_of: Column | None = None) -> DataFrame:
    """Apply ``patch_offer`` rules, and ``patch_until`` rules while ``as_of`` (the run
    date, a column) is on or before their ``valid_until``, in order.  Offer ids are
    not recomputed."""
    for rule in rules:
        if rule.action not in ("patch_offer", "patch_until") or rule.set_column not in OFFER_TARGETS:
            continue
        cond = offer_condition(rule)
        if rule.action == "patch_until":
            if as_of is None or rule.valid_until is None:
                continue
            cond = cond & F.coalesce(as_of <= F.lit(rule.valid_until), F.lit(False))
        target = rule.set_column
        value = F.lit(rule.set_value).try_cast(OFFER_TARGETS[target])
        offers = offers.withColumn(target, F.when(cond, value).otherwise(F.col(target)))
    return offers


def suppress_offers(offers: DataFrame, rules: list[Rule]) -> DataFrame:
    """Drop offers matched by a ``suppress`` rule; a NULL comparison keeps the row."""
    cond = F.lit(False)
    for rule in rules:
        if rule.action == "suppress":
            cond = cond | offer_condition(rule)
    return offers.filter(~cond)


def clone_id(offer_id: Column, place: str) -> Column:
    """Id of a copy of an offer at another place: MD5 of the old id and a suffix."""
    return F.md5(F.concat(offer_id, F.lit(f"#clone#{place}")))


def clone_offers(offers: DataFrame, rules: list[Rule]) -> DataFrame:
    """For each ``clone`` rule, matching offers get one more copy at the rule's place.

    One ``explode`` of a one- or two-element array per rule keeps the plan linear.
    """
    for rule in rules:
        if rule.action != "clone" or not rule.set_value:
            continue
        copy = F.struct(*[(clone_id(F.col("offer_id"), rule.set_value) if c == "offer_id"
                           else F.lit(rule.set_value) if c == "location_id" else F.col(c)).alias(c)
                          for c in offers.columns])
        same = F.struct(*[F.col(c) for c in offers.columns])
        rows = F.when(offer_condition(rule), F.array(same, copy)).otherwise(F.array(same))
        offers = offers.select(F.explode(rows).alias("_o")).select("_o.*")
    return offers


def branch_id(offer_id: Column, address: Column, days: Column) -> Column:
    """Id of a branch offer: MD5 of a tag, the offer, the branch address and the day label."""
    return F.md5(F.concat_ws("|", F.lit("branch"), offer_id, address, days))


def expand_to_branches(offers: DataFrame, rules: list[Rule], run_ts: Column | None = None) -> DataFrame:
    """Replace matching offers by one offer per listed branch.

    Consecutive ``expand`` rules form one block: an offer matched by several
    rules of the block gets one row per matched branch, all judged on the row
    before the block.  New rows take the branch address and place, a new id
    and the run time, and keep everything else of the offer.
    """
    block: list[Rule] = []
    for rule in rules + [None]:
        if rule is not None and rule.action == "expand":
            block.append(rule)
            continue
        if block:
            offers = _expand_block(offers, block, run_ts)
            block = []
    return offers


def _expand_block(offers: DataFrame, block: list[Rule], run_ts: Column | None) -> DataFrame:
    branches = F.array_compact(F.array(*[
        F.when(offer_condition(r), F.struct(F.lit(r.branch_address).cast("string").alias("address"),
                                            F.lit(r.branch_location).cast("string").alias("location_id")))
        for r in block]))

    def value(c: str, b: Column) -> Column:
        if c == "offer_id":
            return branch_id(F.col("offer_id"), b["address"], F.col("valid_days"))
        if c in ("address", "location_id"):
            return b[c]
        if c == "scraped_at":
            return run_ts if run_ts is not None else F.col(c)
        return F.col(c)

    # One pass: an offer with matched branches explodes into its branch rows, any
    # other offer into itself, so the offers are read once.
    same = F.struct(*[F.col(c).alias(c) for c in offers.columns])
    rows = F.when(F.size("_bs") > 0,
                  F.transform("_bs", lambda b: F.struct(*[value(c, b).cast(offers.schema[c].dataType).alias(c)
                                                         for c in offers.columns]))) \
        .otherwise(F.array(same))
    return offers.withColumn("_bs", branches).select(F.explode(rows).alias("_o")).select("_o.*")


def patch_venues(offers: DataFrame, venues: DataFrame, rules: list[Rule]) -> tuple[DataFrame, DataFrame]:
    """Apply a block of ``patch_venue`` rules to the venue table and to the venue columns
    carried on the offers.

    A rule applies to a venue whose name matches its pattern and, when the rule
    also tests offer values, that has at least one offer meeting them.  The
    per-venue flags come from one aggregation over the offers (partial
    aggregation keeps a hot venue cheap) and are joined back by venue key.
    A later rule of a block sees the name that an earlier one wrote.
    """
    block = [r for r in rules if r.action == "patch_venue" and r.set_column in VENUE_TARGETS]
    if not block:
        return offers, venues
    needs_offers = [i for i, r in enumerate(block) if _has_offer_conditions(r)]
    flags = None
    if needs_offers:
        flags = (offers.groupBy("restaurant_id").agg(*[
            F.max(offer_condition(block[i], check_venue=False).cast("int")).alias(f"_f{i}") for i in needs_offers]))
    v = venues if flags is None else venues.join(flags, "restaurant_id", "left")
    cols = {c: F.col(c) for c in venues.columns}
    for i, r in enumerate(block):
        cond = F.coalesce(cols["name"].rlike(unicode_pattern(r.venue_pattern)), F.lit(False))
        if i in needs_offers:
            cond = cond & F.coalesce(F.col(f"_f{i}") == 1, F.lit(False))
        value = F.lit(r.set_value).try_cast(VENUE_TARGETS[r.set_column])
        cols[r.set_column] = F.when(cond, value).otherwise(cols[r.set_column])
    patched = v.select(*[cols[c].alias(c) for c in venues.columns])
    names = patched.select("restaurant_id", *[F.col(c).alias(f"_v_{c}") for c in VENUE_TARGETS
                                              if c in venues.columns])
    joined = offers.join(names, "restaurant_id", "left")
    mapping = {"venue_name": "_v_name", **{c: f"_v_{c}" for c in VENUE_TARGETS if c != "name"}}
    out = joined.select(*[(F.col(mapping[c]) if c in mapping and mapping[c] in joined.columns else F.col(c)).alias(c)
                          for c in offers.columns])
    return out, patched


def apply_override_rules(offers: DataFrame, venues: DataFrame, rules: list[Rule], as_of: Column,
                         run_ts: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply every rule in ``seq`` order; consecutive rules of one action form one step."""
    steps: list[tuple[str, list[Rule]]] = []
    for rule in rules:
        kind = "patch" if rule.action in ("patch_offer", "patch_until") else rule.action
        if steps and steps[-1][0] == kind:
            steps[-1][1].append(rule)
        else:
            steps.append((kind, [rule]))
    for kind, block in steps:
        if kind == "patch":
            offers = patch_offers(offers, block, as_of)
        elif kind == "suppress":
            offers = suppress_offers(offers, block)
        elif kind == "clone":
            offers = clone_offers(offers, block)
        elif kind == "expand":
            offers = expand_to_branches(offers, block, run_ts)
        elif kind == "patch_venue":
            offers, venues = patch_venues(offers, venues, block)
    return offers, venues


def with_venue_columns(offers: DataFrame, venues: DataFrame) -> DataFrame:
    """Offers with the venue's name (``venue_name``) and attributes, left-joined by venue key."""
    v = venues.select("restaurant_id", F.col("name").alias("venue_name"), "category", "is_chain", "cuisine_type",
                      F.col("instagram") if "instagram" in venues.columns
                      else F.lit(None).cast("string").alias("instagram"))
    return offers.join(v, "restaurant_id", "left")


def run_timestamp(day: str) -> Column:
    """The scheduled run time of a day."""
    return run_time(F.lit(day).cast("date"))
