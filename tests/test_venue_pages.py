"""Pages of single venues: found by the venue's name, and read for addresses."""

from __future__ import annotations
from promocat.plans import build_jobs


def test_slugs_with_promotion_and_place(spark, data_dir) -> None:
    found = {r["name"]: r["slug"] for r in build_jobs.resolve_slugs(spark, f"{data_dir}/sf0.01").collect()}
    assert found["Café Don Ascanio"] == "cafe-don-ascanio"
    assert found["Brasería Alcázar Ragu"] == "sog-braseria-alcazar-ragu"
    assert found["Café Piedra Roja"] == "cafe-piedra-roja-reri"


def test_addresses_of_venue_pages(spark, data_dir) -> None:
    rows = build_jobs.extract_addresses(spark, f"{data_dir}/sf0.01").filter("url like '%/bistro-pewen-rapor' and page_id = 3").collect()
    assert [(r["kind"], r["value"]) for r in sorted(rows, key=lambda r: r["pos"])] == [
        ("branch", "Calle Tres Robles 7760"), ("branch", "Av. del Mar 2442"), ("branch", "Av. Los Aromos 1548")]
