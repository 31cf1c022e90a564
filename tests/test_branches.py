"""Branches of an offer, on small records made up for the test."""

from __future__ import annotations

from promocat.plans import build_jobs


def test_branches_come_from_the_first_route_that_names_any(spark, tmp_path) -> None:
    page = "Beneficio\nLocales: \n Centro 12.\nNorte\n\nCondiciones: tope. Locales: otro"
    branch = lambda name, days=None: {"location": name, "days": days}
    rows = [("listed", "p", "A 1 y B 2", [branch("x", "lunes"), branch("y"), branch(None)], ["l", "m"], page),
            ("joined", "p", "A 1 y B 2", [], ["l"], page), ("no numbers", "p", "Sal y Mar", None, None, page),
            ("one place", "p", "A 1", None, ["l"], "Locales: sin fin"), ("nothing", None, None, None, None, None)]
    spark.createDataFrame(
        [(key, "central", *rest) for key, *rest in rows],
        "record_id string, source string, location string, address string, location_details array<struct<location string, days string>>, "
        "active_days array<string>, raw_text string").write.parquet(str(tmp_path / "feed_records.parquet"))
    found = {}
    for r in build_jobs.explode_branches(spark, str(tmp_path)).orderBy("record_id", "branch_pos").collect():
        found.setdefault((r["record_id"], r["is_multi"]), []).append((r["location"], r["days"]))
    assert found == {
        ("listed", True): [("x", "lunes"), ("y", "l,m")], ("joined", True): [("A 1", "l"), ("B 2", "l")],
        ("no numbers", True): [("Centro 12", None), ("Norte", None)], ("one place", False): [("p", "l")], ("nothing", False): [(None, None)]}
