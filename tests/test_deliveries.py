"""A warehouse that grows delivery by delivery and is found again by its location alone."""

from __future__ import annotations

from starlane.plans import warehouse
from starlane.schemas import IMMIGRATION, STAGING, TIME
from starlane.sources.tables import read_table
from tests.duckdb_compare import normalized


def _fact(spark, location: str) -> list[tuple]:
    return normalized([tuple(r) for r in warehouse.open_warehouse(spark, location).table(IMMIGRATION).collect()])


def test_second_session_extends_the_first_ones_fact(spark, small_dir, tmp_path):
    for name, table in (("airports", "airport_codes"), ("countries", "country_codes"), ("visas", "visa_codes")):
        (read_table(spark, small_dir, table).write.option("header", "true").option("escape", '"')
         .option("sep", "," if name == "airports" else ";").csv(str(tmp_path / name)))
    # No city comes with these deliveries, so one check fails and stops nothing.
    (tmp_path / "demographics").mkdir()

    def deliver(name: str) -> list:
        files = tmp_path / name
        if not files.exists():
            read_table(spark, small_dir, name).write.parquet(str(files))
        return warehouse.load_delivery(spark, location, warehouse.Delivery(
            str(files), *[str(tmp_path / n) for n in ("airports", "demographics", "countries", "visas")],
            arrivals_format="parquet")).collect()

    location = str(tmp_path / "warehouse")
    report = {r["table_name"]: r for r in deliver("earlier_arrivals")}
    assert report["immigration"]["passed"] and not report["population"]["passed"]
    first = _fact(spark, location)
    # The session forgets its tables; only their files are left.
    warehouse.open_warehouse(spark, location).drop_tables()
    deliver("arrivals")
    both = _fact(spark, location)
    assert set(map(repr, first)) < set(map(repr, both))
    found = warehouse.open_warehouse(spark, location)
    assert found.table(STAGING).where("i94yr = 2015").count() == 0
    assert found.table(TIME).count() == found.table(IMMIGRATION).select("start_time").distinct().count()
    found.drop_tables()
    deliver("arrivals")
    assert sorted(repr(r[1:]) for r in _fact(spark, location)) == sorted(repr(r[1:]) for r in both)
