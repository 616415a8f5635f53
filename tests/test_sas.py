"""SAS transport files decoded into the raw arrival layout, one task per file."""

from __future__ import annotations

import datetime as dt

from starlane.schemas import ARRIVAL_COLUMNS
from starlane.sources.sas import read_sas_files
from tests.xport import write_xport

COLUMNS = [(name, "num" if kind == "double" else "char", 8 if kind == "double" else 12)
           for name, kind in ARRIVAL_COLUMNS]


def _row(**values):
    row = {name: None for name, _ in ARRIVAL_COLUMNS}
    row.update(values)
    return tuple(row[name] for name, _ in ARRIVAL_COLUMNS)


def test_xport_files_decode_to_raw_rows(spark, tmp_path):
    # Made-up arrival records, split over two monthly files.
    april = [_row(cicid=71.0, i94yr=2016.0, i94mon=4.0, arrdate=20558.0, i94port="ZZA",
                  i94addr="WY", count=1.0, admnum=10000000007.0, fltno="00019",
                  dtadfile="20160414", gender="F", i94bir=33.5),
             _row(cicid=72.0, i94yr=2016.0, i94mon=4.0, arrdate=20559.0, i94port="ZZB",
                  i94addr=None, count=1.0, depdate=None, dtaddto="D/S", airline="")]
    may = [_row(cicid=5.0, i94yr=2016.0, i94mon=5.0, arrdate=-3.0, i94port="NYC",
                i94addr="NY", count=1.0, visatype="B2")]
    write_xport(str(tmp_path / "i94_apr16.xpt"), COLUMNS, april)
    write_xport(str(tmp_path / "i94_may16.xpt"), COLUMNS, may)
    (tmp_path / "notes.txt").write_text("not a SAS file")
    df = read_sas_files(spark, str(tmp_path), file_format="xport")
    assert df.columns == [name for name, _ in ARRIVAL_COLUMNS]
    got = {r["cicid"]: r for r in df.collect()}
    assert set(got) == {71.0, 72.0, 5.0}
    first = got[71.0]
    assert first["admnum"] == 10000000007.0 and first["fltno"] == "00019"
    assert first["i94bir"] == 33.5 and first["depdate"] is None
    second = got[72.0]
    assert second["i94addr"] is None and second["airline"] is None
    assert second["dtaddto"] == "D/S"
    assert got[5.0]["arrdate"] == -3.0 and got[5.0]["visatype"] == "B2"
    assert dt.date(1960, 1, 1) + dt.timedelta(days=int(first["arrdate"])) == dt.date(2016, 4, 14)
