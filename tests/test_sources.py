"""Delimited readers on small files written here, in the encodings and quoting
of the source files."""

from __future__ import annotations

import pytest

from starlane.schemas import ARRIVAL_COLUMNS
from starlane.sources import csv


def _write(path, text: str, encoding: str = "ISO-8859-1") -> str:
    path.write_bytes(text.encode(encoding))
    return str(path)


def test_airports_quotes_latin1_and_na(spark, tmp_path):
    # Made-up airfields: a quoted comma, a doubled quote, Latin-1 letters, the text NA.
    text = ('ident,type,name,elevation_ft,continent,iso_country,iso_region,municipality,'
            'gps_code,iata_code,local_code,coordinates\n'
            '"ZQ1","heliport","Quarry Bend, Pad",342,"NA","US","US-WY","Lower Tansy",'
            '"ZQ1",,"ZQ1","-108.5, 43.25"\n'
            '"ZQ2","small_airport","Pó ""Alto"" Field",,"NA","BR","BR-XX","Águas Tortas",,,,'
            '"-46.1, -23.2"\n')
    df = csv.read_airports_csv(spark, _write(tmp_path / "a.csv", text))
    rows = {r["ident"]: r for r in df.collect()}
    assert rows["ZQ1"]["name"] == "Quarry Bend, Pad"
    assert rows["ZQ1"]["continent"] == "NA" and rows["ZQ1"]["iata_code"] is None
    assert rows["ZQ1"]["elevation_ft"] == 342.0
    assert rows["ZQ2"]["name"] == 'Pó "Alto" Field'
    assert rows["ZQ2"]["municipality"] == "Águas Tortas"
    assert rows["ZQ2"]["elevation_ft"] is None and rows["ZQ2"]["gps_code"] is None
    assert rows["ZQ2"]["coordinates"] == "-46.1, -23.2"


def test_demographics_header_mapping(spark, tmp_path):
    # Made-up city rows in the source header layout.
    text = ("City;State;Median Age;Male Population;Female Population;Total Population;"
            "Number of Veterans;Foreign-born;Average Household Size;State Code;Race;Count\n"
            "Tüllmoor;Wyoming;41.5;1200;1300;2500;;;;WY;Asian;77\n"
            "Tüllmoor;Wyoming;41.5;1200;1300;2500;;;;WY;Asian;77\n")
    df = csv.read_demographics_csv(spark, _write(tmp_path / "d.csv", text))
    assert df.columns[:3] == ["city", "state", "median_age"]
    rows = df.collect()
    assert len(rows) == 2
    assert rows[0]["city"] == "Tüllmoor" and rows[0]["total_population"] == 2500
    assert rows[0]["number_of_veterans"] is None and rows[0]["count"] == 77


def test_code_list_keeps_quotes_blanks_and_id_value(spark, tmp_path):
    # Made-up code list: padded codes, a leading quote character, the value ID.
    text = "ID;LABEL\n 104;'INVALID: X'\nID;  IDAHO  \n\"AB;label\n060;ZERO"
    df = csv.read_code_list_csv(spark, _write(tmp_path / "c.csv", text, "ascii"))
    assert [tuple(r) for r in df.collect()] == [
        (" 104", "'INVALID: X'"), ("ID", "  IDAHO  "), ('"AB', "label"), ("060", "ZERO")]


def test_demographics_wrong_header_is_refused(spark, tmp_path):
    text = "Town;State\nA;B\n"
    with pytest.raises(Exception):
        csv.read_demographics_csv(spark, _write(tmp_path / "bad.csv", text)).collect()


def test_arrivals_of_both_forms(spark, tmp_path):
    # Made-up arrivals: one file numbers its lines, the other doesn't; quoted text holds a line break and quotes.
    names = [name for name, _ in ARRIVAL_COLUMNS]
    values = {"cicid": "7.0", "i94yr": "2016.0", "occup": '"cook,\nbaker ""B"""', "gender": '""', "airline": '"NA"',
              "fltno": '" 00782 "', "insnum": ""}
    line = ",".join(values.get(name, "") for name in names)
    plain, numbered = tmp_path / "in" / "plain.csv", tmp_path / "in" / "numbered.csv"
    plain.parent.mkdir()
    _write(plain, ",".join(names) + "\n" + line + "\n")
    _write(numbered, "," + ",".join(names) + "\n1," + line + "\n2," + line.replace("cook", "Köchin") + "\n")
    rows = csv.read_arrivals_csv(spark, str(plain.parent)).collect()
    assert sorted(r["occup"] for r in rows) == ['Köchin,\nbaker "B"'] + ['cook,\nbaker "B"'] * 2
    for row in rows:
        assert (row["cicid"], row["gender"], row["airline"], row["fltno"]) == (7.0, "", "NA", " 00782 ")
        assert row["insnum"] is None and row["visatype"] is None and len(row) == 28


def test_temperatures_keep_quotes_and_text_coordinates(spark, tmp_path):
    # Made-up reading of a town with a quote character in its name.
    text = ("dt,AverageTemperature,AverageTemperatureUncertainty,City,Country,Latitude,Longitude\n"
            "1950-01-01,-3.5,,\"Tarn,Ödland,40.99N,74.56W\n")
    row = csv.read_temperatures_csv(spark, _write(tmp_path / "t.csv", text, "utf-8")).first()
    assert (str(row["dt"]), row["City"], row["Country"], row["Latitude"]) == ("1950-01-01", '"Tarn', "Ödland", "40.99N")
    assert row["AverageTemperature"] == -3.5 and row["AverageTemperatureUncertainty"] is None
