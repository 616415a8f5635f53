"""Temperature analyses, label extraction, airfield components and record merges."""

from __future__ import annotations

import datetime as dt
import os
import re

import duckdb
import pytest

from starlane import jobs
from starlane.operators.components import airport_code_components
from starlane.plans import climate, corrections
from tests.duckdb_compare import assert_matches_sql, duckdb_rows, normalized

CASES = [
    ("temperature_monthly_normals", climate.TEMPERATURE_MONTHLY_NORMALS_SQL),
    ("temperature_anomalies", climate.TEMPERATURE_ANOMALIES_SQL),
    ("temperature_gap_fill", climate.TEMPERATURE_GAP_FILL_SQL),
    ("warming_trend_by_country", climate.WARMING_TREND_BY_COUNTRY_SQL),
    ("race_shares_by_state", climate.RACE_SHARES_BY_STATE_SQL),
    ("merge_arrival_corrections", corrections.MERGE_ARRIVAL_CORRECTIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, name, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(getattr(jobs, name)(spark, data_dir), sql, data_dir)


def _parse_labels(file_name: str, text: str) -> list[tuple]:
    """Straightforward scanner over one file, used as the expected result."""
    text = re.sub(r"/\*.*?\*/", " ", text, flags=re.S)
    tokens = re.findall(r"'(?:[^']|'')*'|=|;|[^\s=;']+", text)
    out, name, i = [], None, 0
    while i < len(tokens):
        tok = tokens[i]
        if name is None:
            if tok.lower() == "value" and i + 1 < len(tokens):
                name, i = tokens[i + 1], i + 2
                continue
        elif tok == ";":
            name = None
        elif tok == "=" and tokens[i + 1].startswith("'") and tokens[i - 1] != name:
            def unq(t):
                if len(t) >= 2 and t[0] == "'" and t[-1] == "'":
                    t = t[1:-1].replace("''", "'")
                return t.strip()
            out.append((file_name, name.lstrip("$").lower(), unq(tokens[i - 1]),
                        unq(tokens[i + 1])))
        i += 1
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_extract_labels_matches_scanner(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT file_name, text FROM '{os.path.join(data_dir, 'label_texts.parquet')}'").fetchall()
    expected = [r for f, t in rows for r in _parse_labels(f, t)]
    actual = [tuple(r) for r in jobs.extract_labels(spark, data_dir).collect()]
    assert normalized(actual) == normalized(expected)


def _components_brute(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for col in (1, 2, 3):
        first = {}
        for r in rows:
            if r[col] is None:
                continue
            if r[col] in first:
                a, b = find(r[0]), find(first[r[col]])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first[r[col]] = r[0]
    groups = {}
    for r in rows:
        groups.setdefault(find(r[0]), []).append(r[0])
    out = []
    for members in groups.values():
        smallest = min(members, key=lambda s: s.encode())
        out += [(m, smallest, len(members)) for m in members]
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_airport_components_match_union_find(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, rows = duckdb_rows("SELECT ident, gps_code, iata_code, local_code FROM airport_codes",
                          data_dir)
    actual = [tuple(r) for r in jobs.airport_code_components(spark, data_dir).collect()]
    assert normalized(actual) == normalized(_components_brute(rows))


def test_components_chain_and_hot_key(spark):
    rows = [("a", "g1", None, None), ("b", "g1", "i1", None), ("c", None, "i1", "l1"),
            ("d", None, None, "l1"), ("e", None, None, None)]
    rows += [(f"h{i:02d}", "hot", None, None) for i in range(30)]
    df = spark.createDataFrame(rows, "ident string, gps_code string, iata_code string, "
                                     "local_code string")
    got = {r["ident"]: (r["component"], r["size"]) for r in airport_code_components(df).collect()}
    assert got["d"] == ("a", 4) and got["e"] == ("e", 1) and got["h29"] == ("h00", 30)


def test_merge_in_batches_equals_merge_at_once(spark, small_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(small_dir, "arrivals.parquet"))
    whole = corrections.current_versions(raw)
    table = corrections.current_arrivals_table(spark, str(tmp_path / "current"), rows_per_bucket=400)
    for month in (12, 3, 7, 1, 2, 4, 5, 6, 8, 9, 10, 11):
        corrections.merge_arrival_corrections(table, raw.where(raw.i94mon == float(month)))
    once = normalized([tuple(r) for r in whole.collect()])
    assert normalized([tuple(r) for r in table.current().collect()]) == once
    corrections.merge_arrival_corrections(table, raw.where(raw.i94mon == 5.0))
    assert normalized([tuple(r) for r in table.current().collect()]) == once


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_label_revision_diff_matches_scanner(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duckdb.connect()
    rows = sorted(con.execute(
        f"SELECT file_name, text FROM '{os.path.join(data_dir, 'label_texts.parquet')}'").fetchall())
    per_file = []
    for f, t in rows:
        labels_of = {}
        for _, fmt, code, label in _parse_labels(f, t):
            key = (fmt, code)
            labels_of[key] = min(labels_of.get(key, label), label)
        per_file.append(labels_of)
    old, new = per_file[0], per_file[-1]
    expected = []
    for key in set(old) | set(new):
        a, b = old.get(key), new.get(key)
        if a is None:
            expected.append((*key, "added", None, b))
        elif b is None:
            expected.append((*key, "removed", a, None))
        elif a != b:
            expected.append((*key, "relabelled", a, b))
    actual = [tuple(r) for r in jobs.label_revision_diff(spark, data_dir).collect()]
    assert normalized(actual) == normalized(expected)


def test_a_month_never_fills_its_own_gap(spark):
    # Made-up readings: March is reported twice, once without a value.
    rows = [("A", "X", "1N", "2W", dt.date(2000, m, 1), t)
            for m, t in ((1, 0.0), (1, 2.0), (3, None), (3, 90.0), (5, 5.0))]
    temps = spark.createDataFrame(rows, "City string, Country string, Latitude string, Longitude string, dt date, "
                                        "AverageTemperature double")
    filled = climate.temperature_gap_fill(temps).where("filled").collect()
    assert [(r["dt"].month, r["temperature"]) for r in filled] == [(3, 3.0)]
