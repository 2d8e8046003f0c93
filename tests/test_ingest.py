"""Landed archives -> raw layer, checked against a brute-force reading of the same rules.

The station files and archives here are made up for the tests: files with
full, short and reordered headers, damaged rows, other states'
members, a two-line broken file, a truncated archive and a partial copy.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
import time
import zipfile

import pytest

from meteolake import profile as P
from meteolake.operators import ingest
from meteolake.plans import jobs
from meteolake.sources import archives as arc

# The station name that each made-up file's preamble states.
NAMES = {
    "OBS_NE_PB_Z901_2023.CSV": "SERRA CLARA",
    "2023/OBS_NE_PB_X1_SÃO_2023.csv": "SÃO X",
    "OBS_NE_PB_X2_PATOS_2023.CSV": "PATOS",
    "OBS_NE_PB_X9_DANIFICADO_2023.CSV": "NAO_EXTRAIDO",
    "OBS_NE_PB_X1_SAO_2024.CSV": "",
}
FULL_HEADER = ";".join(P.SOURCE_HEADERS) + ";"


def station_file(name_line: str, header: str, rows: list[str], newline: str = "\r\n",
                 code: str = "Z901") -> bytes:
    pre = ["REGIAO:;NE", "UF:;PB", name_line, f"CODIGO (WMO):;{code}", "LATITUDE:;-6,5",
           "LONGITUDE:;-36,25", "ALTITUDE:;412,5", "DATA DE FUNDACAO:;09/03/11"]
    return (newline.join(pre + [header] + rows) + newline).encode("latin-1")


def make_zip(members: list[tuple[str, bytes]]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def sample_landing(spark):
    full_row = "2023/01/01;0100 UTC;" + ";".join(f"{i},5" for i in range(17)) + ";"
    reordered = ";".join(["Hora UTC", "Data"] + list(P.MEASURE_HEADERS)[:4]) + ";"
    a2023 = make_zip([
        ("OBS_NE_PB_Z901_2023.CSV", station_file(
            "ESTACAO:;SERRA CLARA", "Data;Hora;Nivel;",
            ["5/6/2023;12;7;", "5/6/2023;13;8;"])),
        ("2023/OBS_NE_PB_X1_SÃO_2023.csv", station_file(
            "Município: SÃO X;", FULL_HEADER,
            [full_row, "", "2023/01/01;0200 UTC;1,0", full_row + "extra;fields;",
             '2023/01/01;0300 UTC;"2;5";;', "   "], newline="\n", code="X1")),
        ("OBS_NE_PB_X2_PATOS_2023.CSV", station_file(
            "ESTACAO;PATOS;", reordered, ["0400 UTC;2023/01/02;1;2;3;4;", "0500 UTC;2023/01/02"],
            newline="\r", code="X2")),
        ("OBS_NE_PE_X9_OUTRA_2023.CSV", b"REGIAO:;NE\r\n"),
        ("obs_ne_pb_X9_copia_2023.csv", b"x"),
        ("OBS_NE_PB_X9_DANIFICADO_2023.CSV", b"arquivo cortado\r\n;;"),
        ("LEIA-ME.txt", b"notes"),
    ])
    a2024 = make_zip([("OBS_NE_PB_X1_SAO_2024.CSV", station_file(
        "NOME DA ESTACAO:;", FULL_HEADER, [full_row.replace("2023", "2024")], code="X1"))])
    files = [
        ("landing/a/2023.zip", a2023),
        ("landing/a/2024.zip", a2024),
        ("landing/a/2022.zip", a2024[: len(a2024) // 2]),
        ("landing/a/2024.zip.part", a2024[:10]),
        ("landing/a/LEIAME.txt", b"hello"),
        ("landing/b/2019.zip", a2024),
    ]
    when = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(p, when, len(c), bytearray(c)) for p, c in files],
                                 "path string, modification_time timestamp, length long, "
                                 "content binary")


def brute_force_rows(landing_rows, years=P.REPORT_YEARS):
    """The raw-layer rules applied by plain Python, for comparison."""
    out = []
    for path, _, _, content in landing_rows:
        m = re.search(r"(^|/)([0-9]{4})\.zip$", path)
        if not m or not years[0] <= int(m.group(2)) <= years[1]:
            continue
        try:
            z = zipfile.ZipFile(io.BytesIO(bytes(content)))
            names = z.namelist()
        except zipfile.BadZipFile:
            continue
        for name in names:
            if "_NE_PB_" not in name or not name.lower().endswith(".csv"):
                continue
            text = z.read(name).decode("latin-1")
            lines = re.split(r"\r\n|\r|\n", text)
            if re.search(r"(\r\n|\r|\n)$", text):
                lines = lines[:-1]
            if len(lines) < 9:
                continue
            header = lines[8].split(";")
            municipio = NAMES[name]
            for line in lines[9:]:
                if not line.strip():
                    continue
                fields = next(csv.reader([line], delimiter=";", quotechar='"'))
                if len(fields) > len(header):
                    continue
                row = {}
                for h, col in P.SOURCE_HEADERS.items():
                    v = fields[header.index(h)] if h in header and header.index(h) < len(fields) else None
                    row[col] = v if v != "" else None
                row.update(municipio=municipio, source_file=name, partition_year=int(m.group(2)))
                out.append(tuple(row[c] for c in jobs.BRONZE_COLUMNS))
    return out


@pytest.fixture(scope="module")
def landing(spark):
    return sample_landing(spark)


def test_raw_rows_match_brute_force(spark, landing):
    got = sorted(tuple(r) for r in jobs.archives_to_raw_rows(landing, P.REPORT_YEARS)
                 .select(*jobs.BRONZE_COLUMNS).collect())
    expected = sorted(brute_force_rows(landing.collect()))
    assert got == expected
    assert len(got) == 8


def test_header_with_few_known_columns(spark, landing):
    rows = [r for r in jobs.archives_to_raw_rows(landing, P.REPORT_YEARS).collect()
            if r["source_file"] == "OBS_NE_PB_Z901_2023.CSV"]
    assert len(rows) == 2
    assert {r["municipio"] for r in rows} == {"SERRA CLARA"}
    # Its header has "Hora", not "Hora UTC": only Data maps to a raw column.
    assert [r["data"] for r in rows] == ["5/6/2023", "5/6/2023"]
    assert all(r["hora_utc"] is None for r in rows)


def test_archive_index_and_members(spark, landing):
    index = {r["path"]: r for r in arc.archive_index(arc.year_archives(landing, P.REPORT_YEARS)).collect()}
    assert set(index) == {"landing/a/2023.zip", "landing/a/2024.zip", "landing/a/2022.zip"}
    assert index["landing/a/2022.zip"]["readable"] is False
    assert index["landing/a/2023.zip"]["member_count"] == 7
    members = arc.archive_members(arc.year_archives(landing, P.REPORT_YEARS), inflate=False).collect()
    selected = sorted(r["member_name"] for r in members if r["selected"])
    assert selected == sorted(["2023/OBS_NE_PB_X1_SÃO_2023.csv", "OBS_NE_PB_Z901_2023.CSV",
                               "OBS_NE_PB_X1_SAO_2024.CSV", "OBS_NE_PB_X2_PATOS_2023.CSV",
                               "OBS_NE_PB_X9_DANIFICADO_2023.CSV"])
    orders = sorted(r["member_order"] for r in members if r["path"] == "landing/a/2023.zip")
    assert orders == list(range(1, 8))


def test_lines_names_preamble_and_layouts(spark, landing):
    files = arc.station_files(arc.archive_members(arc.year_archives(landing, P.REPORT_YEARS)))
    lines = {(r["source_file"], r["line_no"]): r["line"]
             for r in arc.numbered_lines(files).collect()}
    assert lines[("OBS_NE_PB_X9_DANIFICADO_2023.CSV", 2)] == ";;"
    assert ("OBS_NE_PB_X9_DANIFICADO_2023.CSV", 3) not in lines
    assert lines[("2023/OBS_NE_PB_X1_SÃO_2023.csv", 11)] == ""
    names = {r["source_file"]: r["municipio"] for r in ingest.file_station_names(files).collect()}
    assert names["2023/OBS_NE_PB_X1_SÃO_2023.csv"] == "SÃO X"
    assert names["OBS_NE_PB_X2_PATOS_2023.CSV"] == "PATOS"
    assert names["OBS_NE_PB_X1_SAO_2024.CSV"] == ""
    assert names["OBS_NE_PB_X9_DANIFICADO_2023.CSV"] == "NAO_EXTRAIDO"
    pre = {r["source_file"]: r for r in ingest.station_preamble(files).collect()}
    p = pre["OBS_NE_PB_X2_PATOS_2023.CSV"]
    assert (p["station_code"], p["latitude"], p["altitude_m"], p["founded_on"],
            p["header_fields"]) == ("X2", -6.5, 412.5, dt.date(2011, 3, 9), 6)
    assert pre["OBS_NE_PB_X9_DANIFICADO_2023.CSV"]["header_fields"] is None
    layouts = {r["layout"]: r for r in ingest.header_variants(files).collect()}
    assert layouts["|".join(P.SOURCE_HEADERS)]["n_files"] == 2
    assert layouts["|".join(P.SOURCE_HEADERS)]["example_file"] == "2023/OBS_NE_PB_X1_SÃO_2023.csv"


def test_malformed_lines(spark, landing):
    files = arc.station_files(arc.archive_members(arc.year_archives(landing, P.REPORT_YEARS)))
    got = sorted((r["source_file"], r["line_no"], r["n_fields"], r["header_fields"], r["action"])
                 for r in ingest.malformed_lines(files).collect())
    assert got == [
        ("2023/OBS_NE_PB_X1_SÃO_2023.csv", 12, 3, 20, "padded"),
        ("2023/OBS_NE_PB_X1_SÃO_2023.csv", 13, 22, 20, "dropped"),
        ("2023/OBS_NE_PB_X1_SÃO_2023.csv", 14, 5, 20, "padded"),
        ("OBS_NE_PB_X2_PATOS_2023.CSV", 11, 2, 7, "padded"),
    ]


def test_quoted_field_is_unquoted(spark, landing):
    rows = [r for r in jobs.archives_to_raw_rows(landing, P.REPORT_YEARS).collect()
            if r["hora_utc"] == "0300 UTC"]
    assert [r[P.PRECIPITATION] for r in rows] == ["2;5"]


def test_ingest_counts(spark, landing):
    got = sorted((r["partition_year"] or 0, r["rows"])
                 for r in ingest.ingest_counts(jobs.archives_to_raw_rows(landing, P.REPORT_YEARS)).collect())
    assert got == [(0, 8), (2023, 7), (2024, 1)]


def test_default_window_follows_the_current_year(spark):
    year = dt.date.today().year
    paths = [f"landing/{y}.zip" for y in range(year - 6, year + 2)]
    landing = spark.createDataFrame([(p,) for p in paths], "path string")
    assert sorted(r["archive_year"] for r in arc.year_archives(landing).collect()) == list(range(year - 4, year + 1))


def test_files_without_rows_include_damaged_members(spark, landing):
    good = make_zip([("OBS_NE_PB_X5_2023.CSV", station_file("ESTACAO:;A", FULL_HEADER, ["2023/01/01;0100 UTC;" + "1;" * 17] * 40))])
    at = good.index(b"OBS_NE_PB_X5_2023.CSV") + 40
    damaged = good[:at] + bytes([good[at] ^ 255]) + good[at + 1:]
    row = [("landing/c/2023.zip", dt.datetime(2025, 1, 1), len(damaged), bytearray(damaged))]
    both = landing.unionByName(spark.createDataFrame(row, landing.schema))
    got = {(r["path"], r["member_name"], r["reason"]) for r in ingest.files_without_rows(
        arc.archive_members(arc.year_archives(both, P.REPORT_YEARS))).collect()}
    assert got == {("landing/a/2022.zip", None, "unreadable archive"), ("landing/c/2023.zip", "OBS_NE_PB_X5_2023.CSV", "unreadable member"),
                   ("landing/a/2023.zip", "OBS_NE_PB_X9_DANIFICADO_2023.CSV", "no data rows")}


def test_long_files_without_rows_are_told_in_time_that_grows_with_their_length(spark):
    wide = ["1;2;3;4;5;"] * 20_000  # made up: every line has more fields than the header
    content = make_zip([("OBS_NE_PB_X1_LARGO_2023.CSV", station_file("ESTACAO:;LARGO", "Data;Hora;", wide)),
                        ("OBS_NE_PB_X2_CERTO_2023.CSV", station_file("ESTACAO:;CERTO", "Data;Hora;", [*wide, "1;2;"]))])
    landing = spark.createDataFrame([("landing/2023.zip", dt.datetime(2025, 1, 1), len(content), bytearray(content))],
                                    "path string, modification_time timestamp, length long, content binary")
    start = time.monotonic()
    found = ingest.files_without_rows(arc.archive_members(arc.year_archives(landing, P.REPORT_YEARS))).collect()
    assert [tuple(r) for r in found] == [("landing/2023.zip", "OBS_NE_PB_X1_LARGO_2023.CSV", "no data rows")]
    assert time.monotonic() - start < 45
