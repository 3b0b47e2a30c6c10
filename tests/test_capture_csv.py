"""Reading and writing raw CSV captures; the cell texts are made up for the test."""

from __future__ import annotations

import csv
import io
import os
import tempfile

import pytest
from plateledger.schema import RAW_CELLS

FILES = {
    "/d/site_a_20260105_080000.csv": "\ufeffplate_number,starting_price,min_increment,current_offer,time_to_go,offers_number\r\n"
    "321,2'000,100,7'300,4 giorni 01:02:03,9\r\n\"45,6\",\"say \"\"hi\"\"\",N/A, N/A ,,\r\n",
    "/d/site_b_20260105_090000.csv": "plate_number,starting_price,current_offer,time_to_go,offers_number\n"
    "TI 321,N/A,SFr. 7'900, 20.01.2024,12\n\"TI\n9\",SFr. 550,N/A,N/A,N/A",
    "/d/site_a_20260106_080000.csv": "plate_number,current_offer,starting_price,min_increment,offers_number,time_to_go\n"
    "77,1'000,900,50,3,1 giorno 00:00:30\n\n",
    "/d/site_a_20260107_080000.csv": "plate_number,starting_price,min_increment,current_offer,time_to_go,offers_number\n",
}


def python_rows(path, text):
    rows = list(csv.reader(io.StringIO(text.lstrip("\ufeff"), newline="")))
    header, out = rows[0], []
    for pos, row in enumerate(rows[1:], 1):
        if not row:
            continue
        cells = dict(zip(header, row))
        out.append((path, pos, *[cells.get(c) or None for c in RAW_CELLS]))
    return out


def test_inventory_matches_python_on_delivered_files(spark, medium_tables):
    from plateledger.operators.deliveries import capture_file_inventory
    from plateledger.schema import HEADER_A, HEADER_B

    files = spark.read.parquet(f"{medium_tables}/capture_files.parquet")
    got = {r.file_id: r for r in capture_file_inventory(files).collect()}
    for r in files.select("file_id", "content").collect():
        text = r.content
        body = text[1:] if text.startswith("\ufeff") else text
        header = body.split("\n", 1)[0].rstrip("\r")
        rows = [row for row in csv.reader(io.StringIO(body, newline=""))][1:]
        layout = "A" if "min_increment" in header.split(",") else "B"
        g = got[r.file_id]
        assert (g.header, g.layout, g.has_bom) == (header, layout, text.startswith("\ufeff"))
        assert g.standard_order == (header == (HEADER_A if layout == "A" else HEADER_B))
        assert g.data_lines == sum(1 for row in rows if row)
        first_break = body.find("\n")
        assert g.crlf == (first_break > 0 and body[first_break - 1] == "\r")
