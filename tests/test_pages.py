"""Extraction from pages rendered by the test from known listings.

The pages, plates and prices below are made up for the test.
"""

from __future__ import annotations

from plateledger.operators import extract

A_AUCTIONS = [("321", "2'000", "100", "7'300", "4 giorni 01:02:03", "9"), ("45", "550", "50", "600", "0 giorno 00:10:00", "0")]
A_FIXED = [("45678", "550"), ("9", "12'000")]


def page_a(auctions, fixed, drop_last_cell_of=None):
    rows = []
    for i, (plate, start, inc, offer, ttg, bids) in enumerate(auctions):
        cells = [f"<td><a href='/a/{i}'><div><div class='ico'></div><div>Targa</div><div>TI</div><div>{plate}</div></div></a></td>"]
        cells += [f"<td>{v}</td>" for v in (start, inc, offer, ttg, bids)]
        if drop_last_cell_of == i:
            cells = cells[:-1]
        rows.append("<tr>" + "".join(cells) + "</tr>")
        rows += [f"<tr class='det'><td colspan='6'><div>dettaglio {k}</div></td></tr>" for k in range(6)]
    cards = "".join(
        f"<div class='card'><div><div></div><div>Targa</div><div>TI</div><div>{p}</div></div><div class='sep'></div><div>{price}</div></div>"
        for p, price in fixed
    )
    return (
        "<html><head><title> Aste &amp; targhe </title></head><body><script>var x = '<tr>';</script>"
        "<div id='tabContent1'><div><div><div class='list'><table><thead><tr><th>h</th></tr></thead><tbody>"
        + "".join(rows)
        + "</tbody></table></div></div></div></div>"
        "<div id='tabContent3'><div><div class='cards'><div>" + cards + "</div></div></div></div></body></html>"
    )


def page_b(auctions, fixed):
    a = "".join(
        f"<tr><th>{i}</th><th><a href='/t'><div>{p}</div></a></th><th>{d}</th><th>{o}</th><th><span>{b}</span><span>offerte</span></th></tr>"
        for i, (p, d, o, b) in enumerate(auctions, 1)
    )
    f = "".join(f"<tr><th>{i}</th><th><a><div>{p}</div></a></th><th>TI</th><th>{pr}</th>" for i, (p, pr) in enumerate(fixed, 1))
    return (
        "<!DOCTYPE html><html><head><title>Targhe</title></head><body>"
        f"<div id='CAR'><table><thead><tr><th>#</th></tr></thead><tbody>{a}</tbody></table></div>"
        f"<div id=CARPLATESLIST><table>{f}</table></div></body></html>"
    )


OUTAGE = "<html><head><title>Servizio non disponibile</title></head><body><p>Riprovare pi&ugrave; tardi</body></html>"

B_AUCTIONS = [(f"TI • {100 + i}", f" 2{i}.01.2026", f"SFr. {i}'000", str(i)) for i in range(7)]
B_FIXED = [("TI • 7", "SFr. 250'000"), ("TI 54", "SFr. 60&#39;000")]


def pages_df(spark):
    rows = [
        (1, "/p/s_a/s_a_20260105_080000.html", "u", page_a(A_AUCTIONS, A_FIXED)),
        (2, "/p/s_a/s_a_20260105_200000.html", "u", page_a(A_AUCTIONS, A_FIXED, drop_last_cell_of=1)),
        (3, "/p/s_b/s_b_20260106_080000.html", "u", page_b(B_AUCTIONS, B_FIXED)),
        (4, "/p/s_b/s_b_20260107_080000.html", "u", OUTAGE),
    ]
    return spark.createDataFrame(rows, "page_id long, path string, url string, html string")


def test_sections(spark):
    pages = pages_df(spark)
    parsed = extract.parse_pages(pages).cache()
    a = [tuple(r)[1:] for r in extract.extract_auctions_a(parsed).orderBy("page_id", "auction_pos").collect()]
    assert a == [(1, *A_AUCTIONS[0]), (2, *A_AUCTIONS[1]), (1, *A_AUCTIONS[0])]
    fa = [(r.page_id, r.card_pos, r.plate_number, r.price) for r in extract.extract_fixed_a(parsed).orderBy("page_id", "card_pos").collect()]
    assert fa == [(1, 1, "45678", "550"), (1, 2, "9", "12'000"), (2, 1, "45678", "550"), (2, 2, "9", "12'000")]
    b = [tuple(r) for r in extract.extract_auctions_b(parsed).orderBy("auction_pos").collect()]
    assert [r[1] for r in b] == [1, 2, 3, 4, 5]
    assert b[0][2:] == ("TI • 100", " 20.01.2026", "SFr. 0'000", "0")
    fb = [(r.row_pos, r.plate_label, r.price) for r in extract.extract_fixed_b(parsed).orderBy("row_pos").collect()]
    assert fb == [(1, "TI • 7", "SFr. 250'000"), (2, "TI 54", "SFr. 60'000")]


def test_page_checks(spark):
    pages = pages_df(spark)
    parsed = extract.parse_pages(pages)
    health = {r.page_id: r for r in extract.page_health(parsed).collect()}
    assert [health[i].layout for i in (1, 2, 3, 4)] == ["A", "A", "B", "outage"]
    assert health[1].title == "Aste & targhe" and health[1].has_marker
    assert not health[3].has_marker and health[4].title == "Servizio non disponibile"
    counts = {r.page_id: (r.auction_rows, r.total_rows) for r in extract.extraction_counts(parsed).collect()}
    assert counts == {1: (2, 4), 2: (1, 3), 3: (5, 7), 4: (0, 0)}
    trunc = [tuple(r) for r in extract.truncated_auction_pages(parsed).collect()]
    assert trunc == [(3, 7, 5, 2)]


def test_capture_lines(spark):
    pages = pages_df(spark)
    lines = extract.capture_lines_from_pages(pages, extract.parse_pages(pages))
    by_page = {}
    for r in lines.collect():
        by_page.setdefault(r.page_path, []).append(r)
    b = sorted(by_page["/p/s_b/s_b_20260106_080000.html"], key=lambda r: r.row_pos)
    assert [r.row_pos for r in b] == list(range(1, 8))
    assert (b[0].plate_number, b[0].starting_price, b[0].min_increment) == ("TI 100", "N/A", None)
    assert (b[5].plate_number, b[5].starting_price, b[5].current_offer, b[5].offers_number) == ("TI 7", "SFr. 250'000", "N/A", "N/A")
    a = sorted(by_page["/p/s_a/s_a_20260105_080000.html"], key=lambda r: r.row_pos)
    assert [(r.plate_number, r.min_increment, r.current_offer) for r in a] == [
        ("321", "100", "7'300"), ("45", "50", "600"), ("45678", "N/A", "N/A"), ("9", "N/A", "N/A")
    ]
    assert "/p/s_b/s_b_20260107_080000.html" not in by_page


def test_driver_pages_without_tables_give_nothing(spark, small_tables):
    pages = spark.read.parquet(f"{small_tables}/pages.parquet").selectExpr("page_id", "html")
    parsed = extract.parse_pages(pages)
    assert parsed.where("kind != 'page'").count() == 0


def test_saved_page_folder(spark):
    import os
    import tempfile

    from plateledger.sources.pages import read_saved_pages

    root = tempfile.mkdtemp(prefix="pages-")
    os.makedirs(os.path.join(root, "s_b"))
    with open(os.path.join(root, "s_b", "s_b_20260106_080000.html"), "w", encoding="utf-8") as fh:
        fh.write(page_b(B_AUCTIONS, B_FIXED))
    pages = read_saved_pages(spark, root)
    parsed = extract.parse_pages(pages, max_auctions_b=7)
    assert extract.extract_auctions_b(parsed).count() == 7
    assert [r.path.endswith("s_b_20260106_080000.html") for r in pages.collect()] == [True]


def test_stride_parameter(spark):
    pages = pages_df(spark).where("page_id = 1")
    assert extract.extract_auctions_a(extract.parse_pages(pages, stride=1)).count() == 1


def test_capture_job_writes_one_csv_per_capture(spark):
    import os

    from plateledger.plans.pages import capture_pages_to_csv
    from plateledger.session import new_work_folder

    folder = new_work_folder(spark, "page-capture-test")
    lines = capture_pages_to_csv(pages_df(spark), folder)
    assert lines.count() == 4 + 3 + 7
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    written = {}
    for root, _, files in os.walk(os.path.join(local, "csv")):
        for f in files:
            if f.endswith(".csv"):
                with open(os.path.join(root, f), encoding="utf-8") as fh:
                    written[os.path.basename(root)] = fh.read().splitlines()
    assert sorted(written) == [
        "capture=s_a_20260105_080000.csv", "capture=s_a_20260105_200000.csv", "capture=s_b_20260106_080000.csv"
    ]
    assert written["capture=s_b_20260106_080000.csv"][0] == "plate_number,starting_price,current_offer,time_to_go,offers_number"
    assert written["capture=s_a_20260105_080000.csv"][0].endswith("min_increment,current_offer,time_to_go,offers_number")
    assert written["capture=s_b_20260106_080000.csv"][1] == "TI 100,N/A,SFr. 0'000, 20.01.2026,0"
    counts = {r.page_id: (r.auction_rows, r.total_rows) for r in spark.read.parquet(f"{folder}/extraction_counts").collect()}
    assert counts[4] == (0, 0)


def test_few_pages_are_held_at_once():
    """However many pages a batch brings, rows leave after a few of them."""
    import pyarrow as pa

    from plateledger.operators.page_parse import PAGES_AT_ONCE, extract_batches

    n = 2 * PAGES_AT_ONCE + 1
    page = {"path": "/p/s_20260105_080000.html", "html": page_b(B_AUCTIONS, B_FIXED), "url": "u", "html_chars": 1, "has_marker": False}
    out = list(extract_batches(iter([pa.RecordBatch.from_pylist([page | {"page_id": i} for i in range(n)])])))
    assert [len(set(b.column("page_id").to_pylist())) for b in out] == [PAGES_AT_ONCE, PAGES_AT_ONCE, 1]
    assert sum(b.num_rows for b in out) == n * 8


def test_a_page_is_free_once_it_is_read():
    """Pages must not wait for the garbage collector, or a worker holds ever more of them."""
    import gc
    import weakref

    from plateledger.operators.page_parse import parse_page

    gc.disable()
    try:
        tree = parse_page(page_b(B_AUCTIONS, B_FIXED))
        held = weakref.ref(tree.by_id["CAR"])
        del tree
        assert held() is None
    finally:
        gc.enable()


def test_long_pages_reach_a_worker_a_few_mb_at_a_time(spark, monkeypatch):
    """The length of the pages must not decide how much a worker holds."""
    import pyarrow as pa

    def measured(batches, *_):
        for batch in batches:
            row = {"page_id": batch.num_rows, "total_rows": batch.nbytes}
            yield pa.RecordBatch.from_pylist([row], schema=extract.page_parse.OUTPUT_SCHEMA)

    monkeypatch.setattr(extract.page_parse, "extract_batches", measured)
    pages = spark.range(0, 1000, 1, 1).selectExpr("id AS page_id", "repeat('x', 20000) AS html")
    held = extract.parse_pages(pages).select("page_id", "total_rows").collect()
    assert sum(r.page_id for r in held) == 1000
    assert max(r.total_rows for r in held) < 8 * 2**20
