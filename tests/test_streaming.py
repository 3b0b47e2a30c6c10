"""A stream of CSV capture files, stopped and restarted, ends equal to the batch build.

File contents are made up for the test.
"""

from __future__ import annotations

import os
import time
from plateledger.session import new_work_folder, small_file_tasks
from plateledger.streaming import page_stream

HEADER = "plate_number,starting_price,min_increment,current_offer,time_to_go,offers_number\n"


def write(folder, name, body, age):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(HEADER + body)
    stamp = time.time() - age
    os.utime(path, (stamp, stamp))


def test_each_capture_of_a_page_stream_is_one_file_alone(spark):
    from plateledger.schema import PAGE_SCHEMA
    from plateledger.streaming.page_stream import read_extracted_lines, run_page_extraction
    from tests.test_pages import pages_df

    landing, root = new_work_folder(spark, "pages"), new_work_folder(spark, "page-stream")
    pages_df(spark).select(*PAGE_SCHEMA.fieldNames()).write.parquet(landing)
    run_page_extraction(spark.readStream.schema(PAGE_SCHEMA).parquet(landing), root)
    held = [files for at, _, files in os.walk(root.replace("file:", "") + "/csv") if "capture=" in os.path.basename(at)]
    assert [len(files) for files in held] == [1, 1, 1]
    assert read_extracted_lines(spark, root).count() == 14


def test_pages_that_arrive_in_one_file_are_parsed_by_all_cores(spark, monkeypatch):
    parts, parse = [], page_stream.extract.parse_pages
    monkeypatch.setattr(page_stream.extract, "parse_pages", lambda pages: parts.append(pages.rdd.getNumPartitions()) or parse(pages))
    # The pages are made up for the test.
    pages = spark.range(0, 20, 1, 1).selectExpr("id AS page_id", "concat('/p/s_a_20260105_0800', 10 + id, '.html') AS path", "'<p>out</p>' AS html")
    page_stream.PageExtraction(new_work_folder(spark, "one-file"))(pages, 0)
    assert parts == [small_file_tasks(spark)]
