"""Changes in the markup of saved pages, seen before extraction comes back empty.

A page's shape is the set of its element paths: the tags from the root down, with the ids
on the way. Each page is compared with the pages saved from its address just before it.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateledger import functions as PF
from plateledger.operators.sequence import running
from plateledger.session import staged

# Ships the parser to executors by value, so that they need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHILDLESS = frozenset("img br meta link input hr".split())
# Pages per task when an address is cut into stretches.
STRETCH = 512


@lru_cache(maxsize=1 << 16)
def path_code(above: int, step: str) -> int:
    """A 64-bit code for an element path, from its parent's code and its own step."""
    return int.from_bytes(hashlib.blake2b(f"{above}/{step}".encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


class _Shape(HTMLParser):
    """Collects the codes of all element paths, and the ids."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=False)
        self.open: list[tuple[str, int]] = [("", 0)]
        self.paths: set[int] = set()
        self.ids: set[str] = set()

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        name = next((value for key, value in attrs if key == "id" and value), None)
        code = path_code(self.open[-1][1], f"{tag}#{name}" if name else tag)
        self.paths.add(code)
        self.ids.add(name)
        self.last = (tag, code)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.handle_startendtag(tag, attrs)
        if tag not in CHILDLESS:
            self.open.append(self.last)

    def handle_endtag(self, tag: str) -> None:
        # An end without a beginning closes nothing; one further out closes all within.
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                return


def shape(html: str) -> tuple[list[int], str]:
    """The codes of a page's element paths, and its layout: A, B or outage."""
    parser = _Shape()
    parser.feed(html)
    parser.close()
    return sorted(parser.paths), "A" if "tabContent1" in parser.ids else "B" if "CAR" in parser.ids else "outage"


def _shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [shape(html or "") for html in batch.column("html").to_pylist()]
        columns = [batch.column(c) for c in ("page_id", "url", "scraped_at")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array([p for p, _ in found], pa.list_(pa.int64())), pa.array([x for _, x in found])], ["page_id", "url", "scraped_at", "paths", "layout"])


def page_layout_drift(pages: DataFrame, previous: int = 10) -> DataFrame:
    """Pages with element paths that none of the ``previous`` pages has, or without some that all have.

    Only earlier pages of the same address count, in order of capture time and page id, and no
    outage pages. Pages with fewer than ``previous`` such pages before them are not reported.
    An address is cut into stretches, each with the few pages before it.
    """
    stamped = pages.select("page_id", "url", PF.capture_time("path").alias("scraped_at"), "html").where("scraped_at IS NOT NULL")
    shapes = stamped.mapInArrow(_shapes, "page_id long, url string, scraped_at timestamp_ntz, paths array<long>, layout string")
    shapes = staged(shapes.withColumns({"day": F.to_date("scraped_at"), "sound": (F.col("layout") != "outage").cast("int")}), "page-shapes")
    # Shapes stay out of the count; a page's number is that of the sound pages before it.
    numbers = running(shapes.select("page_id", "url", "scraped_at", "day", "sound"), ["url"], "day", ["scraped_at", "page_id"], "sound", "sum", "earlier", before=True)
    numbered = shapes.join(numbers.select("page_id", "earlier"), "page_id")

    own = F.floor(F.col("earlier") / STRETCH)
    spread = numbered.withColumn("own", own).withColumn("stretch", F.explode(F.sequence(own, F.floor((F.col("earlier") + previous) / STRETCH))))
    before = Window.partitionBy("url", "stretch").orderBy("earlier").rangeBetween(-previous, -1)
    gathered = spread.withColumn("before", F.collect_list(F.when(F.col("sound") == 1, F.col("paths"))).over(before)).where((F.col("own") == F.col("stretch")) & (F.size("before") >= previous))
    common = F.aggregate(F.slice("before", F.lit(2), F.lit(previous)), F.get("before", F.lit(0)), lambda a, b: F.array_intersect(a, b))
    found = gathered.select(
        "page_id", "url", "scraped_at", "layout",
        F.size(F.array_except("paths", F.flatten("before"))).cast("long").alias("new_paths"),
        F.size(F.array_except(common, "paths")).cast("long").alias("lost_paths"),
    )
    return found.where("new_paths > 0 OR lost_paths > 0")
