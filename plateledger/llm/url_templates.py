"""URL filtering by a tree of path templates.

Each host gets a tree of path templates. Variable segments, such as numbers and
long codes, become wildcards. Going down the tree, branches whose labelled pages
are rejected at about the same rate as their siblings merge into one wildcard.
Each template's share of rejected pages is smoothed towards that of its parent;
a template above the limit is rejected with all its pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateledger.session import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = "(?s)://([^/?#]*)([^?#]*)"
ANY = "*"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path, of a URL; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, ADDRESS, 1), UPPER, LOWER), F.regexp_extract(url, ADDRESS, 2)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null where none does.

    A rule is a host with the beginning of a path, such as ``example.org/es/``. It
    holds for the host's subdomains too.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def shape(path: Column) -> Column:
    """A path with wildcards for its numbers and codes."""
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(path, "[0-9a-fA-F-]{16,}+", "{code}"), "[0-9]++", "{n}"), "^/", "")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url", depth: int = 4, weight: float = 4.0, alike: float = 2.0, limit: float = 0.5) -> DataFrame:
    """Allows or blocks every URL: ``page_id, host, path, rule, verdict, template, purity``.

    Pages that a rule fits are the labelled ones. The others get the verdict of
    their template. ``purity`` is the template's smoothed share of blocked pages;
    The tree is ``depth`` segments deep, the last of which holds all that is left.
    ``weight`` says how many pages its parent's share counts for. Two branches are
    alike while their shares differ by less than ``alike`` standard errors. Null and
    malformed URLs have an empty host and path and share one template. Repeated rows
    each get their row; other columns are not read.
    """
    url = F.col(url_col)
    host, path = host_and_path(url)
    known = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    rule, says = fitting_rule(F.col("host"), F.col("path"), rules)
    known = known.select("*", rule.alias("rule"), says.alias("says"), shape(F.col("path")).alias("shape"))
    labelled = F.count("says").alias("labelled")
    blocked = F.count_if(F.col("says") == "block").alias("blocked")
    shapes = staged(known.groupBy("host", "shape").agg(labelled, blocked), "url-shapes")

    total = F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")
    smooth = lambda up: (F.col("blocked") + weight * up) / (F.col("labelled") + weight)
    everywhere = shapes.agg(*total).select(F.coalesce((F.col("blocked") + 1) / (F.col("labelled") + 2), F.lit(0.5)).alias("up"))
    start = everywhere.first()["up"]
    tree = shapes.withColumn("template", F.lit("")).withColumn("parts", F.split("shape", "/", depth))
    level = shapes.groupBy("host").agg(*total).select("host", F.lit("").alias("template"), smooth(F.lit(start)).alias("purity"))
    for k in range(depth):
        part = F.coalesce(F.get("parts", F.lit(k)), F.lit(""))
        branches = tree.groupBy("host", "template", part.alias("part")).agg(*total).join(level, ["host", "template"])
        error = F.sqrt(F.col("purity") * (1 - F.col("purity")) / F.greatest("labelled", F.lit(1)))
        own = F.abs(F.col("blocked") / F.greatest("labelled", F.lit(1)) - F.col("purity")) > alike * error
        named = F.when((F.col("labelled") > 0) & own, F.col("part")).otherwise(ANY)
        branches = staged(branches.withColumn("named", named), "url-branches")
        tree = tree.withColumn("part", part).join(branches.select("host", "template", "part", "named"), ["host", "template", "part"])
        tree = tree.withColumn("template", F.concat("template", F.lit("/"), "named")).drop("part", "named")
        level = branches.groupBy("host", F.concat("template", F.lit("/"), "named").alias("template")).agg(*total, F.first("purity").alias("up")).select("host", "template", smooth(F.col("up")).alias("purity"))
    judged = tree.select("host", "shape", "template").join(level, ["host", "template"])
    verdict = F.coalesce("says", F.when(F.col("purity") > limit, "block").otherwise("allow"))
    return known.join(judged, ["host", "shape"]).select("page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "purity")
