"""Personal data in texts: fixed patterns first, then contexts learned from what they find.

Well-formed addresses and numbers are found by pattern and serve as seeds. The
words around them become lexical patterns. In a graph that links each pattern with
the candidates it surrounds, scores go back and forth: a pattern is trusted when
most of its candidates are, and a candidate when its patterns are. Trusted patterns
then reveal identifiers that no fixed pattern describes. A candidate is whatever fills
the gap between two plain words. Random strings such as access keys are seeds as well, but
count as found only in a context that is trusted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateledger.session import staged

#: Each begins where a run of its first characters begins, so that long runs are read once.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(BASE)
CUES = {"email": "@", "ip": ".", "card": "", "phone": "+"}
SECRET = "secret"
#: What stands between plain words: up to eight parts in a row that each hold a digit, or a sign between letters.
_PART = r"(?=[^\s0-9]*+[0-9]|[^\p{L}\s]*+[\p{L}\p{M}'’-]++[^\p{L}\p{M}\s'’-]++\p{L})\S++"
CANDIDATE = rf"(?<!\S){_PART}(?:[^\S\n]{_PART}){{0,7}}+"
#: Signs around an identifier that are not a part of it.
_BEFORE, _AFTER = r"^[^\p{L}\p{N}+(@]++", r"(?<=[\p{L}\p{N})])[^\p{L}\p{N})]++$"
#: Letters and digits in no order, as in access keys.
RANDOM = r"^(?=(?:[0-9]*+[A-Za-z_-]){4})(?=(?:[A-Za-z_-]*+[0-9]){4})[A-Za-z0-9_-]{16,}+$"
CONTEXT_CHARS = 80


def _holds(kind: str, found: Column) -> Column:
    """Whether a match of the pattern really is of its kind."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    n = F.length(digits)
    if kind == "ip":
        return found.rlike(r"^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})){3}$")
    if kind == "phone":
        return n.between(9, 15)
    if kind == "card":
        # Luhn: from the right, every second digit counts double, less 9 if over 9.
        values = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise((c.cast("int") * 2) - F.when(c.cast("int") > 4, 9).otherwise(0)))
        return F.when(n.between(13, 19), F.aggregate(values, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0).otherwise(False)
    return F.lit(True)


def matches(docs: DataFrame, kind: str, pattern: str, cue: str) -> DataFrame:
    """Every match of a pattern, with its place in characters and the words beside it.

    ``cue`` is a piece of text without which there is no match.
    """
    near = docs.where(F.col("text").contains(cue) & F.col("text").rlike(pattern))
    cut = near.select("doc_id", "code", F.split("text", pattern, -1).alias("between"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("found"))
    every = cut.select("doc_id", "code", F.posexplode(F.arrays_zip("found", F.slice("between", F.lit(1), F.size("found")).alias("before"), F.slice("between", F.lit(2), F.size("found")).alias("after"))).alias("at", "x"))
    words = lambda text: F.filter(F.split(F.lower(text), r"[^\p{L}]++"), lambda w: w != "")
    left, right = words(F.right("x.before", F.lit(CONTEXT_CHARS))), words(F.left("x.after", F.lit(CONTEXT_CHARS)))
    near_left, near_right = F.concat(F.lit(" "), F.try_element_at(left, F.lit(-1)), F.lit(" _")), F.concat(F.lit("_ "), F.get(right, F.lit(0)), F.lit(" "))
    two = F.array(F.concat(F.array_join(F.slice(left, -2, 2), " "), F.lit(" _")), F.concat(F.lit("_ "), F.array_join(F.slice(right, 1, 2), " ")))
    patterns = F.array_compact(F.concat(two, F.array(near_left, near_right)))
    sized = every.select("doc_id", "code", "at", "x.found", F.length("x.before").alias("gap"), F.length("x.found").alias("length"), F.filter(patterns, lambda p: F.length(p) > 2).alias("patterns"))
    up_to_here = Window.partitionBy("doc_id", "code").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.dropDuplicates(["doc_id", "code", "at"]).withColumn("end", F.sum(F.col("gap") + F.col("length")).over(up_to_here))
    return placed.select("doc_id", "code", F.lit(kind).alias("kind"), (F.col("end") - F.col("length")).alias("start"), "end", "found", "patterns")


def trimmed(candidates: DataFrame) -> DataFrame:
    """Candidates without the signs around them."""
    begin = F.length(F.regexp_extract("found", _BEFORE, 0))
    bare = candidates.withColumn("start", F.col("start") + begin).withColumn("found", F.regexp_replace(F.regexp_replace("found", _BEFORE, ""), _AFTER, ""))
    return bare.withColumn("end", F.col("start") + F.length("found")).where("found <> ''")


def learned_spans(base: DataFrame, candidates: DataFrame, rounds: int, trust: float, seeds: int) -> DataFrame:
    """Candidates that trusted patterns surround, with the kind that those patterns stand for."""
    guess = F.when(F.col("found").rlike(RANDOM), SECRET)
    linked = base.select(F.explode("patterns").alias("pattern"), "found", "kind", F.lit(True).alias("sure")).unionByName(candidates.select(F.explode("patterns").alias("pattern"), "found", guess.alias("kind"), F.lit(False).alias("sure")))
    links = staged(linked.distinct(), "pattern-links")
    seed = links.where("kind IS NOT NULL").select("found", "kind").distinct().withColumn("score", F.lit(1.0))
    pairs = links.select("pattern", "found").distinct()
    sizes = staged(pairs.groupBy("pattern").agg(F.count("*").alias("n")).where(F.col("n") >= seeds), "pattern-sizes")
    known, accepted = seed, None
    for _ in range(rounds):
        votes = pairs.join(known, "found").groupBy("pattern", "kind").agg(F.sum("score").alias("votes"))
        trusted = votes.join(sizes, "pattern").withColumn("trust", F.col("votes") / (F.col("n") + 1)).where((F.col("trust") >= trust) & (F.col("votes") >= seeds))
        best = links.where("NOT sure").select("pattern", "found").join(staged(trusted, "trusted-patterns"), "pattern").groupBy("found").agg(F.max_by("kind", F.struct("trust", "kind")).alias("kind"), F.max("trust").alias("score"))
        accepted = staged(best, "learned-identifiers")
        known = seed.unionByName(accepted.join(seed, "found", "left_anti"))
    return candidates.drop("kind").join(accepted.select("found", "kind"), "found")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = 2, trust: float = 0.8, seeds: int = 5) -> DataFrame:
    """One row per document: ``doc_id, spans``, each span a ``kind, start, end, learned``.

    Spans count characters from 0, the end exclusive, and are sorted by kind (email,
    ip, card, phone, secret) and place. Those of fixed patterns are always there; learned ones
    never overlap them, and only they can be secrets. A context is trusted once ``seeds`` different identifiers, and a
    share of ``trust`` of all that it surrounds, are known. Null and empty texts have no
    span. Repeated rows each get their row with the same spans.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("code", F.xxhash64("text"))
    found = [matches(texts, kind, BASE[kind], CUES[kind]).where(_holds(kind, F.col("found"))) for kind in KINDS]
    base = staged(reduce(DataFrame.unionByName, found), "personal-data")

    loose = trimmed(matches(texts, "", CANDIDATE, "")).withColumn("base", F.lit(False))
    here = Window.partitionBy("doc_id", "code").orderBy("start", F.desc("base"))
    both = loose.unionByName(base.withColumn("base", F.lit(True)))
    before = F.max(F.when(F.col("base"), F.col("end"))).over(here.rowsBetween(Window.unboundedPreceding, 0))
    after = F.min(F.when(F.col("base"), F.col("start"))).over(here.rowsBetween(0, Window.unboundedFollowing))
    apart = both.withColumn("before", before).withColumn("after", after).where(~F.col("base") & (F.coalesce("before", F.lit(0)) <= F.col("start")) & (F.coalesce("after", F.col("end")) >= F.col("end")))
    candidates = staged(apart.drop("base", "before", "after"), "identifier-candidates")
    learned = learned_spans(base, candidates, rounds, trust, seeds)

    rank = F.array_position(F.array(*map(F.lit, [*KINDS, SECRET])), F.col("kind"))
    spans = base.withColumn("learned", F.lit(False)).unionByName(learned.withColumn("learned", F.lit(True)))
    listed = spans.groupBy(F.col("doc_id").alias("id"), F.col("code").alias("text_code")).agg(F.sort_array(F.collect_set(F.struct(rank.alias("rank"), "start", "end", "kind", "learned"))).alias("spans"))
    joined = texts.select("doc_id", "code").join(listed, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("code") == F.col("text_code")), "left")
    bare = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["learned"].alias("learned")))
    return joined.select("doc_id", F.coalesce(bare, F.array().cast("array<struct<kind:string,start:bigint,end:bigint,learned:boolean>>")).alias("spans"))
