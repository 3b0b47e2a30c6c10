"""Finding benchmark questions in documents, re-parameterised ones included.

Words become a template: numbers, names and units give way to typed placeholders,
all other words stay in lower case. Windows of template words from the documents
are hash-joined with those of the benchmark. Matches of one question that lie
together form a passage. It counts when it covers enough of the question and its
slots are filled consistently: wherever the question repeats a value, the document
repeats its own value too. Where a window has too few literal words to stand for its
question, its numbers and names must agree as they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateledger.llm import codepoints
from plateledger.llm.tables import portions
from plateledger.session import staged

#: Words that are units when they follow a number.
UNITS = "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound pounds lb ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years cent cents dollar dollars euro euros franc francs percent degrees kmh mph watt watts volt volts".split()
#: Words that are numbers; "one" is not, since it mostly stands for something else.
NUMBER_WORDS = "zero two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million".split()
#: Items with fewer words say too little to be found within a sentence.
TELLING = 4
NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"
_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93
_WRAP = 1 << 64


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, np.uint64(base % _WRAP))
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _power_table(base: int, n: int) -> np.ndarray:
    return _powers(base, 1 << max(20, n.bit_length()))[:n]


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _hash_word(word: str) -> np.uint64:
    total = sum(ord(c) * pow(_BASE, i + 1, _WRAP) for i, c in enumerate(word)) % _WRAP
    return _mix(np.array([total], np.uint64))[0]


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """By code point: 1 lower-case or caseless letter, 2 capital, 3 digit, 4 sentence end, 5 colon, 0 other."""
    kinds = np.zeros(codepoints.CODE_SPACE, np.uint8)
    kinds[codepoints.letters() | codepoints.marks()] = 1
    kinds[(codepoints.lowered() != np.arange(codepoints.CODE_SPACE)) & (kinds == 1)] = 2
    kinds[ord("0") : ord("9") + 1] = 3
    kinds[[ord(c) for c in ".!?\n"]] = 4
    kinds[ord(":")] = 5
    return kinds


@dataclass
class Template:
    """The words of some texts: where each lies, its hashes as written and as template, its type, and whether it begins or ends a sentence."""

    points: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    plain: np.ndarray
    hashes: np.ndarray
    kinds: np.ndarray
    texts: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def word(self, i: int) -> str:
        """The i-th word in lower case."""
        return codepoints.lowered()[self.points[self.starts[i] : self.ends[i]]].tobytes().decode("utf-32-le", "surrogatepass")


def template(points: np.ndarray, text_starts: np.ndarray, quoted: bool = False) -> Template:
    """Words and their types: 0 literal, 1 number, 2 name, 3 unit.

    A number may hold points and commas between its digits; number words in a row are one
    number. A name is a word with
    a capital and then small letters that does not begin a sentence. With ``quoted``
    the first word of a text is typed as it would be in the middle of a sentence.
    """
    kinds = _kinds()[points]
    digit = kinds == 3
    inner = np.zeros(len(points), bool)
    inner[1:-1] = digit[:-2] & digit[2:] & ((points[1:-1] == ord(".")) | (points[1:-1] == ord(",")))
    part = (digit | inner).astype(np.int8) * 2 + ((kinds == 1) | (kinds == 2))
    edge = np.flatnonzero(np.diff(part, prepend=0, append=0))
    starts, ends = edge[:-1], edge[1:]
    real = part[starts] > 0 if len(starts) else np.zeros(0, bool)
    starts, ends = starts[real], ends[real]
    texts = np.searchsorted(text_starts, starts, side="right") - 1
    low = codepoints.lowered()[points].astype(np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(low * _power_table(_BASE, len(points)), dtype=np.uint64)])
    back = _power_table(pow(_BASE, -1, _WRAP), len(points) + 1)
    hashed = lambda: _mix((sums[ends] - sums[starts]) * back[starts] * np.uint64(_BASE))
    hashes = hashed()
    spelled = np.isin(hashes, _number_hashes())
    joined = np.concatenate([[False], spelled[1:] & spelled[:-1] & (starts[1:] - ends[:-1] == 1) & (texts[1:] == texts[:-1])])[: len(starts)]
    if joined.any():
        kept = np.flatnonzero(~joined)
        starts, ends, texts, spelled = starts[kept], ends[np.append(kept[1:], len(ends)) - 1], texts[kept], spelled[kept]
        hashes = hashed()
    number = (part[starts] == 2) | spelled
    capitals = np.concatenate([[0], np.cumsum(kinds == 2)])
    stops, breaks = (np.concatenate([[0], np.cumsum(x)]) for x in (kinds >= 4, kinds == 4))
    before = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    begins = (breaks[starts] > breaks[before]) | (np.diff(texts, prepend=-1) > 0)
    inside = (stops[starts] == stops[before]) & (starts > 0) | quoted & (np.diff(texts, prepend=-1) > 0)
    name = (kinds[starts] == 2) & (capitals[ends] - capitals[starts] == 1) & (ends - starts > 1) & inside
    unit = np.isin(hashes, _unit_hashes()) & np.concatenate([[False], number[:-1]])[: len(number)]
    types = np.select([number, unit, name], [1, 3, 2], 0)
    return Template(points, starts, ends, hashes, np.where(types > 0, _slot_hashes()[types], hashes), types, texts, begins, np.append(begins[1:], True)[: len(begins)])


@lru_cache(maxsize=1)
def _unit_hashes() -> np.ndarray:
    return np.array([_hash_word(x) for x in UNITS], np.uint64)


@lru_cache(maxsize=1)
def _number_hashes() -> np.ndarray:
    return np.array([_hash_word(x) for x in NUMBER_WORDS], np.uint64)


@lru_cache(maxsize=1)
def _slot_hashes() -> np.ndarray:
    return np.array([0, *map(_hash_word, (NUMBER, NAME, UNIT))], np.uint64)


def windows(words: Template, size: int, exact: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and number of slots of each window that lies in one text.

    ``exact`` hashes the words as written and leaves out windows without a slot,
    whose template is just that.
    """
    source = words.plain if exact else words.hashes
    n = len(source) - size + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_STEP) + source[k : k + n]
    filled = np.concatenate([[0], np.cumsum(words.kinds > 0)])
    slots = filled[size:] - filled[:-size]
    at = np.flatnonzero((words.texts[:n] == words.texts[size - 1 :]) & ((slots > 0) | (not exact)))
    return at, _mix(total[at] + np.uint64(size)), slots[at]


_WINDOW = "window long, size int, words array<string>, kinds array<int>, place long"


def _rows(ids: list[pa.Array], words: Template, first: int, at: np.ndarray, hashes: np.ndarray, size: int, exact: bool) -> list[pa.Array]:
    """The columns of ``ids`` and ``_WINDOW``; ``place`` is the window's first word, counted within its text."""
    spelled = [[words.word(i + k) for k in range(size)] for i in at.tolist()]
    kinds = [[0] * size if exact else words.kinds[i : i + size].tolist() for i in at.tolist()]
    texts = words.texts[at]
    place = at - np.searchsorted(words.texts, texts)
    return [*(x.take(pa.array(texts + first)) for x in ids), pa.array(hashes.view(np.int64)), pa.array([size] * len(at), pa.int32()), pa.array(spelled, pa.list_(pa.string())), pa.array(kinds, pa.list_(pa.int32())), pa.array(place)]


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", size: int = 8, literals: int = 5) -> DataFrame:
    """Windows of every item: ``item_id, question, window, size, words, kinds, place, loose, n_loose, n_words``.

    An item with fewer words than a window is one window of its own length. A window
    with at least ``literals`` literal words is ``loose``: its slots may hold other values.
    Every window is also taken as written, all ``kinds`` 0, so that copies are found
    whatever types their words have where they stand. So every item with a word has a
    window. ``question`` tells apart
    texts that share an ``item_id``.
    """
    source = benchmark.select(F.col(id_col).alias("item_id"), F.xxhash64(text_col).alias("question"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    names = ["item_id", "question", "window", "size", "words", "kinds", "place", "loose", "n_loose", "n_words"]
    id_type = source.schema["item_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            for first, points, starts in codepoints.packed(batch.column("text").to_pylist()):
                words, quoted = template(points, starts), template(points, starts, quoted=True)
                counts = np.bincount(words.texts, minlength=len(starts))
                chosen, n_loose = [], np.zeros(len(starts), np.int64)
                for length, exact in product(range(1, size + 1), (False, True)):
                    at, hashes, slots = windows(words, length, exact)
                    fits = (length == size) | (counts[words.texts[at]] == length)
                    loose = (length - slots >= min(literals, size)) & (not exact)
                    fits &= loose | (slots == 0) | exact
                    chosen.append((at[fits], hashes[fits], length, exact, loose[fits]))
                    n_loose += np.bincount(words.texts[at[fits & loose]], minlength=len(starts))
                    if not exact:
                        # The first word has another type inside a sentence, but must still be the same word.
                        other = fits & loose & (quoted.kinds[at] != words.kinds[at])
                        chosen.append((at[other], windows(quoted, length, exact)[1][other], length, exact, loose[other]))
                for at, hashes, length, exact, loose in chosen:
                    texts = words.texts[at]
                    columns = _rows([batch.column("item_id"), batch.column("question")], words, first, at, hashes, length, exact)
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(loose), pa.array(n_loose[texts]), pa.array(counts[texts])], names)

    return source.mapInArrow(cut, f"item_id {id_type}, question long, {_WINDOW}, loose boolean, n_loose long, n_words long")


def _filter_words(wanted: DataFrame, bits: int) -> np.ndarray:
    """A Bloom filter of ``1 << bits`` bits over the column ``window``, gathered as 64-bit words."""
    spots = wanted.select(F.explode(F.array(*[F.shiftrightunsigned(F.shiftleft("window", k), 64 - bits) for k in (0, bits)])).alias("spot"))
    words = spots.groupBy(F.shiftright("spot", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, int(spot & 63))")).alias("word")).toArrow()
    held = np.zeros(1 << (bits - 6), np.uint64)
    held[words["at"].to_numpy()] = words["word"].to_numpy().view(np.uint64)
    return held


def _may_hold(held: np.ndarray, hashes: np.ndarray, bits: int) -> np.ndarray:
    found = np.full(len(hashes), True)
    for k in (0, bits):
        spot = (hashes << np.uint64(k)) >> np.uint64(64 - bits)
        found &= (held[spot >> np.uint64(6)] >> (spot & np.uint64(63))) & np.uint64(1) == 1
    return found


def covered(matches: list[dict], n_words: int, n_loose: int, size: int, run: int) -> int:
    """Number of a document's windows that lie in passages with enough of one question.

    A match has the place ``at`` of its window in the document, the ``places`` in the
    question where such a window stands, and the values ``asked`` and ``given`` in its
    slots. A passage follows the question's order; it ends where the question begins
    anew or where more words than the question has pass without a match.
    """
    passages: list[list[tuple[int, dict]]] = []
    at = place = 0
    for m in sorted(matches, key=lambda m: m["at"]):
        follows = place + m["at"] - at
        later = [follows] if follows in m["places"] else [p for p in m["places"] if p > place]
        if not passages or not later or m["at"] - at > n_words:
            passages.append([])
            later = m["places"]
        at, place = m["at"], min(later)
        passages[-1].append((place, m))
    n_windows = max(1, n_words - size + 1)
    # One loose window may miss: a name that begins the question counts as a literal word there.
    return sum(len({m["at"] for _, m in passage}) for passage in passages if _counts(passage, min(run, n_windows), min(run, n_loose - (n_loose > 1))))


def _counts(passage: list[tuple[int, dict]], as_written: int, as_template: int) -> bool:
    """Whether so many windows agree as written, or so many loose ones with consistent slots."""
    if len({place for place, m in passage if m["asked"] == m["given"]}) >= as_written:
        return True
    pairs = {pair for _, m in passage for pair in zip(m["asked"], m["given"])}
    consistent = len(pairs) == len({asked for asked, _ in pairs})
    return consistent and 0 < as_template <= len({place for place, m in passage if m["loose"]})


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 8, literals: int = 5, run: int = 5, filter_bits: int = 24) -> DataFrame:
    """Documents that hold benchmark text: ``doc_id, item_ids, n_windows``.

    A document is named when a passage of it matches ``run`` windows of ``size`` words
    of one item, or all windows of an item that has fewer. Either the words agree as
    written, or the windows have at least ``literals`` literal words each and the slots
    of the whole passage are filled consistently. An item of less than four words, such as a
    name or "Yes", must be a whole line or sentence. ``n_windows`` counts the windows in
    such passages. Null and empty texts match nothing. Rows that repeat a ``doc_id``
    count as one document, as do all rows without one. A filter of fixed size, two
    megabytes by default, drops most other windows before the join; whatever it lets
    through by mistake the join drops.
    """
    wanted = staged(benchmark_windows(benchmark, size=size, literals=literals), "benchmark-windows")
    spark = docs.sparkSession
    held = spark.sparkContext.broadcast(_filter_words(wanted, filter_bits))
    lengths = [r[0] for r in wanted.select("size").distinct().collect()]
    source = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("code"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    id_type, item_type = source.schema["doc_id"].dataType.simpleString(), wanted.schema["item_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            for first, points, starts in codepoints.packed(batch.column("text").to_pylist()):
                words = template(points, starts)
                for length, exact in product(lengths, (False, True)):
                    at, hashes, _ = windows(words, length, exact)
                    near = _may_hold(held.value, hashes, filter_bits)
                    if length < TELLING:
                        near &= words.first[at] & words.last[at + length - 1]
                    if near.any():
                        yield pa.RecordBatch.from_arrays(_rows([batch.column("doc_id"), batch.column("code")], words, first, at[near], hashes[near], length, exact), ["doc_id", "code", "window", "size", "words", "kinds", "place"])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            sizes = zip(*(batch.column(x).to_pylist() for x in ("matches", "n_words", "n_loose")))
            n = pa.array([covered(*x, size, run) for x in sizes], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("item_id"), n], ["doc_id", "item_id", "n"])

    found = source.mapInArrow(search, f"doc_id {id_type}, code long, {_WINDOW}").alias("d")
    item = ["item_id", "question", "n_words", "n_loose"]
    asked = wanted.groupBy(*item, "window", "size", "words", "kinds", "loose").agg(F.collect_set("place").alias("places")).alias("i")
    sides = F.arrays_zip(F.col("i.words").alias("asked"), F.col("i.kinds").alias("kind"), F.col("d.words").alias("given"), F.col("d.kinds").alias("given_kind"))
    agree = F.forall(sides, lambda x: F.when(x["kind"] == 0, x["asked"] == x["given"]).otherwise(x["kind"] == x["given_kind"]))
    slots = lambda side: F.transform(F.filter(F.arrays_zip(F.col(f"{side}.words").alias("word"), F.col("i.kinds").alias("kind")), lambda x: x["kind"] > 0), lambda x: x["word"])
    match = F.struct(F.col("d.place").alias("at"), "places", "loose", slots("i").alias("asked"), slots("d").alias("given"))
    matched = found.join(asked, ["window", "size"]).where(agree)
    gathered = matched.groupBy("doc_id", "code", *item).agg(F.collect_set(match).alias("matches")).select("doc_id", "item_id", "n_words", "n_loose", "matches")
    passages = gathered.mapInArrow(judge, f"doc_id {id_type}, item_id {item_type}, n long").where("n > 0")
    return passages.groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.sum("n").alias("n_windows"))
