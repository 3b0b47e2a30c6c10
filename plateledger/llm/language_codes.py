"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit one binary classifier,
a table of log odds over hashed character trigrams, tells the languages whose
bit is 1 from the rest. A text gets the language whose codeword fits the
classifiers' answers best, each bit weighted by how well its classifier
separates the two sides.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateledger.llm import codepoints
from plateledger.llm.tables import portions

UNDETERMINED = "und"
EXHAUSTIVE_UP_TO = 7


def codewords(n_languages: int) -> np.ndarray:
    """One row of +1 and -1 per language.

    Up to seven languages get every way of splitting them in two; more get
    rows of a Hadamard matrix, any two of which differ in half of their bits.
    """
    if n_languages <= EXHAUSTIVE_UP_TO:
        splits = np.arange(1, 1 << max(0, n_languages - 1))
        bits = (splits[None, :] >> np.arange(n_languages)[:, None]) & 1
        return 1 - 2 * bits.astype(np.int8)
    width = 1 << max(6, n_languages.bit_length() + 1)
    both = np.arange(1, n_languages + 1)[:, None] & np.arange(1, width)[None, :]
    odd = np.vectorize(lambda x: bin(x).count("1") & 1)(both)
    return (1 - 2 * odd).astype(np.int8)


def trigram_buckets(points: np.ndarray, buckets: int) -> np.ndarray:
    """A bucket per position for the trigram that starts there; 0 where it holds no letter.

    Upper case counts as lower case, and everything but letters as a space.
    """
    known = codepoints.letters()[points] | codepoints.marks()[points]
    low = np.where(known, codepoints.lowered()[points], 0).astype(np.uint64)
    a, b, c = low[:-2], low[1:-1], low[2:]
    mixed = (a * np.uint64(0x9E3779B97F4A7C15) + b * np.uint64(0xC2B2AE3D27D4EB4F) + c * np.uint64(0x165667B19E3779F9))
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    found = (mixed >> np.uint64(40)).astype(np.int64) % (buckets - 1) + 1
    return np.where((a | b | c) > 0, found, 0)


def lettered(texts: list[str]) -> np.ndarray:
    """Whether each text has a letter."""
    found = np.zeros(len(texts), bool)
    for first, points, starts in codepoints.packed(texts):
        found[first : first + len(starts)] = np.add.reduceat(codepoints.letters()[points], starts, dtype=np.int64) > 0
    return found


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, a codeword for each, and the log odds of each bit by trigram bucket."""

    languages: list[str]
    codes: np.ndarray
    odds: np.ndarray
    bit_weights: np.ndarray

    def classify(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score from 0 to 1, and whether the runner-up fits nearly as well, by text."""
        names = np.full(len(texts), UNDETERMINED, object)
        scores, ambiguous = np.zeros(len(texts)), np.ones(len(texts), bool)
        for first, points, starts in codepoints.packed(texts):
            lettered = np.add.reduceat(codepoints.letters()[points], starts, dtype=np.int64) > 0
            if not self.languages or not lettered.any():
                continue
            found = np.append(trigram_buckets(points, self.odds.shape[1]), [0, 0])
            n = np.maximum(1, np.add.reduceat(found > 0, starts, dtype=np.int64))
            sums = np.stack([np.add.reduceat(bit[found], starts) for bit in self.odds], axis=1) if len(self.odds) else np.zeros((len(starts), 0))
            margins = sums / np.sqrt(n)[:, None]
            losses = np.logaddexp(0, -margins[:, None, :] * self.codes[None]) @ self.bit_weights
            order = np.argsort(losses, axis=1, kind="stable")
            best = losses[np.arange(len(losses)), order[:, 0]]
            share = 1 / np.exp(best[:, None] - losses).sum(axis=1)
            close = share < 0.6 if len(self.languages) > 1 else np.zeros(len(share), bool)
            at = slice(first, first + len(starts))
            names[at] = np.where(lettered, np.array(self.languages, object)[order[:, 0]], UNDETERMINED)
            scores[at] = np.where(lettered, share, 0)
            ambiguous[at] = close | ~lettered
        return names.tolist(), scores, ambiguous


def sample_shares(counts: dict[str, int], max_rows: int) -> dict[str, float]:
    """Share of each language's rows to draw, so that about ``max_rows`` are drawn in all.

    Languages get equal parts. What one with fewer rows leaves over goes to the others.
    """
    shares, left = {}, max_rows
    for k, (lang, n) in enumerate(sorted(counts.items(), key=lambda x: x[1])):
        shares[lang] = min(1.0, left / (len(counts) - k) / n)
        left -= shares[lang] * n
    return shares


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", max_rows: int = 8000, buckets: int = 1 << 14) -> LanguageModel:
    """Fits the classifiers on about ``max_rows`` whole labelled texts, drawn at random by language.

    A rare language keeps all its rows, however large the table is. Rows without a text or a label teach nothing. Every language weighs the
    same, however many rows it has. With no labelled row at all the model
    knows no language and finds every text undetermined.
    """
    usable = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    shares = sample_shares({r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}, max_rows)
    sample = usable.sampleBy("lang", shares, seed=7) if min(shares.values(), default=1) < 1 else usable

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in portions(batches):
            langs = np.array(batch.column("lang").to_pylist(), object)
            for first, points, starts in codepoints.packed(batch.column("text").to_pylist()):
                found = np.append(trigram_buckets(points, buckets), [0, 0])
                for i, (a, b) in enumerate(zip(starts, np.append(starts[1:], len(found)))):
                    own = counts.setdefault(langs[first + i], np.zeros(buckets))
                    own += np.bincount(found[a:b], minlength=buckets) / max(1, b - a)
        for lang, own in counts.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(own[at])], ["lang", "bucket", "n"])

    tasks = labelled.sparkSession.sparkContext.defaultParallelism
    totals = sample.repartition(tasks).mapInArrow(count, "lang string, bucket long, n double").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    rows = totals.toPandas()
    languages = sorted(rows["lang"].unique())
    seen = np.zeros((len(languages), buckets))
    if languages:
        seen[[languages.index(x) for x in rows["lang"]], rows["bucket"]] = rows["n"]
    seen[:, 0] = 0
    shares = seen / np.maximum(seen.sum(axis=1, keepdims=True), 1e-9)
    codes = codewords(len(languages))
    odds, weights = np.zeros((codes.shape[1], buckets), np.float32), np.zeros(codes.shape[1])
    for k, bits in enumerate(codes.T):
        one, other = (shares[bits == side].mean(axis=0) + 0.1 / buckets for side in (1, -1))
        odds[k] = np.log(one / other)
        weights[k] = ((one - other) * odds[k]).sum()
    odds[:, 0] = 0
    return LanguageModel(languages, codes, odds, weights / max(weights.sum(), 1e-9) * len(weights) if len(weights) else weights)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every whole text: ``doc_id, lang_pred, score, ambiguous``.

    A null text, an empty one and one without any letter get ``und`` and score
    0. Repeated rows are each answered; other columns of the input are not read.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    held = source.sparkSession.sparkContext.broadcast(model)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            names, scores, ambiguous = held.value.classify([x or "" for x in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores), pa.array(ambiguous)], ["doc_id", "lang_pred", "score", "ambiguous"])

    return source.mapInArrow(answer, f"doc_id {id_type}, lang_pred string, score double, ambiguous boolean")


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang", languages: Collection[str] | None = None) -> DataFrame:
    """The rows whose text is in some language, with that language in ``lang_col``; all other columns stay.

    Texts without any letter go, null and empty ones included. So do those in other languages,
    if ``languages`` names the ones to keep. A stored language gives way to the one found, unless
    the text fits two about equally well. A model that knows no language leaves the stored ones as they are.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    text_at, lang_at = docs.columns.index(text_col), docs.columns.index(lang_col)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            texts, stored = [x or "" for x in batch.column(text_at).to_pylist()], batch.column(lang_at).to_pylist()
            names, _, ambiguous = held.value.classify(texts)
            found = [old if name == UNDETERMINED or (close and old) else name for name, close, old in zip(names, ambiguous, stored)]
            kept = lettered(texts) & np.array([languages is None or x in languages for x in found], bool)
            columns = [pa.array(found, c.type) if k == lang_at else c for k, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names).filter(pa.array(kept))

    return docs.mapInArrow(select, docs.schema)
