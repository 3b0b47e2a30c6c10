"""Token counts of unigram tokenizers, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece that ends at each
character. A Viterbi pass over them carries only the best score and the number
of pieces behind it. Of two equally good ways to reach a character, the one with
the longer last piece wins, as the tokenizer has it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateledger.llm.tables import portions

SPACE = "▁"
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True, eq=False)
class UnigramVocabulary:
    """Pieces with their scores, spaces written as U+2581; a character in no piece costs its UTF-8 bytes."""

    pieces: dict[str, float]
    lead: str = SPACE
    unknown_score: float = field(init=False)
    parts: bool = field(init=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "unknown_score", min(self.pieces.values(), default=0.0) - UNKNOWN_PENALTY)
        # Where no piece runs on into a space, the text can be cut before each run of spaces.
        object.__setattr__(self, "parts", not any(regex.search(f"[^{SPACE}]{SPACE}", p) for p in self.pieces))


def read_vocabulary(model_proto: bytes) -> UnigramVocabulary:
    """The ordinary pieces and scores of a sentencepiece model file's contents."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    ids = range(model.get_piece_size())
    plain = (i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)))
    return UnigramVocabulary({model.id_to_piece(i): float(model.get_score(i)) for i in plain})


class PieceCounter:
    """Counts pieces; remembers the counts of up to ``remembered`` recurring words."""

    def __init__(self, vocabulary: UnigramVocabulary, remembered: int = 400_000, longest: int = 64) -> None:
        self.vocabulary, self.remembered, self.longest = vocabulary, remembered, longest
        self.known: dict[str, tuple[int, float]] = {}
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        if vocabulary.pieces:
            self.automaton.make_automaton()
        self.part = regex.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+") if vocabulary.parts else None

    def count(self, text: str) -> tuple[int, float]:
        """Number of pieces of the whole text, and their total score."""
        if not text:
            return 0, 0.0
        text = self.vocabulary.lead + text.replace(" ", SPACE)
        if self.part is None:
            return self.best(text)
        pieces, score, known = 0, 0.0, self.known
        for part in self.part.findall(text):
            found = known.get(part)
            if found is None:
                found = self.best(part)
                if len(part) <= self.longest:
                    if len(known) >= self.remembered:
                        known.clear()
                    known[part] = found
            pieces += found[0]
            score += found[1]
        return pieces, score

    def best(self, text: str) -> tuple[int, float]:
        """The Viterbi pass over one stretch of text."""
        unknown = self.vocabulary.unknown_score
        counts, scores = [0] * (len(text) + 1), [0.0] * (len(text) + 1)
        matches = self.automaton.iter(text) if self.vocabulary.pieces else iter(())
        end, (length, score) = next(matches, (-1, (0, 0.0)))
        for i, character in enumerate(text):
            best_score, best_count, single = None, 0, False
            while end == i:
                single = single or length == 1
                start = i + 1 - length
                total = scores[start] + score
                if best_score is None or total > best_score:
                    best_score, best_count = total, counts[start] + 1
                end, (length, score) = next(matches, (-1, (0, 0.0)))
            if not single:
                total = scores[i] + unknown
                if best_score is None or total > best_score:
                    best_score, best_count = total, counts[i] + len(character.encode("utf-8", "surrogatepass"))
            scores[i + 1], counts[i + 1] = best_score, best_count
        return counts[-1], scores[-1]


@lru_cache(maxsize=1)
def _counter(vocabulary: UnigramVocabulary) -> PieceCounter:
    """One automaton for all tasks of a Python worker."""
    return PieceCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every whole text: ``doc_id, n_tokens, score``.

    Null and empty texts have no token and score 0. Repeated rows are each
    counted; other columns of the input are not read.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    held = source.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(held.value)
        for batch in portions(batches):
            found = [counter.count(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([n for n, _ in found], pa.int64()), pa.array([s for _, s in found], pa.float64())], ["doc_id", "n_tokens", "score"])

    return source.mapInArrow(count, f"doc_id {id_type}, n_tokens long, score double")
