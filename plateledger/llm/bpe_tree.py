"""Byte-level BPE whose long texts are encoded in parts and joined exactly.

A long text is halved until the parts are short, and Spark encodes the parts in
parallel. Neighbours are then joined in a tree. At each join a window of tokens on
both sides is encoded anew; it grows until its first and last tokens are those
that the two sides already had, at a place where that proves the rest right.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateledger.llm.tables import ids_and_texts, portions

#: How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE vocabulary, with the added tokens that are found in a text as they stand."""

    encoding: tiktoken.Encoding
    added: dict[str, int]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text, added tokens included."""
        return self.encoding.encode_to_numpy(text, allowed_special="all", disallowed_special=()).astype(np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text that the ids stand for."""
        return self.encoding.decode_bytes(ids).decode("utf-8", "replace")

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Ids of two neighbouring stretches of one text, from the ids of each; no added token crosses them."""
        size = 8
        while True:
            i, j = max(0, len(left) - size), min(len(right), size)
            window = self.encoding.decode_bytes(left[i:] + right[:j])
            try:
                ids = self.encoding.encode_ordinary(window.decode("utf-8"))
            except UnicodeDecodeError:
                ids = []
            if ids or not window:
                begins = i == 0 or (ids[0] == left[i] and self._plain(left[max(0, i - 4) : i], left[i : i + 4]))
                ends = j == len(right) or (ids[-1] == right[j - 1] and self._plain(right[max(0, j - 4) : j], right[j : j + 4]))
                if begins and ends:
                    return left[:i] + ids + right[j:]
            size *= 2

    def _plain(self, before: list[int], after: list[int]) -> bool:
        """Whether a text splits or merges at this place whatever lies further off.

        So it does between two letters, digits or signs of one run, and before a
        space that follows one of them. An apostrophe may begin a contraction, and
        white space may depend on what follows it, so neither will do.
        """
        a, b = (_kind(self.encoding.decode_bytes(x).decode("utf-8", "replace")[at : at + 1 or None]) for x, at in ((before, -1), (after, 0)))
        return a in ("L", "N", "S") and b in (a, " ")


def _kind(character: str) -> str:
    if character == " ":
        return " "
    # The oldest character table at hand, since all later ones agree with it on letters and digits.
    kind = unicodedata.ucd_3_2_0.category(character)[0]
    if kind in "LN":
        return kind
    return "S" if character in '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~' else ""


@lru_cache(maxsize=2)
def read_tokenizer(text: str) -> ByteBpe:
    """The vocabulary in a tokenizer file's JSON text; refuses one that works in another way."""
    spec = json.loads(text)
    model, before = spec["model"], spec["pre_tokenizer"] or {}
    vocabulary = model["vocab"]
    added = {x["content"]: x["id"] for x in spec["added_tokens"]}
    merged = [vocabulary["".join(x if isinstance(x, list) else x.split(" "))] for x in model["merges"]]
    plain = not any(x["single_word"] or x["lstrip"] or x["rstrip"] for x in spec["added_tokens"])
    if not (model["type"] == "BPE" and before.get("type") == "ByteLevel" and before.get("use_regex") and not before.get("add_prefix_space") and spec["normalizer"] is None and plain and merged == sorted(merged)):
        raise ValueError("not a plain byte-level BPE tokenizer whose ids follow the order of its merges")
    symbols = byte_symbols()
    ranks = {bytes(symbols[c] for c in token): i for token, i in vocabulary.items() if token not in added}
    return ByteBpe(tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added), added)


def halves(text: str, longest: int) -> list[str]:
    """The text halved until no part is longer than asked for."""
    cuts = 1 << max(0, (-(-len(text) // longest) - 1).bit_length())
    at = [len(text) * i // cuts for i in range(cuts + 1)]
    return [text[a:b] for a, b in zip(at, at[1:])]


def join_tree(bpe: ByteBpe, parts: list[list[int]]) -> list[int]:
    """Joins neighbours pair by pair until one list is left."""
    while len(parts) > 1:
        parts = [bpe.join(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
    return parts[0] if parts else []


def _lists(ids: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)])
    flat = np.concatenate([np.zeros(0, np.int32), *ids]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def encode(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", longest: int = 1 << 15) -> DataFrame:
    """Token ids of every whole text: ``doc_id, token_ids``.

    Texts of over ``longest`` characters are encoded in parts by several tasks.
    Null and empty texts have no token. Repeated rows each get their row, and rows
    without ``doc_id`` too; other columns of the input are not read.
    """
    rows = ids_and_texts(docs, id_col, text_col)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    held = rows.sparkSession.sparkContext.broadcast(tokenizer_json)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = read_tokenizer(held.value)
        for batch in portions(batches):
            ids = _lists([bpe.encode(x.as_py()) for x in batch.column("text")])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "token_ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        added = read_tokenizer(held.value).added
        between = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else re.compile("(?!)")
        for batch in portions(batches):
            for i in range(batch.num_rows):
                sections = between.split(batch.column("text")[i].as_py())
                parts = [(k, part) for k, x in enumerate(sections) for part in (halves(x, longest) if k % 2 == 0 else [x])]
                once = pa.array([i] * len(parts))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(once), batch.column("row").take(once), pa.array(range(len(parts)), pa.int64()), pa.array([k for k, _ in parts], pa.int64()), pa.array([x for _, x in parts], pa.string())], ["doc_id", "row", "part", "section", "text"])

    def encode_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = read_tokenizer(held.value)
        for batch in portions(batches):
            ids = _lists([bpe.encode(x.as_py()) for x in batch.column("text")])
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in ("doc_id", "row", "part", "section")), ids], ["doc_id", "row", "part", "section", "token_ids"])

    def join(parts: pa.Table) -> pa.Table:
        bpe, sections = read_tokenizer(held.value), {}
        for part in parts.sort_by("part").select(["section", "token_ids"]).to_pylist():
            sections.setdefault(part["section"], []).append(part["token_ids"])
        ids = [x for k in sorted(sections) for x in join_tree(bpe, sections[k])]
        return pa.table({"doc_id": parts["doc_id"].slice(0, 1), "token_ids": _lists([np.array(ids, np.int32)])})

    out = f"doc_id {id_type}, token_ids array<int>"
    short = rows.where(F.char_length("text") <= longest).mapInArrow(whole, out)
    numbered = rows.where(F.char_length("text") > longest).withColumn("row", F.monotonically_increasing_id())
    parts = numbered.mapInArrow(cut, f"doc_id {id_type}, row long, part long, section long, text string").repartition("row", "part")
    encoded = parts.mapInArrow(encode_parts, f"doc_id {id_type}, row long, part long, section long, token_ids array<int>")
    return short.unionByName(encoded.groupBy("row").applyInArrow(join, out))


def decode(tokens: DataFrame, tokenizer_json: str) -> DataFrame:
    """Adds ``decoded``, the text that ``token_ids`` stand for; null ids give an empty text."""
    held = tokens.sparkSession.sparkContext.broadcast(tokenizer_json)
    position = tokens.columns.index("token_ids")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = read_tokenizer(held.value)
        for batch in portions(batches):
            texts = [bpe.decode(x.values.to_numpy().tolist() if x.is_valid else []) for x in batch.column(position)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    schema = tokens.drop("decoded").schema.add("decoded", "string")
    return tokens.drop("decoded").mapInArrow(read, schema)
