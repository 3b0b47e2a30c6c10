"""The corpus queries column by column against plain Python, and the pipeline from end to end; all rows are made up."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from plateledger.llm import queries
from tests.llm.test_text_operators import plain_fingerprint

BLANKS = " \t\n\x0b\f\r"
SHARED = "This line stands in many documents"
QUESTION = "Which of the two rivers that meet below the old town is the longer one?"
TEXTS = [
    None, "", " \t", "?! 12", f"{SHARED}\nown words here", f" {SHARED.upper()} \nmore of it\n{SHARED}", f"a\n{SHARED}", f"b b\r\n{SHARED}\r", "Same  text\nagain", "Same text again", "same text again",
    "mail a.b@c.de, x@y, 10.0.0.255, 1.2.3.256, 1.2.3.4.5", "card 4111 1111 1111 1111 or 4111111111111112, call +41 (91) 123-45-67. +1 2", "é漢字 😀 ß\x85z", "word " * 8000, f"So: {QUESTION} Yes", "Der Hund und die Katze sind nicht hier", "The dog and the cat are not here with us",
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with the tables that the queries read; every text also has a language."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(7 * i, t, "de" if t and t.startswith("Der") else "en", "web", 1) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    urls = [None, "", "no address", "http://A.Example.ORG/es/1?x", "https://example.org/en/1#y", "ftp://example.org?q", "http://b.com/fr/a", "http://com/de/", "http://xcom/de/z", "http://x.com/DE/"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{folder}/pages.parquet")
    return folder, {r[0]: r[1] or "" for r in rows}, dict(enumerate(urls))


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_page_urls(spark, tables):
    folder, _, urls = tables
    for i, r in by_id(queries.judge_page_urls(spark, folder), "page_id").items():
        m = re.match(r"[^:]*?://([^/?#]*)([^?#]*)", urls[i] or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = []
        for rule, verdict in queries.URL_RULES:
            of, _, start = rule.partition("/")
            if (host == of or host.endswith(f".{of}")) and path.startswith(f"/{start}"):
                fits.append((len(rule), rule, verdict))
        _, rule, verdict = max(fits, default=(0, None, r.verdict))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict) and verdict in ("allow", "block")


def test_shared_lines(spark, tables):
    folder, texts, _ = tables
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(BLANKS))
    holders = defaultdict(set)
    for i, t in texts.items():
        for line in t.split("\n"):
            holders[key(line)].add(i)
    got = by_id(queries.documents_without_shared_lines(spark, folder))
    for i, t in texts.items():
        lines = t.split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        assert tuple(got[i]) == (i, len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    assert sum(r.n_dropped for r in got.values()) == 4


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_personal_data(spark, tables):
    folder, texts, _ = tables
    for i, r in by_id(queries.document_personal_data(spark, folder)).items():
        spans = [(kind, *m.span()) for kind, (pattern, holds) in PATTERNS.items() for m in re.finditer(pattern, texts[i]) if holds(m[0])]
        counts = Counter(kind for kind, _, _ in spans)
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) == (*(counts[k] for k in PATTERNS), sha(listed))
        assert set(listed.split(",")) <= {*r.spans.split(","), ""}


def test_shards(spark, tables):
    folder, texts, _ = tables
    got = by_id(queries.document_shards(spark, folder))
    assert {i: (r["size"], r.text_crc32, r.law, r.grown_shard) for i, r in got.items()} == {i: (len(t.encode()) + 1, zlib.crc32(t.encode()), "bytes", None) for i, t in texts.items()}
    for shard in {r.shard for r in got.values()}:
        assert 0 <= shard < 8 and sorted(r.slot for r in got.values() if r.shard == shard) == list(range(sum(r.shard == shard for r in got.values())))


def test_copies_and_near_copies(spark, tables):
    folder, texts, _ = tables
    norm = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t) for i, t in texts.items()}
    groups = defaultdict(list)
    for i, t in norm.items():
        groups[t].append(i)
    got = by_id(queries.document_copies(spark, folder))
    assert {i: tuple(r) for i, r in got.items()} == {i: (i, min(groups[t]), len(groups[t]), min(groups[t]) == i, sha(t)) for i, t in norm.items()}
    marks = {i: plain_fingerprint(t) for i, t in texts.items()}
    near = by_id(queries.near_duplicate_documents(spark, folder))
    assert {i: r.fingerprint for i, r in near.items()} == {i: f"{m:016x}" for i, m in marks.items()}
    assert all(near[i].component_id == near[j].component_id for i in marks for j in marks if (marks[i] ^ marks[j]).bit_count() <= 2)


def test_languages_and_tokens(spark, tables):
    folder, texts, _ = tables
    got = by_id(queries.document_languages(spark, folder))
    assert {i: r.held_out for i, r in got.items()} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in texts}
    assert {i for i, r in got.items() if r.lang_pred == "und"} == {i for i, t in texts.items() if not re.search(r"[^\W\d_]", t)}
    whole = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"))
    for i, r in by_id(queries.document_tokens(spark, folder)).items():
        ids = whole.encode(texts[i], add_special_tokens=False).ids
        assert tuple(r) == (i, len(ids), sha(",".join(map(str, ids))), sha(whole.decode(ids, skip_special_tokens=False)))


def test_documents_with_benchmark_text(spark, tables):
    folder, texts, _ = tables
    got = by_id(queries.documents_with_benchmark_text(spark, folder))
    assert {i: r.item_ids for i, r in got.items()} == {i: [1] for i, t in texts.items() if QUESTION in t}


@pytest.mark.parametrize("labels", [True, False])
def test_pipeline_from_end_to_end(spark, tmp_path, labels):
    """Without labels every clean text stays as well; an empty table gives an empty one."""
    clean = ["The dog and the cat are not here with us", "Der Hund und die Katze sind nicht hier bei uns", "A second text with the id of another", "A text that has no id"]
    near = " ".join(f"word{i}" for i in range(3000))
    rows = [(1, clean[0], "en"), (2, clean[1], "de"), (2, clean[2], None), (None, clean[3], "en"), (3, near, "en"), (4, near.replace("word2999", "other"), "en"), (5, clean[0] + "", "en"), (6, "12 ?!", "en"), (7, None, "en"), (8, f"So: {QUESTION}", None)]
    docs = spark.createDataFrame([(i, t, lang if labels else None, None, None) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "some/documents.parquet"))
    docs.where("false").write.parquet(str(tmp_path / "none/documents.parquet"))
    for folder in ("some", "none"):
        spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(str(tmp_path / folder / "benchmark.parquet"))
    stage = corpus_pipeline.identified(spark, docs, str(tmp_path))
    assert stage.columns == docs.columns and stage.count() == 8
    assert stage.where("lang IS NULL").count() == (0 if labels else 8)
    got = corpus_pipeline.run(spark, str(tmp_path / "some")).collect()
    assert sorted(r.decoded_sha256 for r in got) == sorted(sha(t) for t in [*clean, near])
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
