"""Corpus operators against plain Python, on small texts made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

import corpus_pipeline
from plateledger.llm import benchmark_templates, bpe_tree, components, digest_index, language_codes, line_runs, personal_data, shard_packing, simhash_gray, unigram_counts, url_templates

SCHEMA = "doc_id long, text string, fingerprint string, shard string"


def documents(spark, texts):
    """Rows with columns that share names with results; ids may be None."""
    rows = [(i, t, "x", "y") for i, t in (texts.items() if isinstance(texts, dict) else texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


ODD = {0: None, 1: "", 2: " \t\n", 3: "One  two\nthree", 4: "one two three", 5: "One two three", 6: "One two\t three", 7: "é😀 ß", 8: "word " * 30_000}


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_copies(spark):
    got = by_id(digest_index.equal_texts(documents(spark, ODD), per_bucket=2))
    groups = defaultdict(list)
    norm = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in ODD.items()}
    for i in ODD:
        groups[norm[i]].append(i)
    for i in ODD:
        own = groups[norm[i]]
        assert tuple(got[i]) == (i, min(own), len(own), i == min(own), hashlib.sha256(norm[i].encode()).hexdigest())


def test_dropping_copies_keeps_one_of_repeated_rows_and_all_columns(spark):
    docs = documents(spark, [(1, "a b"), (1, "a b"), (2, "a  b"), (None, "a b"), (3, None), (4, ""), (None, "c"), (None, "c")])
    kept = digest_index.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == [("1", "a b"), ("3", None), ("None", "c")]


def test_perfect_hash_is_minimal_and_perfect():
    rows = np.frombuffer(b"".join(hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(5000)), np.uint8).reshape(-1, 32)
    words = rows.view("<u8")
    assert sorted(digest_index.slots(digest_index.perfect_hash(words), words)) == list(range(5000))


def test_shared_lines(spark):
    long = "This line is long enough to count"
    texts = {1: f"{long}\nown", 2: f" {long.upper()} \nkeep\n{long}", 3: None, 4: f"a\n{long}\nb\n{long}\t", 5: "short\nshort", 6: "short", 7: "short", 8: ""}
    got = by_id(line_runs.drop_shared_lines(documents(spark, texts), batches=3))
    assert {i: (r.kept_text, r.n_lines, r.n_dropped) for i, r in got.items()} == {
        1: ("own", 2, 1), 2: ("keep", 3, 2), 3: ("", 1, 0), 4: (texts[4], 4, 0), 5: ("short\nshort", 2, 0), 6: ("short", 1, 0), 7: ("short", 1, 0), 8: ("", 1, 0),
    }
    assert line_runs.drop_shared_lines(documents(spark, {})).count() == 0


def test_url_rules_and_templates(spark):
    rules = [("org/", "allow"), ("a.org/x/", "block")]
    urls = {1: "http://A.org/x/1?q", 2: "https://b.a.org/x/22", 3: "http://a.org/y#top", 4: None, 5: "no address", 6: "http://xa.org/x/1", 7: "http://a.org"}
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_templates.judge_urls(pages, rules).collect()}
    assert got[1] == ("a.org", "/x/1", "a.org/x/", "block")
    assert got[2] == ("b.a.org", "/x/22", "a.org/x/", "block")
    assert got[3] == ("a.org", "/y", "org/", "allow")
    assert got[6] == ("xa.org", "/x/1", "org/", "allow")
    assert got[4][:3] == got[5][:3] == ("", "", None)
    assert got[7][:3] == ("a.org", "", None) and {v[3] for v in got.values()} <= {"allow", "block"}


def test_templates_learn_from_labelled_pages(spark):
    """Pages below /ads/ are blocked by rule on one host part; an unlabelled path there follows its branch."""
    urls = [(i, f"http://h.com/ads/{i}/x{'' if i else 'y'}") for i in range(40)] + [(100 + i, f"http://h.com/news/{i}") for i in range(40)] + [(200, "http://h.com/ads/new")]
    rules = [(f"h.com/ads/{d}", "block") for d in range(10)] + [("h.com/news/", "allow")]
    got = {r.page_id: r.verdict for r in url_templates.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), rules).collect()}
    assert got[200] == "block" and got[100] == "allow"


def test_fixed_personal_data(spark):
    text = "é mail a.b@c.de, ip 10.0.0.255 and 1.2.3.256, card 4111 1111 1111 1111 or 4111111111111112, call +41 (91) 123-45-67."
    got = by_id(personal_data.find_personal_data(documents(spark, {1: text, 2: None, 3: "1" * 50_000, 4: "a" * 50_000})))
    assert [(s.kind, text[s.start : s.end]) for s in got[1].spans] == [("email", "a.b@c.de"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+41 (91) 123-45-67")]
    assert got[2].spans == got[3].spans == got[4].spans == []


def test_contexts_reveal_unseen_identifiers(spark):
    """A number in local form is found where the same words surround well-formed ones."""
    known = {i: f"Please call me at +41911234{i:03d} after lunch" for i in range(12)}
    got = by_id(personal_data.find_personal_data(documents(spark, known | {50: "Please call me at 0911234567 after lunch", 51: "Order no 0911234568 was sent"})))
    assert [(s.kind, s.start, s.end, s.learned) for s in got[50].spans] == [("phone", 18, 28, True)]
    assert got[51].spans == []


def test_contexts_reveal_identifiers_of_any_form(spark):
    """Gaps with spaces, written-out addresses and access keys, all made up; the same forms elsewhere stay."""
    rng = random.Random(9)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    words = [f"{a}{b}" for a in ("ba", "co", "du", "fi", "ge") for b in ("lor", "mit", "nes", "par")]
    texts = {i: f"{rng.choice(words)} please call me at +41911234{i:03d} after lunch" for i in range(12)}
    texts |= {100 + i: f"{rng.choice(words)} write to mary{i}@mail.example today" for i in range(12)}
    texts |= {200 + i: f'{rng.choice(words)} token = "{key()}" {rng.choice(words)}' for i in range(12)}
    texts |= {300: "please call me at 091 123 45 67 after lunch", 301: "Do write to jane.doe(at)firm.example today", 302: "It cost 091 123 45 68 in all", 303: f"the digest {key()} of a file", 304: "see a/b(c)d.e now", 305: "7 " * 40_000, 306: "a-" * 40_000}
    got = by_id(personal_data.find_personal_data(documents(spark, texts)))
    spans = {i: [(s.kind, texts[i][s.start : s.end], s.learned) for s in got[i].spans] for i in texts}
    assert spans[300] == [("phone", "091 123 45 67", True)]
    assert spans[301] == [("email", "jane.doe(at)firm.example", True)]
    assert all(spans[200 + i] == [("secret", re.search("[0-9a-f]{40}", texts[200 + i])[0], True)] for i in range(12))
    assert all(spans[i] == [] for i in range(302, 307))


def test_languages(spark):
    rng = random.Random(1)
    words = {"aa": "the and of with that".split(), "bb": "der und mit nicht auch".split(), "cc": "les des que pour avec".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=12)), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 40)]
    df = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 ?!", "bb"), (902, "", None)], "doc_id long, text string, lang string")
    model = language_codes.learn(df.where("doc_id % 4 <> 2"))
    got = by_id(language_codes.identify(df, model))
    assert all(got[i].lang_pred == lang and 0 <= got[i].score <= 1 for i, _, lang in rows)
    assert {got[i].lang_pred for i in (900, 901, 902)} == {"und"}
    kept = {r.doc_id: r.lang for r in language_codes.keep_identified(df.withColumn("lang", F.expr("IF(doc_id % 3 = 0, lang, IF(doc_id % 3 = 1, 'zz', NULL))")), model).collect()}
    assert kept == {i: lang for i, _, lang in rows}
    assert {r.lang for r in language_codes.keep_identified(df, model, languages=["bb"]).collect()} == {"bb"}
    nothing = language_codes.learn(df.where("false"))
    assert {r.lang_pred for r in language_codes.identify(df, nothing).collect()} == {"und"}
    assert {r.doc_id: r.lang for r in language_codes.keep_identified(df, nothing).collect()} == {i: lang for i, _, lang in rows}


def test_rare_languages_are_learned_from_large_tables(spark):
    rows = [(i, "the and of with that", "aa") for i in range(6000)] + [(9000 + i, "der und mit nicht auch", "bb") for i in range(5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_codes.learn(df, max_rows=60)
    assert model.languages == ["aa", "bb"]
    assert {r.lang_pred for r in language_codes.identify(df.where("lang = 'bb'"), model).collect()} == {"bb"}
    shares = language_codes.sample_shares({"aa": 6000, "bb": 5, "cc": 100}, 60)
    assert shares["bb"] == 1 and round(shares["aa"] * 6000 + 5 + shares["cc"] * 100) == 60


@pytest.mark.parametrize("n", [1, 2, 4, 7, 8, 30])
def test_codewords_lie_apart(n):
    codes = language_codes.codewords(n)
    assert codes.shape[0] == n and len({tuple(c) for c in codes}) == n
    assert all((a != b).sum() >= codes.shape[1] // 3 for i, a in enumerate(codes) for b in codes[:i])


def test_shards(spark):
    texts = {i: "x" * (i * 37 % 501) for i in range(400)} | {500: None, 501: ""}
    rows = shard_packing.pack_shards(documents(spark, texts), shards=4, bins=64, runs=5).collect()
    loads, groups = defaultdict(int), defaultdict(set)
    for r in rows:
        loads[r.shard] += r.size
        groups[texts[r.doc_id] or ""].add(r.shard)
    assert len(rows) == len(texts) and max(loads.values()) - min(loads.values()) < sum(loads.values()) / 64
    assert all(len(s) == 1 for s in groups.values())
    for k in range(4):
        own = sorted(r.slot for r in rows if r.shard == k)
        assert own == list(range(len(own)))
    assert shard_packing.pack_shards(documents(spark, {})).count() == 0


def test_benchmark_questions(spark):
    item = "If Tom has 12 apples and gives Anna 5 apples each day, how many apples has Tom after 2 days in total?"
    changed = item.replace("Tom", "Ben").replace("12", "40").replace("Anna", "Eva")
    mixed = re.sub("Tom", "Ben", item, count=1).replace("how many apples has Tom", "how many apples has Leo")
    docs = documents(spark, {1: f"Intro. {item} End", 2: f"Intro. {changed} End", 3: "If a man has apples he may eat them each day", 4: None, 5: ""})
    items = spark.createDataFrame([(7, item), (8, None), (9, "Too short")], "item_id long, text string")
    got = by_id(benchmark_templates.contaminated(docs, items))
    assert {i: r.item_ids for i, r in got.items()} == {1: [7], 2: [7]}
    alone = by_id(benchmark_templates.contaminated(documents(spark, {1: mixed, 2: changed}), items, size=22))
    assert set(alone) == {2}, "one name of the question stands for two in the document"


def test_benchmark_questions_rich_in_numbers_or_short(spark):
    items = {1: "What is 12 times 7 plus 3?", 2: "What is 2+2?", 3: "Add 3, 5, 8, 13, 21, 34, 55, 89 and 144", 4: "?!"}
    docs = documents(spark, {i: f"Some words first. {t} And more." for i, t in items.items()} | {5: "What is 12 times 8 plus 3? What is 2+3? Add 3, 5, 8, 14"})
    got = by_id(benchmark_templates.contaminated(docs, spark.createDataFrame(list(items.items()), "item_id long, text string")))
    assert {i: r.item_ids for i, r in got.items()} == {1: [1], 2: [2], 3: [3]}


def test_benchmark_questions_count_by_the_passage(spark):
    """A stock phrase is no copy; slots agree over the whole passage, and each of two versions stands for itself."""
    census = "The town was small at first but people were living in London in 1850 according to a count that the parish priest took by hand every spring"
    apples = "If Tom has 12 apples and gives Anna 5 apples each day, how many apples has Tom after 2 days in total?"
    other = apples.replace("12", "40").replace("Anna", "Eva")
    ben, leo = other.replace("Tom", "Ben"), apples.replace("Tom", "Leo")
    texts = {
        1: "Many more people were living in Paris in 1900 according to old papers",
        2: ben.replace("has Ben", "has Leo"),
        3: f"{ben} {leo}",
        4: census.replace("London", "Paris").replace("count that", "careful count that"),
        5: "He wrote that people were living in London in 1850 according to a count that we lost",
    }
    items = spark.createDataFrame([(1, census), (2, apples)], "item_id long, text string")
    got = by_id(benchmark_templates.contaminated(documents(spark, texts), items))
    assert {i: r.item_ids for i, r in got.items()} == {3: [2], 4: [1], 5: [1]}


def test_benchmark_questions_inside_sentences(spark):
    capital, apples = "What is the capital of France?", "How many apples are there in 3 baskets of Tom?"
    texts = {1: f"12) {capital}", 2: f"he asked, {capital}", 3: "he asked, What is the capital of Spain?", 4: "We know that Bern is the capital of Switzerland", 5: "he asked, How many apples are there in 7 baskets of Ben?"}
    items = spark.createDataFrame([(1, capital), (2, apples)], "item_id long, text string")
    got = by_id(benchmark_templates.contaminated(documents(spark, texts), items))
    assert {i: r.item_ids for i, r in got.items()} == {1: [1], 2: [1], 3: [1], 5: [2]}


def test_short_benchmark_items_leave_other_sentences_alone(spark):
    items = {1: "Paris", 2: "Yes", 3: "What is 2+2?", 4: "Blue whale", 5: "If Tom has 12 apples and eats 25 of them each day, what will he do with all the others?"}
    texts = {
        1: "She lived in Paris for long. Yes, she did, and saw a blue whale there", 2: "The answer is long:\nParis\nnot Rome", 3: "Is it so? Yes. It is", 4: "So, what is 2+2?", 5: "Blue whale",
        6: "If Tom has twelve apples and eats twenty-five of them each day, what will he do with all the others?", 7: "Paris is fine", 8: "It is in Paris",
    }
    got = by_id(benchmark_templates.contaminated(documents(spark, texts), spark.createDataFrame(list(items.items()), "item_id long, text string")))
    assert {i: r.item_ids for i, r in got.items()} == {2: [1], 3: [2], 4: [3], 5: [4], 6: [5]}


def plain_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    if not words:
        return 0
    h = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]).encode(), 42) for k in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


@pytest.mark.parametrize("distance, crowded", [(2, 20_000), (2, 40), (1, 40), (3, 40), (0, 1)])
def test_links_between_fingerprints(spark, distance, crowded):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(4)]
    codes = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for c in centres for _ in range(130)} | {4, 9, 12, 13, *range(64, 96)})
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    links = simhash_gray.fingerprint_links(spark.createDataFrame([(c,) for c in signed], "bits long"), distance, crowded)
    root = {r.node: r.root for r in components.smallest_reachable(links).collect()}
    label = {c: c for c in signed}

    def top(c):
        while label[c] != c:
            c = label[c]
        return c

    for a, x in zip(codes, signed):
        for b, y in zip(codes, signed):
            if (a ^ b).bit_count() <= distance and top(x) != top(y):
                label[max(top(x), top(y))] = min(top(x), top(y))
    assert {c: root.get(c, c) for c in signed} == {c: top(c) for c in signed}


def test_near_duplicates(spark):
    got = by_id(simhash_gray.near_duplicates(documents(spark, ODD)))
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{plain_fingerprint(t):016x}" for i, t in ODD.items()}
    assert got[2].component_id == 0 and got[6].component_id == 3


def test_pipeline_stages_tell_rows_with_missing_or_repeated_ids_apart(spark, tmp_path):
    text = " ".join(f"word{i}" for i in range(3000))
    near = text.replace("word2999", "other")
    assert text != near and (plain_fingerprint(text) ^ plain_fingerprint(near)).bit_count() <= 2
    question = "Which of the two rivers that meet below the old town is the longer one?"
    clean = "Nothing here is like any other text of this table"
    docs = documents(spark, [(1, text), (2, near), (2, clean), (None, near + " "), (None, question), (3, question + " Yes"), (3, "Fine and short"), (None, "No id but clean")])
    kept = corpus_pipeline.without_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted([text, clean, question, question + " Yes", "Fine and short", "No id but clean"])
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = corpus_pipeline.without_benchmark(spark, kept, str(tmp_path))
    assert sorted(r.text for r in left.collect()) == sorted([text, clean, "Fine and short", "No id but clean"])


def tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"]) / name


def test_tree_encoding_equals_the_tokenizer(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    whole, rng = Tokenizer.from_file(str(path)), random.Random(3)
    alphabets = ["ab", "the in", "a' s\n", "é漢字😀 x", "0 1a", "  \n\tz", "!'s,re", "aaaaab"]
    texts = {i: "".join(rng.choices(alphabets[i % 8], k=rng.randint(0, 700))) for i in range(160)}
    texts |= {200: None, 201: "", 202: "x<|endoftext|> y" * 30, 203: "a" * 5000, 204: "it's" * 400}
    text = path.read_text(encoding="utf-8")
    got = by_id(bpe_tree.decode(bpe_tree.encode(documents(spark, texts), text, longest=50), text))
    for i, t in texts.items():
        assert got[i].token_ids == whole.encode(t or "", add_special_tokens=False).ids, (i, t)
        assert got[i].decoded == (t or "")


def test_token_counts_equal_the_unigram_tokenizer(spark):
    rng = random.Random(4)
    pieces = {"▁": -3.0, "a": -2.0, "b": -2.0, "ab": -4.0, "▁a": -5.0, "ba": -3.0, "aba": -6.0, "▁▁": -6.0, "é": -7.0}
    exact = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces.items(), *((f"<0x{i:02X}>", 0.0) for i in range(256))], unk_id=0, byte_fallback=True))
    texts = {i: "".join(rng.choices("ab é漢", k=rng.randint(0, 60))) for i in range(200)} | {300: None, 301: "", 302: "ab" * 20_000}
    got = by_id(unigram_counts.count_tokens(documents(spark, texts), unigram_counts.UnigramVocabulary(pieces)))
    for i, t in texts.items():
        assert got[i].n_tokens == (len(exact.encode("▁" + t.replace(" ", "▁"), add_special_tokens=False).ids) if t else 0), t
