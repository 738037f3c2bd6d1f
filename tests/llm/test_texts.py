"""Text operators against brute-force versions. All texts and secrets here are made up for the tests."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chainlens.llm import packing, queries
from chainlens.llm.mixing import mix_sources, mixed_documents, word_count
from chainlens.llm.packing import pack_documents
from chainlens.llm.preference import format_preferences
from chainlens.llm.quality_classifier import classify_quality
from chainlens.llm.quality_rules import judge_quality
from chainlens.llm.repeated_passages import remove_repeated_passages
from chainlens.llm.secret_scan import KINDS, MASK, find_secrets, mask_secrets
from chainlens.llm.simhash import VantageTree, near_duplicates, without_near_copies
from chainlens.llm.top_k import exact_top_k, quantize
from chainlens.llm.url_filter import filter_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_chars long, counts string, kept string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Copies, repeated rows, nulls, runs of one word, a long text and columns named like results."""
    rng = random.Random(5)
    passage = [rng.choice(["a", "b", "c", "the", "of"]) for _ in range(300)]
    texts = []
    for _ in range(150):
        own = [rng.choice(["a", "b", "c", "the", "of"][: rng.choice([1, 2, 5])]) for _ in range(rng.choice([0, 5, 13, 40]))]
        at = rng.randrange(280)
        texts.append(" ".join(own + passage[at : at + rng.choice([0, 12, 13, 20])]))
    texts += [None, "", " \n\t", "é\u00a0x\x0by", "x " * 4000, "same text", "same text", "Line one\nLine one\n\nline"]
    rows = [(i * 7 % 1009, text, [None, "s1", "s2", "é"][i % 4], len(text or ""), "c", "k") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None, 5, None, None)], SCHEMA).repartition(4)


def test_repeated_passages_match_brute_force(odd_docs):
    words = {r.doc_id: WORD.findall(r.text or "") for r in odd_docs.collect()}
    first = {}
    for doc in sorted(d for d in words if d is not None):
        for at in range(len(words[doc]) - 12):
            first.setdefault(tuple(words[doc][at : at + 13]), doc)
    for row in remove_repeated_passages(odd_docs).collect():
        own = words[row.doc_id]
        keep = [True] * len(own)
        for at in range(len(own) - 12):
            if row.doc_id is not None and first[tuple(own[at : at + 13])] < row.doc_id:
                keep[at : at + 13] = [False] * 13
        assert (row.n_words, row.n_removed) == (len(own), keep.count(False))
        assert row.kept_text == " ".join(word for word, kept in zip(own, keep) if kept)


def test_simhash_groups_match_brute_force(odd_docs):
    def fingerprint(text):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in WORD.findall(text or "")]
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = {r.doc_id: fingerprint(r.text) for r in odd_docs.collect() if r.doc_id is not None}
    group = {doc: doc for doc in prints}
    for _ in prints:
        new = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4) for a in prints}
        if new == group:
            break
        group = new
    for row in near_duplicates(odd_docs).collect():
        if row.doc_id is not None:
            assert (row.fingerprint & (2**64 - 1), row.component_id) == (prints[row.doc_id], group[row.doc_id])


def test_vantage_tree_finds_each_near_point_once():
    rng = np.random.default_rng(1)
    points = rng.integers(0, 2**63, 500, dtype=np.uint64)
    points[250:] = points[:250] ^ (np.uint64(1) << rng.integers(0, 64, 250, dtype=np.uint64))
    tree = VantageTree(points, np.arange(500))
    near = {i for i in range(500) if int(points[7] ^ points[i]).bit_count() <= 4}
    assert {int(i) for found in tree.take(points[7], 4) for i in found} == near
    assert sum(map(len, tree.take(points[7], 64))) == 500 - len(near)


def test_secrets_match_python_patterns_and_are_masked(spark, data_root):
    random_string = "Zx9qP7vLm2Qw8RtY5uKj3HgF"
    rows = [(1, None), (2, ""), (3, "token=token: abcdefgh secret=abc passwd=\"a.b-c_d=\""), (4, "é AKIA" + "A1" * 9 + " AKIA12 " + "ab1" * 9), (5, f"key {random_string} end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").union(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select(F.col("doc_id") + 10, "text"))
    assign = re.compile(r"""(?ia)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = {r.doc_id: r for r in find_secrets(docs).collect()}
    for row in found.values():
        text = row.text or ""
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[1]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [tuple(s)[:3] for s in row.secrets if s.kind < 3] == sorted(spans)
    assert [(KINDS[s.kind], s.text) for s in found[5].secrets] == [("random", random_string)]
    masked = {r.doc_id: r.text for r in mask_secrets(docs).collect()}
    assert masked[5] == f"key {MASK} end" and masked[1] is None and masked[4] == f"é {MASK} AKIA12 {MASK}"


def test_random_strings_of_every_kind_are_secrets(spark, data_root):
    """Held-out strings, made up for the test, among ordinary texts."""
    draw, letters, digits = random.Random(7), string.ascii_letters, string.digits
    kinds = {"letters": letters, "base62": letters + digits, "base64": letters + digits + "+/", "small": string.ascii_lowercase}
    made = [(kind, "".join(draw.choices(chars, k=32))) for kind, chars in kinds.items() for _ in range(200)]
    plain = ["client_access_key", "/usr/local/lib/python3/site", "-" * 40, "4111222233334444555566667777", "INTERNATIONALIZATION"]
    rows = [(-1 - i, f"client_access_key={text} end") for i, (_, text) in enumerate(made)]
    rows += [(-5000, "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY"), (-5001, " ".join(plain))]
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    found = {r.doc_id: [s.text for s in r.secrets if s.kind == 3] for r in find_secrets(docs.union(spark.createDataFrame(rows, docs.schema))).collect()}
    hits = Counter(kind for i, (kind, text) in enumerate(made) if found[-1 - i] == [text])
    assert all(hits[kind] >= 196 for kind in kinds), hits
    assert found[-5000] == [rows[-2][1]] and found[-5001] == []
    assert not any(spans for doc_id, spans in found.items() if doc_id >= 0)


def test_secrets_beside_others_and_short_ones_are_masked(spark, data_root):
    """All keys are made up for the test."""
    key, short = "q8ZtL3vXw0RkYb5NfUe7JcHs2PmGa9DxToV4iKQy", "Zx9qP7vLm2Qw8RtY"
    texts = [f"é AKIA{'B2' * 8}/{key} end", f"{'0a1b' * 8}-{key[:24]} end", f"pin {short} end", f"token=abcdefgh {short}"]
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-i, text) for i, text in enumerate(texts, 1)], docs.schema))
    masked = {r.doc_id: r.text for r in mask_secrets(docs).where("doc_id < 0").collect()}
    assert [masked[-i] for i in range(1, 5)] == [f"é {MASK}{MASK} end", f"{MASK}{MASK} end", f"pin {MASK} end", f"{MASK} {MASK}"]


def test_quality_counts_match_brute_force(odd_docs):
    for row in judge_quality(odd_docs).collect():
        words, lines, seen, repeats = WORD.findall(row.text or ""), (row.text or "").split("\n"), set(), 0
        for line in filter(WORD.search, lines):
            repeats += line in seen
            seen.add(line)
        grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        count = Counter(grams)
        covered = {i + k for i, gram in enumerate(grams) if count[gram] > 1 for k in range(5)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(words), sum(map(len, words)), repeats, len(covered))
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words)) and not (row.base_failed and row.kept)


@pytest.mark.parametrize("judge", [judge_quality, classify_quality])
def test_quality_verdicts_agree_with_labels(spark, data_root, judge):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    judged = judge(spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")).join(labels, "doc_id")
    rows = {r.label: r.kept for r in judged.groupBy("label").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert rows[1] > 0.95 and rows[0] < 0.05


def test_mix_reaches_targets_and_cuts_texts(odd_docs):
    rows = mix_sources(odd_docs).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for row in rows:
        sizes[row.source] += row.size
        taken[row.source] += row.taken
        targets[row.source] = row.target
        assert 0 <= row.taken <= 3 * row.size
    assert sorted(map(str, targets)) == ["None", "s1", "s2", "é"]
    assert math.isclose(sum(targets.values()), sum(sizes.values()))
    assert all(abs(taken[s] - targets[s]) < 1 and targets[s] <= 3 * sizes[s] + 1e-6 for s in targets)
    assert sorted(map(str, mix_sources(odd_docs.repartition(7)).collect())) == sorted(map(str, rows))


def test_mixed_documents_hold_the_words_taken(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(word_count(F.col("text")))).first()[0] == mix_sources(docs).agg(F.sum("taken")).first()[0]


def test_rows_may_share_a_doc_id_or_have_none(spark):
    near = " ".join(f"w{i}" for i in range(400))
    texts = {name: " ".join(f"{name}{i * i}" for i in range(60)) for name in "abcd"}
    rows = [(1, near), (1, near), (2, near + " end"), (None, near), (3, texts["a"]), (3, texts["b"]), (None, texts["c"]), (None, texts["c"]), (None, texts["d"])]
    docs = spark.createDataFrame([(doc_id, text, "s") for doc_id, text in rows], "doc_id long, text string, source string")
    kept = sorted((str(r.doc_id), r.text) for r in without_near_copies(docs).collect())
    assert kept == sorted([("1", near), ("3", texts["a"]), ("3", texts["b"]), ("None", texts["c"]), ("None", texts["d"])])
    mixed = Counter((r.doc_id, r.text) for r in mixed_documents(docs).collect())
    assert mixed == Counter(rows)


def test_tokens_equal_the_tokenizer_file():
    import os

    expected = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    own = packing.load_tokenizer(queries.tokenizer_path())
    for text in ["", " ", "a  b ", "a\n b\n\n", "it's I'LL", "a<|endoftext|> b", "é\u00a0 ö\x85", "a" * 50_000, " " * 50_000 + "x"]:
        assert own.encode(text, allowed_special="all") == expected.encode(text, add_special_tokens=False).ids


def test_packing_comes_near_the_fewest_sequences():
    rng = random.Random(3)
    lengths = [rng.randint(1, 1024) for _ in range(5000)]
    bins = packing.pack(lengths, 1024)
    assert sorted(i for items in bins for i in items) == list(range(5000))
    assert max(sum(lengths[i] for i in items) for items in bins) <= 1024
    # Pieces over half a sequence need one each; what doesn't fit beside them needs more.
    least = 0
    for small in range(1, 513):
        large = [n for n in lengths if n > 512]
        room = sum(1024 - n for n in large if n <= 1024 - small)
        rest = sum(n for n in lengths if small <= n <= 512)
        least = max(least, len(large) + max(0, math.ceil((rest - room) / 1024)))
    assert len(bins) <= 1.01 * least + 1


def test_packing_is_gapless(odd_docs):
    rows = sorted(pack_documents(odd_docs, queries.tokenizer_path(), capacity=64).collect(), key=lambda r: (r.sequence_id, r.offset))
    at = Counter()
    for row in rows:
        assert row.offset == at[row.sequence_id] and (row.piece == 0 or row.length == 64)
        at[row.sequence_id] += row.length
    total = sum(at.values())
    own = packing.load_tokenizer(queries.tokenizer_path())
    assert total == sum(len(own.encode(r.text or "", allowed_special="all")) + 1 for r in odd_docs.collect())
    assert max(at.values()) <= 64


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(400)] + [(400 + i, [0.5] * 8) for i in range(30)]
    rows += [(500, None), (501, [float("nan")] * 8), (502, [None] * 8), (503, []), rows[0]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", quantize(F.col("embedding")).alias("vector"))
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows[:430]}
    want = set()
    for query in range(0, 430, 20):
        score = {i: sum(a * b for a, b in zip(whole[query], v)) for i, v in whole.items() if i != query}
        want |= {(query, n + 1, i, score[i]) for n, i in enumerate(sorted(score, key=lambda i: (-score[i], i))[:5])}
    assert {tuple(r) for r in exact_top_k(vectors, F.col("vec_id") % 20 == 0, pivots=8).collect()} == want


def test_url_rules_and_odd_urls(spark):
    urls = [None, "x", "HTTP://WWW.Example.COM/en/A?q#f", "a://shop.example.com/en/", "a://b.net/es/1", "a://x.com", "a://notexample.com/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = [(r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, queries.URL_RULES).orderBy("page_id").collect()]
    assert rows[:2] == [("", "", None, "allow")] * 2
    assert rows[2] == ("www.example.com", "/en/A", "www.example.com/en/", "allow")
    assert [r[2] for r in rows[3:]] == ["example.com/en/", "net/es/", None, "com/"] and rows[3][3] == "block"


def test_preference_pairs_share_their_prompt(spark):
    both = [(1, side, 0, "user", "hi") for side in (True, False)]
    turns = [*both, (1, True, 1, "assistant", "good"), (1, False, 1, "assistant", "bad"), (2, True, 0, None, None), (3, None, 0, "user", "x")]
    rows = {r.pair_id: r for r in format_preferences(spark.createDataFrame(turns, "pair_id long, chosen boolean, turn long, role string, text string")).collect()}
    assert sorted(rows) == [1, 2] and rows[1].prompt.count("hi") == 1 and "hi" not in rows[1].chosen + rows[1].rejected
    span = rows[1].chosen_trained[0]
    assert rows[1].chosen[span.start : span.end] == "good<|im_end|>\n"


def test_operators_accept_empty_tables(spark, odd_docs):
    empty = odd_docs.limit(0)
    for job in (remove_repeated_passages, near_duplicates, find_secrets, judge_quality, classify_quality, mix_sources, mixed_documents):
        assert job(empty).count() == 0
    assert pack_documents(empty, queries.tokenizer_path()).count() == 0
    assert exact_top_k(spark.createDataFrame([], "vec_id long, vector array<long>"), F.col("vec_id") > 0).count() == 0


def test_digest_of_kept_words(spark, data_root):
    row = queries.repeated_passages(spark, f"{data_root}/sf0.001").where("n_removed = 0").first()
    text = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").where(F.col("doc_id") == row.doc_id).first().text
    assert row.kept_sha256 == hashlib.sha256(" ".join(WORD.findall(text)).encode()).hexdigest()
