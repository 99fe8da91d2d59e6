"""The corpus jobs on small texts, against plain versions of the same rules.

All credentials, messages and passages here are made up for the tests.
"""

import base64
import hashlib
import json
import os
import random
import re

import pytest
import tiktoken
import xxhash

from hoopline.llm import byte_bpe, decontamination, language_id, multiset_hash, queries, secret_scan, simhash, toxicity
from hoopline.llm.quotations import conversations, quotation_links
from hoopline.llm.token_counts import context_limits

ODD = [None, "", " ", "É", "a\x00b", "word " * 30_000, "x" * 50_000, "😀 mixed ÀÉ text 123"]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def _documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def test_tokens_equal_another_encoder_and_decode_to_the_text(spark, ranks):
    other = tiktoken.Encoding("own", pat_str=byte_bpe.PIECES, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choices("aeinrst  'llÉñß\n09.", k=rng.randrange(90))) for _ in range(200)]
    encoded = byte_bpe.encode_documents(_documents(spark, texts), ranks)
    assert {r["doc_id"]: r["ids"] for r in encoded.collect()} == {
        i: other.encode_ordinary(t or "") for i, t in enumerate(texts)}
    decoded = byte_bpe.decode_documents(encoded, ranks).collect()
    assert {r["doc_id"]: r["text"] for r in decoded} == {i: t or "" for i, t in enumerate(texts)}


def test_context_limits_equal_sums_over_all_lengths(spark):
    lengths = [0, 3, 3, 1500, 1500, 2100, 9]
    df = spark.createDataFrame([(n,) for n in [*lengths, None]], "n_tokens bigint")
    for r in context_limits(df).collect():
        limit = r["context_limit"]
        assert r["n_docs_longer"] == sum(n > limit for n in lengths)
        assert r["tokens_within"] == sum(n for n in lengths if n <= limit)
        assert r["tokens_truncated"] == sum(min(n, limit) for n in lengths)
    assert context_limits(df.where("n_tokens < 0")).count() == 0


def test_contamination_equals_a_search_of_every_window(spark):
    rng = random.Random(3)
    items = [" ".join(rng.choices("abcdef", k=n)) for n in (3, 12, 15, 0)] + [None]
    texts = ODD + [" ".join(rng.choices("ABCdef", k=rng.randrange(60))) for _ in range(60)] + ["X, " + (items[2]).upper()]

    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    got = {r["doc_id"]: r for r in decontamination.contamination(_documents(spark, texts), benchmark).collect()}
    for i, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item, passage in enumerate(map(words, items)):
            size = min(10, len(passage))
            for a in range(len(passage) - size + 1 if passage else 0):
                for b in range(len(own) - size + 1):
                    if own[b:b + size] == passage[a:a + size]:
                        hit |= set(range(b, b + size))
                        found.add(str(item))
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) == (len(own), len(hit), sorted(found))


def test_secrets_are_confirmed_by_their_structure():
    header = base64.urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=")
    assert "token:0:" in secret_scan.scan_text(f"{header}.e30.c2ln")[4]
    assert secret_scan.scan_text("eyJub3QganNvbg.e30.c2ln")[4] == ""
    inner = b"\x02\x01\x00" + b"".join(b"\x02\x14" + bytes([i + 1] * 20) for i in range(8))
    key = b"\x30\x81" + bytes([len(inner)]) + inner
    assert secret_scan.is_private_key(key) and not secret_scan.is_private_key(key[:-1])
    text = f"so {base64.b64encode(key).decode()} it is, PassWord = 'abcdefgh1' and token=short"
    n_assign, _, _, base, spans = secret_scan.scan_text(text)
    assert n_assign == 1 and base in spans and "key:3:" in spans
    assert secret_scan.redact(text) == "so [secret] it is, [secret]' and token=short"
    assert secret_scan.scan_text(None) == (0, 0, 0, "", "")


def test_wrapped_and_encrypted_keys_are_found_whole():
    # Made-up keys: the structure is right, the numbers are not those of any key.
    inner = b"\x02\x01\x00" + b"".join(b"\x02\x40" + bytes([i + 1] * 64) for i in range(8))
    der = b"\x30\x82" + len(inner).to_bytes(2) + inner
    parts = [b"none", b"none", b"", b"public" * 9, b"private" * 40]
    sized = [len(p).to_bytes(4) + p for p in parts]
    openssh = secret_scan.OPENSSH_NAME + b"".join(sized[:3]) + b"\x00\x00\x00\x01" + b"".join(sized[3:])
    for key in (der, openssh):
        body = base64.b64encode(key).decode()
        for width in (20, 64, 76, 5000):
            for between in ("\n", "\r\n    ", "\\n"):
                lines = between.join(re.findall(f".{{1,{width}}}", body))
                assert secret_scan.redact(f"before\n{lines}\nafter") == "before\n[secret]\nafter"
        assert secret_scan.redact(f"{body[:200]}\n.") == f"{body[:200]}\n." or key is openssh
    block = ("-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00112233445566778899AABBCCDDEEFF"
             f"\n\n{base64.b64encode(bytes(range(160))).decode()}\n-----END RSA PRIVATE KEY-----")
    for text in (block, block.replace("\n", "\\n"), block.replace("\n", "\r\n")):
        assert secret_scan.redact(f"a {text} b") == "a [secret] b"
    assert "pem" not in secret_scan.scan_text(block.replace("4,ENCRYPTED", "4,CLEAR"))[4]


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(5)
    base = [rng.choice("abcdefghij") * 3 for _ in range(400)]
    texts = ODD + [" ".join(base[:i] + ["new"] + base[i:]) for i in range(0, 60, 3)] + [
        " ".join(rng.choices("klmnop", k=5)) for _ in range(60)]
    prints = [simhash.fingerprint(t) for t in texts]
    three = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c", b"b c d")]
    assert simhash.fingerprint("A b\tc d") == three[0] & three[1]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    got = simhash.near_duplicates(_documents(spark, texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(group))


def test_paragraph_sums_ignore_order_and_can_be_edited():
    of = multiset_hash.of_text
    a, b = of("one\ntwo\nthree"), of("three\none\ntwo")
    assert multiset_hash.as_bytes(a) == multiset_hash.as_bytes(b) != multiset_hash.as_bytes(of("one\ntwo\ntwo"))
    assert multiset_hash.as_bytes(multiset_hash.subtract(a, of("two"))) == multiset_hash.as_bytes(of("one\nthree"))
    assert multiset_hash.likeness(of(""), of("")) == 1


@pytest.mark.parametrize("block_chars", [4, 64_000_000])
def test_every_document_meets_the_next(spark, block_chars):
    ids = [5, 1, 9, 4, 7, 30, 2, None]
    df = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id bigint, text string")
    got = {r["doc_id"]: r["next_text"] for r in multiset_hash.with_next(df, block_chars=block_chars).collect()}
    falling = [*sorted(ids[:-1], reverse=True), None]
    assert got == {a: f"t{b}" for a, b in zip(falling, falling[1:] + falling[:1])}
    one = multiset_hash.with_next(df.where("doc_id = 5"), block_chars=block_chars).collect()
    assert [tuple(r) for r in one] == [(5, "t5", "t5")]
    assert multiset_hash.with_next(df.where("doc_id < 0"), block_chars=block_chars).count() == 0


def test_edit_likeness_equals_plain_loops(spark, tmp_path):
    texts = [*ODD, "one\ntwo\nthree", "three\none\ntwo", "é" * 100]
    _documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in queries.edit_likeness(spark, str(tmp_path)).collect()}
    assert sorted(got) == list(range(len(texts)))
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        edited = text[:len(text) - len(text) // 3] + following[:len(text) // 3]
        assert got[i]["n_chars"] == len(text)
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (got[i]["near_edited"] == 1) == (sorted(text.split("\n")) == sorted(edited.split("\n")))
        assert 0 <= got[i]["near_next"] <= 1
    assert got[8]["fingerprint"] == got[9]["fingerprint"] != got[10]["fingerprint"]


def test_replies_find_what_they_quote(spark):
    rows = [(1, "u", "First words"), (2, "a", "An answer\n> First  words"), (3, "u", "Thanks\n> An answer\n>> First words"),
            (4, "u", "Alone\n> never said"), (5, None, None)]
    got = conversations(spark.createDataFrame(rows, "message_id bigint, role string, text string")).collect()
    assert [(r["conversation_id"], r["depth"], r["message_id"], r["parent_id"], r["text"]) for r in got] == [
        (1, 0, 1, None, "First words"), (1, 1, 2, 1, "An answer"), (1, 2, 3, 2, "Thanks"), (4, 0, 4, None, "Alone"),
        (5, 0, 5, None, "")]


@pytest.mark.parametrize("ranges", [1, 3, 64])
def test_replies_to_repeated_messages_stay_in_their_conversation(spark, ranges):
    # Made-up messages; several conversations begin alike and share lines.
    texts = {1: "Hello", 2: "Hi\n> Hello", 100: "Hello", 101: "How are you\n> Hello", 102: "Hello\n> Hello",
             200: "Regards\nFirst plan", 201: "Regards\nSecond plan\nmore", 202: "Regards\nThird plan",
             203: "Good\n> Regards\n> Second plan", 204: "Bye\n> Regards"}
    rows = [(i, t) for i, t in texts.items()] + [(201, texts[201])] * 3
    links = quotation_links(spark.createDataFrame(rows, "message_id bigint, text string"), ranges)
    assert sorted(map(tuple, links.collect())) == [(2, 1), (101, 100), (102, 100), (203, 201), (204, 202)]
    assert quotation_links(spark.createDataFrame([], "message_id bigint, text string"), ranges).count() == 0


def test_languages_and_toxicity_on_held_out_texts(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    rows = spark.read.parquet(f"{source}/documents.parquet").orderBy("doc_id").collect()
    model = language_id.fit_in_memory([r["text"] for r in rows[::2]], [r["lang"] for r in rows[::2]])
    right = [model.predict(r["text"])[0] == r["lang"] for r in rows[1::2]]
    assert sum(right) / len(right) > 0.95
    assert model.predict("123 ...")[0] == model.predict(None)[0] == "und"
    assert toxicity.fit(spark.createDataFrame([(1, "a", "en")], "doc_id bigint, text string, lang string"),
                        spark.createDataFrame([(1, 0)], "doc_id bigint, toxic int")) is None




def test_the_language_sample_takes_copies_once(spark):
    rows = [(f"text {i}", "en") for i in range(30)] * 50 + [("text 1", "de")]
    got = language_id.sampled(spark.createDataFrame(rows, "text string, lang string"), 20).collect()
    assert len(got) == len(set(got)) == 21


def test_the_labelled_sample_takes_copies_once_and_both_labels_alike(spark):
    texts = [(i, f"text {i}", "en") for i in range(4000)] + [(9000 + i, "copied text", None) for i in range(2000)]
    documents = spark.createDataFrame([*texts, texts[0], (None, "no id", "en"), (1, None, "en")],
                                      "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _, _ in texts] + [(5, None)], "doc_id bigint, toxic int")
    rows = toxicity.labelled_sample(documents, labels, 1000).collect()
    assert len({(r["text"], r["toxic"]) for r in rows}) == len(rows)
    for label in (0, 1):
        assert 400 < sum(r["toxic"] == label for r in rows) < 600
    assert len(toxicity.labelled_sample(documents, labels, 100_000).collect()) == 4003
