"""Very long and repetitive texts take time in proportion to their length.

All credentials and texts here are made up for the tests.
"""

import base64
import random
import re
import time

import pytest

from hoopline.llm import decontamination, secret_scan

OPENSSH = secret_scan.OPENSSH_NAME + b"\0\0\0\x04none\0\0\0\x04none\0\0\0\0\0\0\0\x01\0\x0f\0\0"
LINES = ["b3BlbnNzaC1rZXkt", "b3BlbnNzaC1rZXktdjEA", "x: -----BEGIN PRIVATE KEY-----", "-----BEGIN PRIVATE KEY-----", "MIIEowIBAAKCAQEA",
         base64.b64encode(b"\x30\x82\xff\xf0\x02\x01\x00\x02\x82\x7f\x00\x01").decode(),
         base64.b64encode(OPENSSH).decode().rstrip("="), "password: ", "eyJ", "AKIA"]


@pytest.mark.parametrize("line", LINES)
@pytest.mark.parametrize("between", ["\n", " "])
def test_a_megabyte_of_one_line_is_scanned_in_seconds(line, between):
    text = (line + between) * (1_000_000 // (len(line) + 1))
    start = time.process_time()
    secret_scan.scan_text(text)
    assert time.process_time() - start < 20


def test_plain_spans_equal_their_patterns():
    """Each pattern with its least length, applied one after the other to the whole text."""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    rng = random.Random(6)
    pieces = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", '"', "'", " ", "  ", ":", "=", "\n", "é", "abc", "a1b2c3d4", "AKIA",
              "AKIAABCDEFGH1234", "0123456789abcdef", "F0", "deadbeef" * 4, ".", "-", "😀", "ſecret", "toKen"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 25)))
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        expected = ",".join(f"{('assign', 'access', 'hex')[kind]}:{a}:{b}" for a, kind, b in sorted(spans))
        got = secret_scan.scan_text(text)
        assert got[3] == expected and sum(got[:3]) == len(spans), text


def test_a_million_words_are_compared_with_the_benchmark(spark):
    benchmark = spark.createDataFrame([(1, "one two three four five six seven eight nine ten")], "item_id bigint, text string")
    text = "one two three four " * 250_000 + "five six seven eight nine ten"
    found = decontamination.contamination(spark.createDataFrame([(0, text)], "doc_id bigint, text string"), benchmark)
    assert [(r["n_words"], r["n_hit"], r["items"]) for r in found.collect()] == [(1_000_006, 10, ["1"])]
