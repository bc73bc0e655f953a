"""Licence and secret scans against plain searches over whole texts, with odd rows."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.llm import licenses, secrets, site_lines

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASSIGNED = re.compile(r"""(?a:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")

# Made-up texts and credentials.
TEXTS = [
    None, "", " \n", "é", "Released under the MIT License.", "mit license mit license apache-license",
    "GNU General\nPublic License, see CC BY-NC 4.0", "commit license", "MIT LICENSEE",
    "SPDX-License-Identifier: MIT OR (Apache-2.0 AND GPL-2.0-only WITH Classpath-exception-2.0)",
    "password=hunter2hunter2 and AKIA" + "B7" * 8, "ſecret=abcdefgh1 ToKeN : 'abcdefgh' token=short",
    "0123456789abcdef" * 2 + " " + "0123456789abcdef" * 2 + "A", "AKIAAKIAAKIA AKIAAKIAAKIAAKIA", "é" * 50_000 + " api_key=" + "x" * 20_000,
]


def brute_licences(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text))
    places = [(i, label) for phrase, label in licenses.BASE_PHRASES.items() for i in range(len(words))
              if words[i:i + phrase.count(" ") + 1] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({b for _, b in places})))


def brute_secrets(text):
    spans = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[1]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(spans))


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Odd texts with a repeated row, a null key and further columns named like results."""
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], "x", 1), (None, "mit license", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, labels string, score int")


def test_licence_scan_finds_every_place(odd_rows):
    found = licenses.scan_licenses(odd_rows).collect()
    assert len(found) == len(TEXTS) + 2
    for row in found:
        text = "mit license" if row.doc_id is None else TEXTS[row.doc_id] or ""
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == brute_licences(text)
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) or not row.base_labels
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_identifier_expressions():
    postfix = licenses.parse_expression("mit or (apache-2.0 and gpl-2.0-only with classpath-exception-2.0) and more prose")
    assert postfix == "mit apache-2.0 gpl-2.0-only classpath-exception-2.0 with and more and or".split()
    labels, restriction = licenses.evaluate_expression(licenses.parse_expression("gpl-3.0-only or mit"))
    assert labels == {"gpl", "mit"} and restriction == 0
    assert licenses.evaluate_expression(licenses.parse_expression("gpl-3.0-only and mit"))[1] == licenses.FAMILIES["gpl"]
    for broken in ("", "and", "(mit", ") mit", "()"):
        assert licenses.parse_expression(broken) == []
    assert licenses.parse_expression("mit or") == ["mit"]


def test_secret_scan_finds_every_base_span(odd_rows):
    found = secrets.scan_secrets(odd_rows).collect()
    assert len(found) == len(TEXTS) + 2
    for row in found:
        base = brute_secrets("mit license" if row.doc_id is None else TEXTS[row.doc_id] or "")
        assert row.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        spans = row.spans.split(",") if row.spans else []
        assert set(base.split(",") if base else []) <= set(spans) and len(spans) == len(row.found)
        assert row.n_assign + row.n_access + row.n_hex == (base.count(",") + 1 if base else 0)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from(["token", "=", " ", "'", ":", "AKIA", "A1B2C3D4E5F6", "deadbeef", "abcd1234", "\n", "Ü", "K", "ſ"]), max_size=25))
def test_base_spans_of_any_text(parts):
    text = "".join(parts)
    assert ",".join(f"{secrets.KINDS[k]}:{a}:{b}" for a, k, b in secrets.base_spans(text)) == brute_secrets(text)


def test_weak_parts_count_only_together():
    key = "q7" * 20  # made up
    address = "https://store.example.com/v1"
    assert secrets.linked_spans(f"see {address} for more", []) == []
    assert secrets.linked_spans(f"commit {key} fixes it", []) == []
    assert secrets.linked_spans(f"user: alice at {address}", []) == []
    near, far = f"{address} {key}", f"{address} {'. ' * 300} {key}"
    assert [near[a:b] for a, _, b in secrets.linked_spans(near, [])] == [address, key]
    assert secrets.linked_spans(far, []) == []


def test_key_assigned_to_a_name_is_found_beside_its_identifier():
    # Made-up credentials.
    identifier, key = "AKIA" + "B7" * 8, "q7W/" * 10
    text = f"AWS_ACCESS_KEY_ID={identifier}\nAWS_SECRET_ACCESS_KEY={key}\nREGION=north"
    found = secrets.linked_spans(text, secrets.base_spans(text))
    assert [text[a:b] for a, _, b in found] == [key]
    assert secrets.mask_secrets(text) == "AWS_ACCESS_KEY_ID=[credential]\nAWS_SECRET_ACCESS_KEY=[credential]\nREGION=north"


@pytest.mark.parametrize("inner", ["0123456789abcdef" * 2, "?token=abcdefgh12"])
def test_address_with_a_credential_in_it_confirms_a_key(inner):
    address, key = f"https://store.example.com/{inner}", "q7" * 20  # made up
    text = f"{address} {key} end"
    found = secrets.linked_spans(text, secrets.base_spans(text))
    assert [text[a:b] for a, _, b in found] == [address, key]
    assert secrets.mask_secrets(text) == "[credential] [credential] end"


def test_long_address_is_covered_to_its_end():
    address, key = "https://store.example.com/" + "part/" * 200 + "?signature=Zz9", "q7" * 20  # made up
    text = f"{address} {key} end"
    assert [text[a:b] for a, _, b in secrets.linked_spans(text, [])] == [address, key]
    assert secrets.mask_secrets(text) == "[credential] [credential] end"


def test_masking_leaves_clean_text_alone():
    assert secrets.mask_secrets("a clean text, password policy") == "a clean text, password policy"
    assert secrets.mask_secrets("x token=deadbeefdeadbeefdeadbeefdeadbeef y") == "x [credential] y"


def _seconds(work) -> float:
    start = time.process_time()
    work()
    return time.process_time() - start


def test_long_texts_take_time_in_proportion():
    # Made-up log lines with credentials, and notices with a very long licence expression.
    log = "2025-01-31 login: someone42 token=abcdefgh12345678 at https://example.org/a/b\n" * 65_000
    assert _seconds(lambda: secrets.mask_secrets(log)) < 30
    notices = "Under the MIT License or the Apache License, see CC BY.\n" * 80_000
    tag = "SPDX-License-Identifier: " + " OR ".join(["MIT", "(Apache-2.0)"] * 40_000)
    assert _seconds(lambda: licenses.scan_text(notices + tag, licenses._automaton())) < 30


def test_long_user_names_are_masked_whole():
    text = "login: " + "u" * 300 + " password=abcdefgh1234"  # made up for the test
    assert secrets.mask_secrets(text) == "[credential] [credential]"


def test_lines_of_a_small_site_are_dropped(spark):
    pages = spark.createDataFrame([(1, "a", "menu\none"), (2, "a", "menu\ntwo"), (3, "b", "menu\nthree")], "id int, site string, text string")
    kept = site_lines.drop_site_lines(pages, "id", F.col("site"), F.col("text")).collect()
    assert {r.id: r.text for r in kept} == {1: "one", 2: "two", 3: "menu\nthree"}
