"""The source audit against plain arithmetic over all terms."""

import re
from collections import Counter, defaultdict

import numpy as np

from tidewater.llm import source_audit


def expected(rows, least_documents, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = []
    for lang in documents:
        kept = {t for t, n in documents[lang].items() if n >= least_documents}
        groups = {s: {t: c[t] for t in kept} for (x, s), c in counts.items() if x == lang}
        whole = {t: sum(g[t] for g in groups.values()) for t in kept}

        def share(group):
            total = sum(group.values())
            return {t: 1 + 10**9 * (n + 2) // (total + 2 * len(kept)) for t, n in group.items()}

        def f(p, q):
            return (p - q) ** 2 // (p + q)

        shares, q = {s: share(g) for s, g in groups.items()}, share(whole)
        for s, p in shares.items():
            parts = {"pair": [(-sum(f(p[t], o[t]) for t in kept), x.encode()) for x, o in shares.items() if x != s],
                     "term": sorted((-f(p[t], q[t]), t.encode()) for t in kept if groups[s][t] and p[t] > q[t])[:top]}
            out += [(lang, s, part, item.decode(), -value, rank) for part, found in parts.items()
                    for rank, (value, item) in enumerate(sorted(found), start=1)]
    return sorted(out)


def _rows(n):
    rng = np.random.default_rng(3)
    words = ["a", "B", "été", "ÉTÉ", "the", "of", "x'y", "a1b", "日本", "\xa0", "_", "word", "ab", "AB", "rare"]
    return [([None, "", "en", "en", "en", "de e", "x"][rng.integers(7)], [None, "", "s1", "s2", "S3", "é", "hot", "hot", "hot"][rng.integers(9)],
             " ".join(words[int(i)] for i in np.minimum(rng.geometric(0.2, rng.integers(12)) - 1, len(words) - 1))) for _ in range(n)]


def test_report_is_that_of_plain_arithmetic(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "TERMS_PER_GROUP", 3)
    rows = _rows(400) + [("en", "no text", None), ("en", "no terms", "1 2 3"), ("few", "a", "one two"), ("few", "b", "one"), ("few", None, "")]
    frame = spark.createDataFrame([(t, s, x, 1) for x, s, t in rows], "text string, source string, lang string, count int")
    found = source_audit.audit_sources(frame, least_documents=10, top_terms=4).collect()
    assert sorted(map(tuple, found)) == expected(rows, 10, 4)


def test_no_rows_give_no_report(spark):
    assert source_audit.audit_sources(spark.createDataFrame([], "lang string, source string, text string")).collect() == []


def test_terms_are_words_of_the_text_with_only_a_to_z_lowered(spark):
    frame = spark.createDataFrame([("en", "s", "One TWO, 3x"), ("fr", None, "ÉTÉ Été ONE"), (None, "s", None)], "lang string, source string, text string")
    found = source_audit.term_lists(frame, "lang", "source", "text").collect()
    assert [tuple(r) for r in found] == [("en", "s", ["one", "two", "x"]), ("fr", "", ["ÉtÉ", "Été", "one"]), ("", "s", [])]


def test_a_term_counts_only_where_its_own_language_has_it_often_enough(spark):
    rows = [("en", "s1", "both often")] * 6 + [("en", "s2", "often")] * 6 + [("de", "s1", "both selten")] * 6 + [("de", "s2", "selten")] * 6
    frame = spark.createDataFrame(rows, "lang string, source string, text string")
    assert sorted(map(tuple, source_audit.audit_sources(frame).collect())) == expected(rows, 10, 10)
