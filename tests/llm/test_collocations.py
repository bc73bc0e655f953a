"""Collocations against a plain count of all phrases."""

import re
from collections import Counter

import numpy as np
import pytest

from tidewater.llm import collocations


def expected(rows, least, longest, most):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    frequent = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    found = []
    for (lang, p), a in frequent.items():
        if any(x == lang and n >= a and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))
               for (x, q), n in frequent.items()):
            continue
        n = totals[lang]
        score, _, l, r = min((1000 * a * n // (counts[lang, p[:k]] * counts[lang, p[k:]]), k, counts[lang, p[:k]], counts[lang, p[k:]])
                             for k in range(1, len(p)))
        found.append((lang, -score, -a, " ".join(p).encode(), l, r, n))
    out = []
    for lang in {x[0] for x in found}:
        best = sorted(x for x in found if x[0] == lang)[:most]
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (_, s, a, p, l, r, n) in enumerate(best, start=1)]
    return sorted(out)


def _texts(n):
    rng = np.random.default_rng(5)
    words = ["a", "a\x01", "B", "été", "the", "of", "the", "x'y", "-", "Z", "日本", "\xa0"]
    ends = [" ", "  ", "\t", ". ", "\n", ",", " ", " ", " "]
    return [("en" if rng.random() < 0.6 else [None, "", "de", "e"][rng.integers(4)],
             "".join(words[rng.integers(len(words))] + ends[rng.integers(len(ends))] for _ in range(rng.integers(60)))) for _ in range(n)]


@pytest.mark.parametrize("bytes_per_task", [300, 20_000_000])
def test_phrases_are_those_of_a_plain_count(spark, bytes_per_task):
    rows = _texts(150) + [("en", None), (None, ""), ("en", " . ")] + [("fr", "one two three four five six seven")] * 7 \
        + [("en", "so it is " * 2000)]
    frame = spark.createDataFrame([(t, x, 1) for x, t in rows], "text string, lang string, n int")
    found = collocations.find_collocations(frame, least=5, most=40, bytes_per_task=bytes_per_task).collect()
    assert sorted(map(tuple, found)) == expected(rows, 5, 5, 40)


def test_no_rows_give_no_phrases(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_suffixes_end_at_rare_words_and_keep_all_frequent_phrases():
    rng = np.random.default_rng(7)
    words = np.minimum(rng.geometric(0.15, (4000, 5)), 30).astype(np.int32)
    words[:, 0] = 0
    weights = rng.integers(1, 4, len(words))

    def phrases(of):
        return sorted((tuple(whole[row, :depth].tolist()), n) for row, depth, n in collocations.sort_suffixes(of, weights, 60))

    whole = words.copy()
    collocations.end_at_rare_words(words, weights, 60)
    assert phrases(words) == phrases(whole)
    for k in range(1, 5):
        numbers, row = np.unique(words[:, k], return_inverse=True)
        assert all(np.bincount(row, weights)[numbers >= 0] >= 60)
        assert (words[words[:, k - 1] < 0, k] < 0).all()
    assert (words < 0).any()
