"""Exact copies, similar documents and site lines against brute force on small odd tables."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tidewater.llm import exact_dedup, ngram_join, site_lines

SPACE = re.compile("[\x20\x09-\x0D]+")


def brute_copies(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(SPACE.sub("", text or ""), []).append((-len(text or ""), doc_id))
    return {i: (min(g)[1], len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}


def test_exact_copies_of_any_length(spark):
    rng = random.Random(3)
    long = "".join(rng.choice("abé \n") for _ in range(3000))
    texts = [None, "", " \n\t", "a b", "ab", "a  b", "ab ", long, " " + long, long[:-1] + "c", long * 2, long + " " + long, long[:64], long[:65]]
    texts += [rng.choice(["aa", "a a", "aaaa" * 40, "aaaa " * 40, "b" * 129]) for _ in range(60)]
    rows = list(enumerate(texts))
    frame = spark.createDataFrame([(i, t, True, 9) for i, t in rows], "doc_id long, text string, kept boolean, row int")
    expected = brute_copies(rows)
    found = exact_dedup.find_exact_copies(frame, block_bytes=64).collect()  # small blocks, so that many pair
    assert len(found) == len(rows)
    for row in found:
        assert (row.keep_id, row.group_size, row.text_sha256) == expected[row.doc_id]
        assert row.kept == (row.keep_id == row.doc_id)


def test_exact_copies_of_repeated_rows_null_keys_and_no_rows(spark):
    frame = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    found = exact_dedup.find_exact_copies(frame).collect()
    assert sorted((r.group_size, r.kept) for r in found) == [(1, True), (3, False), (3, False), (3, True)]
    assert {r.keep_id for r in found if r.group_size == 3} == {1}
    assert exact_dedup.find_exact_copies(frame.limit(0)).count() == 0


def brute_components(rows):
    def shingles(text):
        words = [w for w in SPACE.split("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")) if w]
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}

    sets = {i: shingles(t) for i, t in rows}
    component = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and component[a] != component[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in ids}


def near_copies(rng, n_groups, n_copies, length):
    texts = []
    for _ in range(n_groups):
        words = [rng.choice(["the", "a", "of"]) + str(rng.randrange(300)) for _ in range(length)]
        for _ in range(n_copies):
            copy = list(words)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(length)] = str(rng.random())
            texts.append(" ".join(copy))
    return texts


def test_similar_documents_match_brute_force(spark):
    rng = random.Random(5)
    shared = " ".join(f"passage{i}" for i in range(60))
    texts = [None, "", " ", "one two", "One\ttwo ", "one two three", "a b c d e", "a b c d e f", "x " * 40, "x " * 4]
    texts += near_copies(rng, 6, 12, 90) + [f"{shared} {t}" for t in near_copies(rng, 8, 2, 30)]
    rows = [(3 * i % 1000, t) for i, t in enumerate(texts)]
    frame = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component_id int").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.join_similar(frame).collect()}
    assert found == brute_components(rows)


def test_large_groups_are_tiled_without_losing_links(spark):
    rng = random.Random(8)
    sets = [sorted(rng.sample(range(60), 50)) for _ in range(60)]
    frame = spark.createDataFrame([(bytes([i]), len(s), s) for i, s in enumerate(sets)],
                                  "digest binary, n_shingles long, shingles array<long>")
    links = [(r.src[0], r.dst[0]) for r in ngram_join.link_sets(frame, 80, tile_documents=7).collect()]

    def components(pairs):
        of = list(range(len(sets)))
        for a, b in pairs:
            of = [min(of[a], of[b]) if c in (of[a], of[b]) else c for c in of]
        return of

    real = [(a, b) for a in range(60) for b in range(a) if 100 * len({*sets[a]} & {*sets[b]}) >= 80 * len({*sets[a]} | {*sets[b]})]
    assert real and components(links) == components(real) and len(links) < 60 * 20


def test_similar_documents_without_keys_and_rows(spark):
    frame = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in ngram_join.join_similar(frame).collect()) == [(0, 0), (4, 4), (4, 4)]
    assert ngram_join.join_similar(frame.limit(0)).count() == 0


def test_site_lines_drop_only_boilerplate(spark):
    rows = [(i, f"https://A.example.com:80/{i}", f"<nav><p>Home</p></nav><script>var x='</p>'</script><p>Text {i} &amp;lt; <b>b</b>") for i in range(9)]
    rows += [(20, "http://b.example.com", "<p>Home</p><p>Home</p>"), (21, None, "<p>Home"), (22, "no address", None), (22, "no address", None)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, lines string")
    found = site_lines.drop_site_lines(frame, "page_id", site_lines.url_host(F.col("url")), site_lines.page_text(F.col("html"))).collect()
    assert len(found) == len(rows)
    for row in found:
        if row.id < 9:
            assert (row.site, row.n_lines, row.n_dropped, row.text) == ("a.example.com", 2, 1, f"Text {row.id} &lt; b")
        else:
            assert row.n_dropped == 0 and row.text == {20: "Home\nHome", 21: "Home", 22: ""}[row.id]
    assert site_lines.drop_site_lines(frame.limit(0), "page_id", F.col("url"), F.col("html")).count() == 0
