"""Phrases whose words occur together far more often than by chance, in each language.

Every word starts a suffix of its piece of text, of which the first five words matter. The suffixes are
routed by their leading words, in order, so that those with the same beginning meet in one task. There
a three-way quicksort on one word after another splits the pointers to them: a part with equal words is
a phrase, and its size the phrase's count. Parts that are too small are given up at once.

Routing by ranges of suffixes rather than by one word keeps the tasks even however common a word is. Only
phrases at the border of a task's range can go on in the next task; their counts are added up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import PORTION_BYTES, lang_portions, lowered_words, raw_text, record_batch, return_memory, written
from tidewater.session import table

LONGEST_PHRASE = 5
LEAST_COUNT = 100
PHRASES_PER_LANG = 2000
NO_LANG = "und"
# Text for each sorting task: about four times as much memory. Raise it with the executors' memory.
BYTES_PER_TASK = 20_000_000

_BLANK = np.isin(np.arange(256), list(b" \t"))
_PIECE_END = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))


def split_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """All words with A-Z lowered, and for each a number that rises from one piece of text to the next."""
    raw, offsets = raw_text(texts)
    ends = _PIECE_END[raw]
    words, starts = lowered_words(raw, offsets, _PIECE_END | _BLANK)
    return words, np.cumsum(ends)[starts] + np.searchsorted(offsets, starts, side="right")


def cut_suffixes(texts: DataFrame, longest: int) -> DataFrame:
    """lang, suffix and n of a frame (lang, text): up to ``longest`` words from every word on.

    Each word is followed by a space, so that in byte order all suffixes with the same leading words lie
    together. Equal suffixes of a portion of text are one row.
    """
    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, rows in lang_portions(batches, PORTION_BYTES):
            words, piece = split_words(rows.column("text"))
            if not len(words):
                continue
            coded = words.dictionary_encode()
            codes, at = coded.indices.to_numpy(), np.arange(len(words))
            piece_ends = np.searchsorted(piece, piece, side="right")
            parts = [coded.dictionary.take(pa.array(codes[np.minimum(at + k, len(codes) - 1)], mask=at + k >= piece_ends))
                     for k in range(longest)]
            found = pc.binary_join_element_wise(*parts, "", " ", null_handling="skip").value_counts()
            yield record_batch({"lang": pa.repeat(lang, len(found)), "suffix": found.field(0), "n": found.field(1)})
        return_memory()

    return texts.mapInArrow(suffixes, "lang string, suffix string, n long")


def sort_suffixes(words: np.ndarray, weights: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """A row, the number of its leading words and their count, for every beginning that occurs ``least`` times.

    Rows of ``words`` are suffixes as word numbers, -1 after their end; row i occurs ``weights[i]`` times.
    This is multikey quicksort with all parts split in the same round: each part's pointers are divided by
    comparing one word with that of the part's middle pointer. The part with equal words goes on to the next word.
    """
    pointers, starts, depths = np.arange(len(words), dtype=np.int32), np.zeros(1, np.int64), np.zeros(1, np.int64)
    while len(pointers):
        part = np.repeat(np.arange(len(starts), dtype=np.int32), np.diff(starts, append=len(pointers)))
        middle = (starts + np.append(starts[1:], len(pointers))) // 2
        pivots = words[pointers[middle], depths]
        keys = words[pointers, depths[part]]
        side = 3 * part + 1 + np.sign(keys - pivots[part])
        del part, keys
        pointers = pointers[np.argsort(side, kind="stable")]
        sizes = np.bincount(side, minlength=3 * len(starts))
        del side
        used = np.flatnonzero(sizes)
        sizes, depths = sizes[used], depths[used // 3]
        starts = np.cumsum(sizes) - sizes
        counts = np.add.reduceat(weights[pointers], starts)
        equal = used % 3 == 1
        frequent = (counts >= least) & ~(equal & (pivots[used // 3] < 0))
        for i in np.flatnonzero(equal & frequent):
            yield int(pointers[starts[i]]), int(depths[i]) + 1, int(counts[i])
        depths = depths + equal
        stays = frequent & (depths < words.shape[1])
        pointers, sizes, depths = pointers[np.repeat(stays, sizes)], sizes[stays], depths[stays]
        starts = np.cumsum(sizes) - sizes


def end_at_rare_words(words: np.ndarray, weights: np.ndarray, least: int) -> None:
    """End each suffix, in place, before the first word that occurs there in too few suffixes.

    No phrase with such a word at that place is frequent, and sorting has far fewer different words to part.
    """
    ended = np.zeros(len(words), bool)
    for column in words.T[1:]:
        column[ended] = -1
        counts = np.bincount(column + 1, weights)
        ended = (column < 0) | (counts[column + 1] < least)
        column[ended] = -1


def count_phrases(suffixes: DataFrame, least: int, n_tasks: int, longest: int) -> DataFrame:
    """lang, phrase and n of all words and phrases that occur ``least`` times; the empty phrase counts all words."""
    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs: dict[str, int] = {}
        rows, weights, borders, dictionaries = [], [], [], []
        for batch in batches:
            if not batch.num_rows:
                continue
            lists = pc.split_pattern(batch.column(1), " ")
            coded = pc.list_flatten(lists).dictionary_encode()
            dictionaries.append(coded.dictionary)
            coded_langs = batch.column(0).dictionary_encode()
            lang_numbers = np.array([langs.setdefault(x, len(langs)) for x in coded_langs.dictionary.to_pylist()], np.int32)
            offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            block = np.full((batch.num_rows, longest + 1), -1, np.int32)
            block[:, 0] = lang_numbers[coded_langs.indices.to_numpy()]
            flat = coded.indices.to_numpy()
            for k in range(longest):
                has = np.flatnonzero(np.diff(offsets) - 1 > k)  # the last part is the empty one after the last space
                block[has, k + 1] = flat[offsets[has] + k]
            rows.append(block)
            weights.append(batch.column(2).to_numpy().copy())  # a view would keep the batch's text in memory
            for edge in (pc.min, pc.max):
                lang = edge(coded_langs.dictionary).as_py()
                borders.append((lang, edge(batch.column(1).filter(pc.equal(batch.column(0), lang))).as_py()))
        if not rows:
            return
        # Each batch has numbered its own words; one dictionary of all gives them common numbers.
        common = pa.chunked_array(dictionaries).combine_chunks().dictionary_encode()
        names, numbers = common.dictionary, common.indices.to_numpy()
        first = 0
        for block, dictionary in zip(rows, dictionaries):
            block[:, 1:] = np.append(numbers[first:first + len(dictionary)], np.int32(-1))[block[:, 1:]]
            first += len(dictionary)
        del common, numbers
        dictionaries.clear()
        words, counts = np.concatenate(rows), np.concatenate(weights)
        rows.clear()
        found = {}
        # What the first and the last suffix begin with may go on in another task, so any count of it matters.
        by_bytes = sorted(borders, key=lambda b: (b[0].encode(), b[1].encode()))
        for lang, suffix in (by_bytes[0], by_bytes[-1]):
            key = [langs[lang], *(pc.index(names, w).as_py() for w in suffix.split(" ")[:-1])]
            same = np.ones(len(words), bool)
            for depth, number in enumerate(key, start=1):
                same &= words[:, depth - 1] == number
                if depth > 1:
                    found[tuple(key[:depth])] = int(counts[same].sum())
        for number in langs.values():
            found[number,] = int(counts[words[:, 0] == number].sum())
        end_at_rare_words(words, counts, least)
        for row, depth, n in sort_suffixes(words, counts, least):
            if depth > 1:
                found[tuple(words[row, :depth].tolist())] = n
        lang_names = list(langs)
        used = np.unique([i for k in found for i in k[1:]]).astype(np.int64)
        texts = dict(zip(used.tolist(), names.take(pa.array(used)).to_pylist()))
        yield record_batch({"lang": pa.array([lang_names[k[0]] for k in found], pa.string()),
                            "phrase": pa.array([" ".join(texts[i] for i in k[1:]) for k in found], pa.string()),
                            "n": pa.array(found.values(), pa.int64())})
        return_memory()

    return suffixes.repartitionByRange(n_tasks, "lang", "suffix").mapInArrow(phrases, "lang string, phrase string, n long") \
        .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))


def _words(start: Column | int, n: Column | int) -> Column:
    return F.array_join(F.slice("words", F.lit(start), F.lit(n).cast("int")), " ")


def score_phrases(counts: DataFrame) -> DataFrame:
    """lang, phrase, a, l, r, n and score of each phrase of two words and more, at the cut that scores lowest.

    A phrase with count a, cut into parts with counts l and r, scores 1000 * a * n / (l * r), rounded down,
    where n is the number of words of the language: 1000 means as often as by chance. The decimals
    hold 38 digits, enough for counts up to 10^15.
    """
    totals = counts.where("phrase = ''").select("lang", "n")
    cuts = counts.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1) \
        .withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))) \
        .select("lang", "phrase", F.col("n").alias("a"), "k", _words(1, F.col("k")).alias("left"),
                _words(F.col("k") + 1, F.size("words")).alias("right"))
    parted = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"]) \
        .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]) \
        .join(totals, "lang")
    score = F.expr("(cast(a AS decimal(15)) * 1000 * cast(n AS decimal(16))) div (cast(l AS decimal(16)) * cast(r AS decimal(16)))")
    return parted.withColumn("score", score).groupBy("lang", "phrase", "a", "n") \
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")) \
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def find_collocations(frame: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = LEAST_COUNT,
                      longest: int = LONGEST_PHRASE, most: int = PHRASES_PER_LANG,
                      bytes_per_task: int = BYTES_PER_TASK) -> DataFrame:
    """The ``most`` strongest phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Phrases have 2 to ``longest`` words, don't cross punctuation or line breaks, and occur ``least`` times
    or more. One that never occurs outside a longer one is left out. Ties go to the more frequent phrase,
    then to the first in byte order. Null languages count as ``und``, null texts as empty; repeated rows
    count each time; a language without such phrases, and an empty table, give no rows.
    """
    texts = frame.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANG)).alias("lang"),
                         F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    phrases = written(count_phrases(cut_suffixes(texts, longest), least, 1 + n_bytes // bytes_per_task, longest), "phrase-counts")
    split = phrases.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 2)
    inner = split.select("lang", "n", F.explode(F.array(_words(1, F.size("words") - 1), _words(2, F.size("words")))).alias("phrase"))
    # A longer phrase is as frequent only if all phrases between are, so one more word is enough to look at.
    covered = inner.groupBy("lang", "phrase").agg(F.max("n").alias("n"))
    scored = score_phrases(phrases).join(
        covered.select("lang", "phrase", F.col("n").alias("a")), ["lang", "phrase", "a"], "left_anti")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most) \
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest phrases of all documents, by language."""
    return find_collocations(table(spark, sf_dir, "documents"))
