"""Finds phrases whose words stand together more often than by chance, by prefix-free parsing.

Every text is cut at triggers: two neighbouring words whose hash says so. The cuts depend on the
words alone, so passages that recur, in copies or elsewhere, give equal chunks. Neighbouring chunks
overlap in their trigger. Equal chunks are counted first, and phrases are then counted once in each
distinct chunk, weighted by the chunk's frequency. A phrase belongs to the chunk in which it ends
after the overlap, so each occurrence counts once.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costscope.llm.frames import TEXTS_AT_ONCE, stored

MAX_WORDS = 3
MIN_COUNT = 10
SCORE_UNIT = 1_000_000
#: A phrase goes if a longer one around it has at least this share, in percent, of its occurrences.
ABSORBED_PERCENT = 50

#: A-Z to lower case, tabs to spaces, and everything that ends a piece to a full stop.
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz .........")
STOP = b"."
#: One in so many word pairs is a trigger, which makes it the usual number of words in a chunk.
CHUNK_WORDS = 64
CHARS_AT_ONCE = 8_000_000
#: Texts of so many characters share a block of phrases.
BLOCK_CHARS = 3_000_000
HASH_FACTOR = np.uint32(0x9E3779B1)


def chunks(text: bytes) -> Iterator[bytes]:
    """The chunks of a text, with single spaces between words, and a lone full stop between pieces.

    The first chunk starts with a full stop. Each other one starts with the two words of the
    trigger that ends the chunk before it.
    """
    tokens = [STOP, *text.translate(FOLDED).replace(STOP, b" . ").split()]
    hashes = np.fromiter(map(zlib.crc32, tokens), dtype=np.uint32, count=len(tokens))
    mixed = (hashes[:-1] * HASH_FACTOR) ^ hashes[1:]
    stop = hashes == zlib.crc32(STOP)
    triggers = np.flatnonzero((mixed * HASH_FACTOR >> np.uint32(8)) % CHUNK_WORDS == 0)
    start = 0
    for trigger in triggers[~stop[triggers] & ~stop[triggers + 1]].tolist():
        yield b" ".join(tokens[start : trigger + 2])
        start = trigger
    yield b" ".join(tokens[start:])


def count_in_chunks(chunks: list[bytes], times: list[int], blocks: int) -> Iterator[tuple[pa.Array, pa.Array, pa.Array]]:
    """(block, phrases, counts) of the phrases that end in the chunks' own words; those with a full stop are none.

    ``times`` says how often each chunk occurs. A block's phrases are in order, one a line.
    """
    sizes = np.array([chunk.count(b" ") + 1 for chunk in chunks])
    tokens = b" ".join(chunks).split(b" ")
    words = sorted(set(tokens))
    number = dict(zip(words, range(len(words))))
    codes = np.fromiter(map(number.__getitem__, tokens), dtype=np.int64, count=len(tokens))
    hashes = np.fromiter(map(zlib.crc32, words), dtype=np.uint32, count=len(words))
    weights = np.repeat(np.array(times, dtype=np.int64), sizes)
    a_word = codes != number.get(STOP, -1)
    starts = np.cumsum(sizes) - sizes
    overlap = starts[a_word[starts]]
    ends = a_word.copy()
    ends[overlap] = ends[overlap + 1] = False
    vocabulary = pa.array(words, pa.binary()).cast(pa.string())
    del tokens, words, number
    # Numbers for the phrases that end at each place, in their order: first words, then one word more each time.
    phrase, whole = codes, a_word
    for size in range(1, MAX_WORDS + 1):
        last = np.flatnonzero(whole)
        order = np.argsort(phrase[last])
        last = last[order]
        new = np.diff(phrase[last], prepend=-1) != 0
        phrase = np.zeros_like(codes)
        phrase[last] = np.cumsum(new)
        own = ends[last]
        counts = np.bincount(phrase[last[own]], weights=weights[last[own]], minlength=int(new.sum()) + 1)[1:].astype(np.int64)
        shown = np.flatnonzero(counts)
        columns = [codes[last[new][shown] - back] for back in range(size - 1, -1, -1)]
        block = np.zeros(len(shown), dtype=np.uint32)
        for column in columns:
            block = (block ^ hashes[column]) * HASH_FACTOR
        block = (block >> np.uint32(4)) % blocks
        order = np.argsort(block, kind="stable")
        edges = np.append(np.flatnonzero(np.diff(block[order].astype(np.int64), prepend=-1)), len(order))
        names = [vocabulary.take(pa.array(column[order])) for column in columns]
        joined = pc.binary_join_element_wise(*names, " ") if size > 1 else names[0]
        lists = lambda values: pa.ListArray.from_arrays(pa.array(edges, pa.int32()), values)
        yield pa.array(block[order][edges[:-1]], pa.int64()), pc.binary_join(lists(joined), "\n"), lists(pa.array(counts[shown][order]))
        # One word more, where the place before ends a phrase too.
        whole = a_word & np.append(False, whole[:-1])
        phrase = np.append(0, phrase[:-1]) * len(vocabulary) + codes


def count_phrases(docs: DataFrame) -> DataFrame:
    """(lang, phrase, n) of the phrases of up to ``MAX_WORDS`` words that occur at least ``MIN_COUNT`` times.

    An empty phrase stands for the number of all words of the language. Phrases travel in sorted blocks, which
    compress well. A block's size does not depend on the number of documents, and a frequent phrase
    comes once from each task.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    blocks = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_CHARS + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                langs, found = [], []
                for lang, text in zip(*(column.to_pylist() for column in batch.slice(start, TEXTS_AT_ONCE).columns)):
                    found += chunks(text)
                    langs += [lang] * (len(found) - len(langs))
                yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(found, pa.binary())], names=["lang", "chunk"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, tuple[list[bytes], list[int]]] = defaultdict(lambda: ([], []))
        size = 0

        def sent() -> Iterator[pa.RecordBatch]:
            while waiting:
                lang, (found, times) = waiting.popitem()
                for columns in count_in_chunks(found, times, blocks):
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(columns[0]), pa.string()), *columns], schema=sent_schema)

        for batch in batches:
            for lang, chunk, times in zip(*(column.to_pylist() for column in batch.columns)):
                waiting[lang][0].append(chunk)
                waiting[lang][1].append(times)
                size += len(chunk)
            if size > CHARS_AT_ONCE:
                yield from sent()
                size = 0
        yield from sent()

    def add_up(block: pa.Table) -> pa.Table:
        phrases = pc.list_flatten(pc.split_pattern(block.column("phrases"), "\n"))
        sent = pa.table({"phrase": phrases, "n": pc.list_flatten(block.column("counts"))})
        total = sent.group_by("phrase").aggregate([("n", "sum")]).rename_columns(["phrase", "n"])
        words = pc.sum(total.filter(pc.invert(pc.match_substring(total["phrase"], " ")))["n"]).as_py() or 0
        frequent = pa.concat_tables([total.filter(pc.greater_equal(total["n"], MIN_COUNT)), pa.table({"phrase": [""], "n": [words]})])
        return frequent.add_column(0, "lang", pa.array([block.column("lang")[0].as_py()] * len(frequent), pa.string()))

    sent_schema = pa.schema([("lang", pa.string()), ("block", pa.int64()), ("phrases", pa.string()), ("counts", pa.list_(pa.int64()))])
    dictionary = texts.mapInArrow(cut, "lang string, chunk binary").groupBy("lang", "chunk").count()
    sent_blocks = dictionary.mapInArrow(count, "lang string, block long, phrases string, counts array<long>")
    counted = sent_blocks.groupBy("lang", "block").applyInArrow(add_up, "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def scored(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) of each phrase of two words or more in ``phrases`` (lang, phrase, n).

    Cut in two, a phrase scores its squared count over the product of its parts' counts. Its weakest cut counts.
    """
    words = F.split("phrase", " ")
    cut = phrases.where(F.size(words) > 1).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    parts = cut.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("first"), part(F.col("k") + 1, F.size("words")).alias("rest"))
    left = phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    exact = F.expr(f"({SCORE_UNIT} * CAST(a AS DECIMAL(38, 0)) * a) DIV (CAST(l AS DECIMAL(38, 0)) * r)")
    weakest = F.min(F.struct(exact.alias("score"), "k", "l", "r")).alias("cut")
    return parts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def absorbed(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, around): for phrases inside longer ones, the count of the most frequent of these.

    A phrase two words longer is never more frequent than one between the two, so one word more is enough.
    """
    words = F.split("phrase", " ")
    inside = F.array(*[F.array_join(F.slice(words, start, F.size(words) - 1), " ") for start in (1, 2)])
    return phrases.where(F.size(words) > 2).select("lang", F.explode(inside).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("around"))


def mine_collocations(docs: DataFrame, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language in ``docs`` (lang, text).

    ``a``, ``l`` and ``r`` count the phrase and its two parts, ``n`` all words of the language. Equal scores
    rank by count and then by phrase. Repeated rows count repeatedly. A null text has no words, and documents without
    a language are one language, ``und``. Only A-Z are folded to lower case.
    """
    phrases = stored(count_phrases(docs))
    named = phrases.where("phrase <> ''")
    alone = scored(named).join(absorbed(named), ["lang", "phrase"], "left").where(f"around IS NULL OR 100 * around < {ABSORBED_PERCENT} * a")
    best = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each part of a language first, so that no task ranks all of its phrases.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    ahead = alone.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))).where(F.col("rank") <= top)
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    totals = phrases.where("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
