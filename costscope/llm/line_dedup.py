"""Drops lines that an earlier document, or the same one, already has, up to a fifth of their words.

Two lines are near if replacing, adding or leaving out at most one word in five makes them equal.
One change takes at most one word out of a line. So if two lines sort their words in one common
order, and ``n`` changes may part them, they share one of the first ``n + 1``. The order puts rare
words first, so few other lines have them.

Lines that share such a word are compared word by word if their lengths and signatures allow it.
Each line first meets only the earliest line under a few of its words. That settles most near
lines, also those of large groups; only the others meet all earlier lines.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costscope.llm.frames import lookup_side, written

WORDS_PER_EDIT = 5
#: White space beside spaces and line breaks: the other ASCII characters, and no-break, thin and ideographic spaces.
OTHER_SPACE = "\t\v\f\r\u00a0\u2009\u202f\u3000"
#: Words are counted in one of so many lines, and those found less often count as rare.
SAMPLED_LINES = 8
COMMON_IN_SAMPLE = 3
#: Slots of the table that tells how common a word is.
SLOTS = 1 << 16
#: Lines of so many words have a second signature, of so many times 64 bits.
MANY_WORDS = 100
MORE_BITS = 6
#: Lines of so many words meet by pairs of words.
LONG_LINE_WORDS = 200
#: Under so many of its rarest words, a line meets the earliest line first.
FIRST_KEYS = 3


def split_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, line) of every line that has a word, with one space between words."""
    # Most texts have no such character; looking for one is much faster than replacing it.
    odd = reduce(or_, (F.contains("text", F.lit(space)) for space in OTHER_SPACE))
    spaced = docs.select("doc_id", F.when(odd, F.translate("text", OTHER_SPACE, " " * len(OTHER_SPACE))).otherwise(F.col("text")).alias("text"))
    single = F.when(F.contains("text", F.lit("  ")), F.regexp_replace("text", "  +", " ")).otherwise(F.col("text"))
    lines = spaced.select("doc_id", F.posexplode(F.split(single, "\n")).alias("line_no", "line"))
    return lines.select("doc_id", "line_no", F.trim("line").alias("line")).where("line <> ''")


def commonness(lines: DataFrame) -> Column:
    """An array with a number for each slot of word hashes: how common its most common word is. Only speed depends on it."""
    sample = lines.where(F.pmod(F.xxhash64("line"), F.lit(SAMPLED_LINES)) == 0)
    words = sample.select(F.explode(F.split("line", " ")).alias("word")).groupBy(F.xxhash64("word").alias("word")).count()
    slots = words.where(F.col("count") >= COMMON_IN_SAMPLE).groupBy(F.col("word").bitwiseAND(SLOTS - 1).alias("slot"))
    found = {r.slot: r.level for r in slots.agg(F.floor(2 * F.log2(F.max("count"))).alias("level")).collect()}
    return F.split(F.lit(",".join(str(found.get(slot, 0)) for slot in range(SLOTS))), ",").cast("array<int>")


def rarest(items: str, n: str) -> str:
    """SQL for the first ``n`` different ones of ``items``, numbers that sort rare items first."""
    return f"slice(sort_array(array_distinct({items})), 1, {n})"


def keyed_lines(lines: DataFrame) -> DataFrame:
    """(line, size, keys, even, odd, more) of each of ``lines``: its place, number of words, keys and signature.

    The signature has a bit for each slot of words, set if an odd number of them is in the line, so one
    change turns at most two bits. Lines with many words have a second, longer one in ``more``. The longest
    ones share too many words by chance. Their keys are pairs of neighbouring words, of which one change
    takes two. Lines that may be near both kinds have both.
    """
    common = commonness(lines)
    hashed = F.transform(F.split("line", " "), lambda word: F.xxhash64(word))
    number = lambda h: F.shiftleft(F.get(common, h.bitwiseAND(SLOTS - 1).cast("int")).cast("long"), 42) + F.shiftrightunsigned(h, 22)
    words = lines.select(F.struct("doc_id", "line_no").alias("line"), F.transform(hashed, number).alias("words"))
    words = words.withColumn("size", F.size("words"))
    pair = "shiftleft(shiftright(word, 42) + shiftright(words[i + 1], 42), 42) + shiftrightunsigned(xxhash64(word, words[i + 1]), 22)"
    pairs = f"transform(slice(words, 1, size - 1), (word, i) -> {pair})"
    of_words = f"if(5 * size < 6 * {LONG_LINE_WORDS}, {rarest('words', f'int(size div {WORDS_PER_EDIT}) + 1')}, array())"
    of_pairs = f"if(size >= {LONG_LINE_WORDS}, {rarest(pairs, f'2 * int(size div {WORDS_PER_EDIT}) + 1')}, array())"
    bits = "aggregate(words, 0L, (bits, word) -> if({}, bits ^ shiftleft(1L, int(word & 63)), bits))"
    more = f"transform(sequence(0, {MORE_BITS - 1}), part -> {bits.format(f'shiftright(word, 7) % {MORE_BITS} = part')})"
    return words.select(
        "line",
        "size",
        F.expr(f"concat({of_words}, {of_pairs})").alias("keys"),
        F.expr(bits.format("word & 64 = 0")).alias("even"),
        F.expr(bits.format("word & 64 > 0")).alias("odd"),
        F.expr(f"if(size >= {MANY_WORDS}, {more}, null)").alias("more"),
    )


def coded(words: Column, seed: int) -> Column:
    """The words as a string with one character for each, so that string distance counts words."""
    code = lambda word: F.hex(F.xxhash64(F.lit(seed), word).bitwiseAND(F.lit(0x7FFF)) + 0x4000)
    return F.decode(F.unhex(F.array_join(F.transform(words, code), "")), "UTF-16BE")


def may_be_near() -> Column:
    """True if lengths and signatures of a line and an earlier one allow them to be near.

    A line that needs no earlier one any more has its size below zero, which allows no edits.
    """
    edits = f"(least(a.size, abs(b.size)) div {WORDS_PER_EDIT})"
    turned = "bit_count(a.even ^ b.even) + bit_count(a.odd ^ b.odd)"
    more = " + ".join(f"bit_count(a.more_{i} ^ b.more_{i})" for i in range(MORE_BITS))
    met = f"a.key = b.key AND b.line < a.line AND abs(a.size - abs(b.size)) <= {edits}"
    return F.expr(f"{met} AND {turned} <= 2 * {edits} AND coalesce({more}, 0) <= 2 * {edits}")


def near_pairs(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """(line) of the rows (line, earlier) of ``pairs`` that are near.

    Two words share a character once in 32768 times. Each line has two independent codes, and both must agree.
    """
    pairs = written(pairs.distinct())
    wanted = pairs.select(F.explode(F.array("line", "earlier")).alias("line")).distinct().select("line.*")
    words = F.split("line", " ")
    codes = written(
        lines.join(lookup_side(wanted), ["doc_id", "line_no"], "left_semi")
        .select(F.struct("doc_id", "line_no").alias("line"), F.size(words).alias("size"), coded(words, 1).alias("code_1"), coded(words, 2).alias("code_2"))
    )
    one, other = codes.alias("one"), codes.alias("other")
    edits = f"int(least(one.size, other.size) div {WORDS_PER_EDIT})"
    near = " AND ".join(f"levenshtein(one.{code}, other.{code}, {edits}) >= 0" for code in ("code_1", "code_2"))
    met = pairs.alias("met").join(one, F.expr("one.line = met.line")).join(other, F.expr("other.line = met.earlier"))
    return met.where(near).select("met.line").distinct()


def near_lines(lines: DataFrame, exact: bool) -> DataFrame:
    """(line) for the place of each of ``lines`` (doc_id, line_no, line) that is near an earlier one."""
    keyed = written(keyed_lines(lines))
    more = [F.get("more", F.lit(i)).alias(f"more_{i}") for i in range(MORE_BITS)]
    few = keyed.select(F.explode(F.slice("keys", 1, FIRST_KEYS)).alias("key"), "line", "size", "even", "odd", *more)
    earliest = few.groupBy("key").agg(F.min(F.struct(*few.columns[1:])).alias("first")).select("key", "first.*")
    met = few.alias("a").join(earliest.alias("b"), may_be_near())
    near = written(near_pairs(met.select("a.line", F.col("b.line").alias("earlier")), lines))
    if not exact:
        return near
    found = lookup_side(near.withColumn("found", F.lit(True)))
    size = F.when(F.col("found"), -F.col("size")).otherwise(F.col("size")).alias("size")
    # Both sides of the join are the same rows, so Spark shuffles them once.
    every = keyed.join(found, "line", "left").select(F.explode("keys").alias("key"), "line", size, "even", "odd", *more)
    met = every.alias("a").join(every.alias("b"), may_be_near())
    return near.union(near_pairs(met.select("a.line", F.col("b.line").alias("earlier")), lines))


def line_hashes() -> tuple[Column, Column]:
    """Two hashes that stand for a line; 128 bits tell all lines of a corpus apart."""
    return F.xxhash64("line").alias("hash_1"), F.xxhash64(F.lit(1), F.col("line")).alias("hash_2")


def has_words(text: Column, n: int) -> Column:
    """True if a text in which single spaces part words has at least ``n`` of them."""
    return F.substring_index(text, " ", n - 1) != text


def repeated_lines(docs: DataFrame, exact: bool) -> DataFrame:
    """(doc_id, dropped): the places of the lines to drop, from 0 and in order, of each document with any."""
    lines = split_lines(docs)
    places = written(lines.select("doc_id", "line_no", *line_hashes()))
    here = F.struct("doc_id", "line_no")
    copied = places.groupBy("hash_1", "hash_2").agg(F.count("*").alias("n"), F.min(here).alias("first")).where("n > 1")
    copies = written(places.join(lookup_side(copied), ["hash_1", "hash_2"]).where(here != F.col("first")).select("doc_id", "line_no"))
    # All copies but the first go, so only first ones are compared.
    compared = lines.where(has_words(F.col("line"), WORDS_PER_EDIT)).join(lookup_side(copies), ["doc_id", "line_no"], "left_anti")
    dropped = copies.union(near_lines(compared, exact).select("line.*"))
    return dropped.groupBy("doc_id").agg(F.array_sort(F.collect_set("line_no")).alias("dropped"))


def without_lines(text: Column, dropped: Column) -> Column:
    """``text`` without the lines at the places ``dropped``: the runs of lines between them, joined."""
    lines = F.split(text, "\n")
    start = lambda i: F.when(i == 0, 0).otherwise(F.get(dropped, i - 1) + 1)
    end = lambda i: F.coalesce(F.get(dropped, i), F.size(lines))
    runs = F.transform(F.sequence(F.lit(0), F.size(dropped)), lambda i: F.slice(lines, start(i) + 1, end(i) - start(i)))
    return F.array_join(F.flatten(runs), "\n")


def drop_repeated_lines(docs: DataFrame, exact: bool = True) -> DataFrame:
    """The rows of ``docs`` with the same columns, and without repeated lines in ``text``.

    Of lines with the same words the earliest stays, by ``doc_id`` and place. A line also goes if
    an earlier line is near it, whether or not that one stays: if the words to replace, add or
    leave out number at most a fifth of the shorter line's. Without ``exact``, lines only meet the
    earliest one under their rarest words, and a few such lines are missed. Lines without a word always stay. A text whose lines
    all go becomes empty, and a null text stays null. Rows that share a ``doc_id`` are one
    document; a row without an id keeps its lines and counts as earlier than the others.
    """
    found = lookup_side(repeated_lines(docs, exact), F.size("dropped")).alias("found")
    joined = docs.alias("docs").join(found, F.col("docs.doc_id") == F.col("found.doc_id"), "left")
    text, dropped = F.col("docs.text"), F.col("found.dropped")
    cleaned = F.when(dropped.isNull(), text).otherwise(without_lines(text, dropped)).alias("text")
    return joined.select(*[cleaned if c == "text" else F.col(f"docs.`{c}`") for c in docs.columns])
