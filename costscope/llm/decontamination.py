"""Finds and removes training documents that hold passages of a benchmark.

The benchmark's word windows are a set of bounded size, so each executor gets a hash table
of them and every document is scanned once, where it lies. The table is keyed by the
windows' words themselves: a hit is an equal passage, never just an equal hash. A benchmark
with more windows than one table may hold is taken in blocks, with one scan for each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costscope.llm.frames import without

WINDOW = 10
#: At about 150 bytes a window, a table stays under 150 MB.
MAX_TABLE_WINDOWS = 1_000_000

UPPER = [chr(c) for c in range(ord("A"), ord("Z") + 1)]
SEPARATORS = [chr(c) for c in range(0x80) if not chr(c).isalnum()]


def normalised(text: Column) -> Column:
    """The words of a text, one space apart: runs of digits, letters and non-ASCII characters, A-Z in lower case."""
    spaced = F.translate(text, "".join(UPPER + SEPARATORS), "".join(UPPER).lower() + " " * len(SEPARATORS))
    return F.trim(F.regexp_replace(F.coalesce(spaced, F.lit("")), " {2,}", " "))


def n_words(words: Column) -> Column:
    return F.when(words == "", 0).otherwise(F.size(F.split(words, " ")))


def word_windows(words: Column, length: int) -> Column:
    """Every window of ``length`` consecutive words of a normalised text, one for each first word.

    The pattern looks ahead for the window and then steps over one word.
    """
    return F.regexp_extract_all(words, F.lit(f"(?=([^ ]++(?: [^ ]++){{{length - 1}}}))[^ ]++ ?"), 1)


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """(window, length, item_ids): an item shorter than a window is one window of its own length."""
    items = benchmark.select("item_id", normalised(F.col("text")).alias("words")).where("words != ''")
    size = n_words(F.col("words"))
    windows = F.when(size < WINDOW, F.array("words")).otherwise(word_windows(F.col("words"), WINDOW))
    return (
        items.select("item_id", F.least(size, F.lit(WINDOW)).alias("length"), F.explode_outer(windows).alias("window"))
        .groupBy("window", "length")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, max_table_windows: int = MAX_TABLE_WINDOWS
) -> DataFrame:
    """(doc_id, n_words, hit_words, item_ids) for each document.

    ``hit_words`` are the places (from 0) of the words inside any benchmark window, in
    order, and ``item_ids`` the items those windows come from. A document without words,
    or with a null text, has no hits; so has every document if the benchmark is empty.
    Rows that share a ``doc_id`` are one document. Other columns are not used.
    """
    windows = benchmark_windows(benchmark)
    sizes = windows.groupBy("length").count().collect()
    lengths = sorted(row["length"] for row in sizes)
    blocks = max(1, -(-sum(row["count"] for row in sizes) // max_table_windows))
    words = docs.select("doc_id", normalised(F.col("text")).alias("words"))
    grams = F.concat(F.array().cast("array<string>"), *[word_windows(F.col("words"), n) for n in lengths])
    # An outer explode keeps a row for each document. A plain one would also build all windows
    # twice, since Spark puts a filter on their number in front of it.
    scanned = words.select(
        "doc_id", n_words(F.col("words")).alias("n_words"), F.posexplode_outer(grams).alias("place", "window")
    )

    def hits(block: int) -> DataFrame:
        table = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        return scanned.join(F.broadcast(table), "window", "left").where("length IS NOT NULL OR place IS NULL OR place = 0")

    # Windows of each length follow those of the lengths before it.
    start, first = F.lit(None).cast("int"), F.lit(0)
    for n in lengths:
        start = F.when(F.col("length") == n, F.col("place") - first).otherwise(start)
        first = first + F.greatest(F.col("n_words") - n + 1, F.lit(0))
    return (
        reduce(DataFrame.unionByName, [hits(block) for block in range(blocks)])
        .select("doc_id", "n_words", "item_ids", start.alias("start"), "length")
        .groupBy("doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            F.collect_set(F.when(F.col("start").isNotNull(), F.struct("start", "length"))).alias("hits"),
            F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"),
        )
        .select(
            "doc_id",
            "n_words",
            F.array_sort(
                F.array_distinct(
                    F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1)))
                )
            ).alias("hit_words"),
            "item_ids",
        )
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text holds no benchmark window."""
    return without(docs, find_contamination(docs, benchmark).where(F.size("hit_words") > 0).select("doc_id"))
