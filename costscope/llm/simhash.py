"""Near-duplicate documents by SimHash fingerprints, searched with the pigeonring principle.

A fingerprint's 64 bits form a ring of segments. If two fingerprints differ in at most
``max_bits`` bits, some segment starts a chain in which the first one, two, three, ...
segments together never differ in more than their proportional share of those bits. The
first shares are so small that three segments early in the chain must be equal. These
equal segments are the keys of the search. Fingerprints that meet under a key are compared
along the chain, and a pair is dropped at the first length at which it exceeds its share;
the last length is the whole fingerprint.

Equal fingerprints are one class, so thousands of exact copies cost no more than one. A
class is linked to others by as few pairs as keep them connected, never by all pairs. A key
with very many fingerprints is split into blocks, and every two blocks meet in some task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costscope.llm.components import connected_components
from costscope.llm.frames import lookup_side, stored, without

SHINGLE_WORDS = 4
MAX_BITS = 4
EQUAL_SEGMENTS = 3
SEED = 42
CHUNK = 1 << 15
BLOCK = 4096


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's SimHash as a signed 64-bit number; 0 if it has no words.

    A bit is set if it is set in over half of the shingles' XXH64 values, repeats included.
    A text with fewer words than a shingle is one shingle. Words are parted by ASCII white
    space, and A-Z count as lower case.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    reach = min(shingle_words, len(words)) - 1
    starts, ends = starts[: len(words) - reach].tolist(), ends[reach:].tolist()
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), CHUNK):
        hashes = [xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in zip(starts[at : at + CHUNK], ends[at : at + CHUNK])]
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts)).view(">i8")[0])


class Ring:
    """The segments of a fingerprint, the chains' shares, and the keys that follow from them."""

    def __init__(self, max_bits: int = MAX_BITS):
        self.segments = n = max_bits + EQUAL_SEGMENTS
        edges = [64 * i // n for i in range(n + 1)]
        masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
        self.shares = [length * max_bits // n for length in range(1, n + 1)]
        #: The places in a chain of its first equal segments, for all ways to stay within the shares.
        early = {
            tuple(i for i, differs in enumerate(way) if not differs)[:EQUAL_SEGMENTS]
            for way in product((0, 1), repeat=n)
            if all(sum(way[: i + 1]) <= share for i, share in enumerate(self.shares))
        }
        self.keys = [
            (start, sum(masks[(start + i) % n] for i in places)) for start in range(n) for places in sorted(early)
        ]
        turns = [[masks[(start + i) % n] for i in range(n)] for start in range(n)]
        self.chains = np.array([np.bitwise_or.accumulate(np.array(turn, dtype=np.uint64)) for turn in turns])

    def within(self, start: int, one: np.uint64, others: np.ndarray) -> np.ndarray:
        """Places in ``others`` whose chain from segment ``start`` stays within every share."""
        left = np.arange(len(others))
        differ = others ^ one
        for mask, share in zip(self.chains[start], self.shares):
            left = left[np.bitwise_count(differ[left] & mask) <= share]
        return left

    def spanning_links(self, start: int, prints: np.ndarray, ids: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs of ids that connect what the chains from ``start`` connect, one fewer than there are ids at most."""
        prints = prints.view(np.uint64)
        todo = np.arange(len(prints))
        while len(todo):
            reached, todo = [todo[0]], todo[1:]
            while reached and len(todo):
                one = reached.pop()
                near = self.within(start, prints[one], prints[todo])
                for other in todo[near]:
                    yield int(ids[one]), int(ids[other])
                reached.extend(todo[near])
                todo = np.delete(todo, near)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) for each row of ``docs``."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: fingerprint(text, shingle_words), na_action=None).astype("int64")

    return docs.select("doc_id", compute("text").alias("fingerprint"))


def near_links(classes: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links (a, b) between the ids of ``classes`` (id, fingerprint) that join all near fingerprints.

    The fingerprints must be distinct. Two ids end up connected exactly if there is a way
    from one to the other over fingerprints that differ in at most ``max_bits`` bits each time.
    """
    ring = Ring(max_bits)
    keys = F.array(*[
        F.struct(F.lit(i).alias("key"), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("part"))
        for i, (_, mask) in enumerate(ring.keys)
    ])
    keyed = classes.select("id", "fingerprint", F.explode(keys).alias("k")).select("id", "fingerprint", "k.*")
    shared = lookup_side(keyed.groupBy("key", "part").agg(F.count("*").alias("n")).where("n > 1"))
    blocks = F.ceil(F.col("n") / block)
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    meetings = (
        keyed.join(shared, ["key", "part"])
        .select("key", "part", "id", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .groupBy("key", "part", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .agg(F.collect_list(F.struct("fingerprint", "id")).alias("met"))
    )

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def link(key: pd.Series, prints: pd.Series, ids: pd.Series) -> pd.Series:
        return pd.Series([
            [{"a": a, "b": b} for a, b in ring.spanning_links(ring.keys[k][0], p, i)] for k, p, i in zip(key, prints, ids)
        ])

    linked = meetings.select(F.explode(link("key", F.col("met.fingerprint"), F.col("met.id"))).alias("link"))
    return linked.select("link.*").distinct()


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over fingerprints that
    differ in at most ``max_bits`` bits each time. Texts without words, null ones included,
    have fingerprint 0 and are linked like others. Ids are integers; rows without an id
    share the component of an equal fingerprint, which is null if no such row has one.
    """
    prints = stored(fingerprints(docs, shingle_words))
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("id")))
    found = connected_components(near_links(classes.where("id IS NOT NULL"), max_bits))
    named = classes.join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs``, unchanged, without all but the smallest id of each near-duplicate group."""
    found = near_duplicates(docs, shingle_words, max_bits)
    return without(docs, found.where("doc_id <> component_id").select("doc_id").distinct())
