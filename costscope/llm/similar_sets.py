"""Links documents whose sets of word shingles are similar, with a matrix of tokens and groups.

Similar documents are gathered in groups, and each group keeps the union of its sets. No set of a
group can have more in common with another set than the union has. So two groups are compared by
their unions first, and only those whose overlap suffices are opened and compared set by set.

Groups meet under tokens. If two sets are similar enough, they share a token among the first few
of either, in any order that is the same for both. Rare tokens come first here, so a passage
that many documents share brings few of them together.

Groups that meet under a token are first compared with one of them. That connects most of what is
similar. Only groups that hold different components after that are compared with each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costscope.llm.components import connected_components
from costscope.llm.frames import TEXTS_AT_ONCE, lookup_side, map_texts, stored

SHINGLE_WORDS = 5
#: Two sets are linked if their intersection has at least this share, in percent, of their union.
SIMILARITY = 80
#: Tokens are counted in so many slots to tell rare ones from frequent ones. Only speed depends on it.
RARITY_SLOTS = 1 << 20
#: Slots whose counts travel together.
SLOTS_AT_ONCE = 1 << 12
#: Usual bounds of a group.
GROUP_SETS = 64
GROUP_TOKENS = 1 << 20
#: Logarithm of how much larger one set of a group may be than another.
SIZE_STEP = 0.05
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct shingles.

    Words are parted by ASCII white space, and A-Z count as lower case. Fewer words than a shingle
    are one shingle; a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, dtype=np.int64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    size = min(shingle_words, len(words))
    last = len(words) - size + 1
    mixed = np.full(last, size, dtype=np.uint64)
    for place in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(32))) * FACTOR + hashes[place : place + last]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * FACTOR
    return np.unique((mixed ^ (mixed >> np.uint64(29))).view(np.int64))


def name_of(tokens: np.ndarray) -> int:
    """A 64-bit name for a set; equal sets have equal names."""
    return int.from_bytes(hashlib.blake2b(tokens.tobytes(), digest_size=8).digest(), "big", signed=True)


def slots(tokens: np.ndarray) -> np.ndarray:
    return tokens & (RARITY_SLOTS - 1)


def token_rarity(docs: DataFrame, shingle_words: int) -> np.ndarray:
    """For each slot, how frequent its tokens are in all documents, from 0 to 32767."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(RARITY_SLOTS, dtype=np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                sets = [shingle_set(text, shingle_words) for text in batch.column("text").slice(start, TEXTS_AT_ONCE).to_pylist()]
                np.add.at(counts, slots(np.concatenate(sets)), 1)
        if counts.any():
            # Short counts take less space, and are enough to tell frequent tokens.
            parts = np.minimum(counts, 32767).astype(np.int16).reshape(-1, SLOTS_AT_ONCE)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts))), pa.array(list(parts), pa.list_(pa.int16()))], names=["part", "counts"])

    def add(parts: pa.Table) -> pa.Table:
        total = np.concatenate([found.flatten().to_numpy() for found in parts.column("counts").chunks]).reshape(-1, SLOTS_AT_ONCE).sum(axis=0, dtype=np.int64)
        return pa.table({"part": parts.column("part").slice(0, 1), "counts": pa.array([total], pa.list_(pa.int64()))})

    tables = docs.select("text").mapInArrow(count, "part long, counts array<short>")
    found = tables.groupBy("part").applyInArrow(add, "part long, counts array<long>").toArrow()
    counts = np.zeros((RARITY_SLOTS // SLOTS_AT_ONCE, SLOTS_AT_ONCE), dtype=np.int64)
    for part, total in zip(found["part"].to_pylist(), found["counts"]):
        counts[part] = total.values.to_numpy()
    counts = counts.ravel()
    return np.minimum(16 * counts // max(1, int(counts.mean())), 32767)


def first_tokens(tokens: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """The tokens of which two similar sets share one at least, rare ones first, each as a key that keeps this order."""
    keys = (rarity[slots(tokens)] << 48) | ((tokens >> 16) & ((1 << 48) - 1))
    return np.sort(keys)[: len(tokens) - -(-SIMILARITY * len(tokens) // 100) + 1]


def summarise(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, set, size, keys) for each row of ``docs``: the set's name and size, and its first tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(token_rarity(docs, shingle_words))

    def prepare():
        def summary(text: str | None) -> tuple:
            tokens = shingle_set(text, shingle_words)
            return name_of(tokens), len(tokens), first_tokens(tokens, shared.value) if len(tokens) else []

        return summary

    return map_texts(docs, "set long, size long, keys array<long>", prepare)


def shared_keys(summaries: DataFrame) -> DataFrame:
    """(key, set, size, n) for each key that several sets in ``summaries`` have, and each of these sets.

    ``n`` tells how many documents have the key. The keys of all documents are shuffled once, both for finding the shared ones and for taking their rows.
    """
    dealt = summaries.select("set", "size", F.explode("keys").alias("key")).repartition("key")
    # Only with the same columns on both sides does Spark use the shuffled rows again; no size is negative.
    ends = dealt.groupBy("key").agg(F.min("set").alias("low"), F.max("set").alias("high"), F.max("size").alias("most"), F.count("*").alias("n"))
    return dealt.join(ends.where("low < high AND most > 0").select("key", "n"), "key").distinct()


def make_groups(keyed: DataFrame) -> DataFrame:
    """(set, group) of the sets in ``keyed`` (set, size, key, n), by the rough size of each and its key that most documents have.

    Similar sets mostly have the same ones. Sets are dealt over several groups where they are many or large.
    """
    leads = keyed.groupBy("set", "size").agg(F.max(F.struct("n", "key")).alias("most"))
    leads = leads.select("set", "size", F.col("most.key").alias("lead"), F.floor(F.log("size") / SIZE_STEP).alias("scale"))
    parts = F.ceil(F.greatest(F.count("*") / GROUP_SETS, F.sum("size") / GROUP_TOKENS))
    dealt = leads.join(leads.groupBy("lead", "scale").agg(parts.alias("parts")), ["lead", "scale"])
    return dealt.select("set", F.xxhash64("lead", "scale", F.pmod(F.xxhash64("set"), F.col("parts"))).alias("group"))


def qualifying(met: DataFrame, spans: DataFrame) -> DataFrame:
    """The distinct pairs in ``met`` (one, other, a row for each key that both have) that may hold similar sets.

    The fewer tokens two sets may have for themselves, the more of their first tokens must be the same.
    ``spans`` (group, least, most) tells the sizes of the sets in each group.
    """
    side = lambda name: spans.select(F.col("group").alias(name), F.col("least").alias(f"{name}_least"), F.col("most").alias(f"{name}_most"))
    counted = met.groupBy("one", "other").agg(F.count("*").alias("shared")).join(side("one"), "one").join(side("other"), "other")
    least, most = F.least("one_least", "other_least"), F.greatest("one_most", "other_most")
    needed = F.floor(SIMILARITY * (least + most) / (100 + SIMILARITY)) - F.ceil(SIMILARITY * most / 100)
    close = f"100 * one_most >= {SIMILARITY} * other_least AND 100 * other_most >= {SIMILARITY} * one_least"
    return counted.where(F.expr(close) & (F.col("shared") >= needed)).select("one", "other")


def group_record(sets: pa.Table) -> pa.Table:
    """One group: the union of its sets' tokens, and for each token a bit for every set that has it."""
    distinct = dict(zip(sets.column("set").to_pylist(), sets.column("tokens")))
    tokens = [found.values.to_numpy() for found in distinct.values()]
    sizes = np.array([len(found) for found in tokens])
    union, place = np.unique(np.concatenate(tokens), return_inverse=True)
    members = np.zeros((len(union), len(tokens)), dtype=bool)
    members[place, np.repeat(np.arange(len(tokens)), sizes)] = True
    return pa.table({
        "group": sets.column("group").slice(0, 1),
        "sets": pa.array([list(distinct)], pa.list_(pa.int64())),
        "sizes": pa.array([sizes], pa.list_(pa.int64())),
        "union": pa.array([union], pa.list_(pa.int64())),
        "members": pa.array([np.packbits(members, axis=1).tobytes()], pa.binary()),
    })


def store_groups(docs: DataFrame, members: DataFrame, shingle_words: int) -> DataFrame:
    """(group, sets, sizes, union, members) of each group in ``members`` (set, group, doc_id).

    Tokens are taken again from one document of each set, so those of other documents are never stored.
    """
    texts = docs.select("doc_id", "text").join(lookup_side(members), "doc_id").select("set", "group", "text")

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(start, TEXTS_AT_ONCE).to_pylist()
                made = [(row, shingle_set(row["text"], shingle_words)) for row in rows]
                # Rows that share an id may have other texts.
                own = [{"group": row["group"], "set": row["set"], "tokens": found} for row, found in made if name_of(found) == row["set"]]
                yield pa.RecordBatch.from_pylist(own, pa.schema([("group", pa.int64()), ("set", pa.int64()), ("tokens", pa.list_(pa.int64()))]))

    made = texts.mapInArrow(tokens, "group long, set long, tokens array<long>")
    return stored(made.groupBy("group").applyInArrow(group_record, "group long, sets array<long>, sizes array<long>, union array<long>, members binary"))


def links_between(one: dict, other: dict) -> list[tuple[int, int]]:
    """Links that connect what the similar sets of two groups connect, at most one for each set.

    Both groups are (sets, sizes, union, members) of a stored group.
    """
    _, here, there = np.intersect1d(one["union"], other["union"], assume_unique=True, return_indices=True)
    if 100 * len(here) < SIMILARITY * max(one["sizes"].min(), other["sizes"].min()):
        return []
    held = []
    for group, rows in ((one, here), (other, there)):
        bits = np.frombuffer(group["members"], dtype=np.uint8).reshape(len(group["union"]), -1)[rows]
        has = np.unpackbits(bits, axis=1, count=len(group["sets"]))
        opened = np.flatnonzero(100 * has.sum(axis=0, dtype=np.int64) >= SIMILARITY * group["sizes"])
        held.append((has[:, opened].astype(np.float32), group["sizes"][opened], group["sets"][opened]))
    (has_one, sizes_one, sets_one), (has_other, sizes_other, sets_other) = held
    if not len(sets_one) or not len(sets_other):
        return []
    common = (has_one.T @ has_other).astype(np.int64)
    similar = 100 * common >= SIMILARITY * (sizes_one[:, None] + sizes_other - common)
    none = len(sets_one)
    label, before = np.arange(none), None
    while before is None or (label != before).any():
        before = label
        reached = np.where(similar, label[:, None], none).min(axis=0)
        label = np.minimum(label, np.where(similar, reached, none).min(axis=1))
    names = [(a, sets_one[to]) for a, to in zip(sets_one, label)] + [(b, sets_one[to]) for b, to in zip(sets_other, reached) if to < none]
    return [(int(a), int(b)) for a, b in names if a != b]


def open_pairs(pairs: DataFrame, docs: DataFrame, members: DataFrame, shingle_words: int) -> DataFrame:
    """Links (a, b) between the sets of the pairs of groups in ``pairs`` (one, other)."""
    opened = pairs.select(F.explode(F.array("one", "other")).alias("group")).distinct()
    groups = store_groups(docs, members.join(opened, "group"), shingle_words)
    fields = ["sets", "sizes", "union", "members"]
    side = lambda name: groups.select(F.col("group").alias(name), *[F.col(field).alias(f"{name}_{field}") for field in fields])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i in range(batch.num_rows):
                row = lambda name: {f: (v := batch.column(f"{name}_{f}")[i]) and (v.as_py() if f == "members" else v.values.to_numpy()) for f in fields}
                found += links_between(row("one"), row("other"))
            yield pa.RecordBatch.from_arrays([pa.array([link[k] for link in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return pairs.join(side("one"), "one").join(side("other"), "other").drop("one", "other").mapInArrow(compare, "a long, b long")


def similar_links(docs: DataFrame, summaries: DataFrame, shingle_words: int) -> DataFrame:
    """Links (a, b) that connect all similar sets in ``summaries``, without most of those that add nothing."""
    named = summaries.where("doc_id IS NOT NULL AND size > 0")
    keyed = stored(shared_keys(named))
    one_document = named.groupBy("set").agg(F.min("doc_id").alias("doc_id"))
    members = stored(make_groups(keyed).join(one_document, "set"))
    placed = stored(keyed.drop("n").join(members.drop("doc_id"), "set"))
    spans = placed.groupBy("group").agg(F.min("size").alias("least"), F.max("size").alias("most"))

    # Shuffled by key once, for all that is done by key.
    cells = placed.select("key", "group").repartition("key")
    hubs = cells.groupBy("key").agg(F.min("group").alias("other"))
    with_hub = cells.distinct().withColumnRenamed("group", "one").join(hubs, "key").where("one <> other")
    with_itself = cells.groupBy("key", "group").count().where("count > 1").select(F.col("group").alias("one"), F.col("group").alias("other"))
    first = stored(qualifying(with_hub.select("one", "other").unionByName(with_itself), spans))
    links = stored(open_pairs(first, docs, members, shingle_words))

    found = connected_components(links).withColumnRenamed("node", "set")
    connected = placed.join(found, "set", "left").select("key", "group", F.coalesce("component", "set").alias("component")).repartition("key")
    parts = connected.groupBy("key", "group").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    apart = parts.groupBy("key").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low < high")
    parts = stored(parts.join(apart.select("key"), "key"))
    left = parts.alias("one").join(parts.alias("other"), F.expr("one.key = other.key AND one.group > other.group AND least(one.low, other.low) < greatest(one.high, other.high)"))
    met = left.select("one.key", F.col("one.group").alias("one"), F.col("other.group").alias("other"))
    second = stored(qualifying(met, spans).join(first, ["one", "other"], "left_anti"))
    return links.unionByName(open_pairs(second, docs, members, shingle_words))


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links. A text without words, or
    a null one, has no shingles and is linked with nothing, so it is its own component. Rows with one id are one
    document. A row without an id only belongs to the component of an equal text, or has none. Other
    columns are not used.
    """
    summaries = stored(summarise(docs, shingle_words))
    found = connected_components(stored(similar_links(docs, summaries, shingle_words))).withColumnRenamed("node", "set")
    named = summaries.select("doc_id", "set", "size")
    of_set = named.groupBy("set").agg(F.min("doc_id").alias("first")).join(found, "set", "left").withColumn("component", F.coalesce("component", "set"))
    lowest = of_set.groupBy("component").agg(F.min("first").alias("component_id"))
    component = of_set.join(lowest, "component").select("set", "component_id")
    linked = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return named.join(component, "set").select("doc_id", F.col("size").alias("n_shingles"), linked.alias("component_id"))
