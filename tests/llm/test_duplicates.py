"""Line and document de-duplication and benchmark overlap against brute force on small rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from costscope.llm import decontamination, line_dedup, simhash
from costscope.llm.components import connected_components
from costscope.llm.frames import written
from tests.llm.rows import empty_documents, odd_documents, words


def edits(a: list[str], b: list[str]) -> int:
    """How many words to replace, add or leave out to make the lists equal."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def lines_kept(docs: dict[int, str]) -> dict[int, str]:
    """What line de-duplication should leave, by comparing every line with every earlier one."""
    lines = [(i, n, line) for i, text in sorted(docs.items()) for n, line in enumerate(text.split("\n"))]
    first: dict[tuple, int] = {}
    for at, (_, _, line) in enumerate(lines):
        first.setdefault(tuple(line.split()), at)
    near = {
        one for one, at in first.items()
        if any(before < at and edits(one, other) <= min(len(one), len(other)) // 5 for other, before in first.items())
    }
    kept: dict[int, list[str]] = {i: [] for i in docs}
    for at, (i, _, line) in enumerate(lines):
        found = tuple(line.split())
        if not found or (first[found] == at and found not in near):
            kept[i].append(line)
    return {i: "\n".join(text) for i, text in kept.items()}


def edited_line(rng: random.Random, lines: list[list[str]]) -> str:
    line = list(rng.choice(lines))
    for _ in range(rng.choice([0, 0, 1, 1, 2, 4, 6])):
        place = rng.randrange(len(line) + 1)
        line[place : place + rng.choice([0, 1])] = rng.choice([[], [rng.choice("abcdef")]])
    return rng.choice([" ", " ", "\t"]).join(line)


def test_line_dedup_equals_brute_force(spark):
    rng = random.Random(5)
    lines = [[rng.choice("abcdef") for _ in range(rng.choice([1, 3, 5, 8, 12, 20, 35]))] for _ in range(14)]
    docs = {i: "\n".join(edited_line(rng, lines) for _ in range(rng.randint(1, 5))) for i in range(60)}
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(frame, exact=True).collect()} == lines_kept(docs)


def test_line_dedup_finds_nearly_all_near_lines_and_no_others(spark):
    rng = random.Random(6)
    lines = [words(rng.choice([6, 12, 25, 60, 150]), seed).split() for seed in range(150)]
    docs = {}
    for i, line in enumerate(lines):
        docs[i], changed = " ".join(line), list(line)
        for _ in range(rng.randint(1, max(1, len(line) // 12))):
            place = rng.randrange(len(changed))
            changed[place : place + rng.choice([0, 1])] = rng.choice([[], [words(1, rng.randrange(1000))]])
        docs[1000 + i] = " ".join(changed)
    expected = lines_kept(docs)
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(frame).collect()}
    gone = {i for i in docs if not expected[i]}
    assert {i for i in docs if not found[i]} <= gone
    assert len(gone) > 100 and sum(not found[i] for i in gone) >= 0.9 * len(gone)


def test_long_lines_with_several_changed_words_go(spark):
    line = words(40, 7).split()
    changed = " ".join("other" if n % 6 == 0 else word for n, word in enumerate(line))
    docs = {1: " ".join(line), 2: f"{changed}\nnew"}
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    texts = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(frame).collect()}
    assert texts == {1: docs[1], 2: "new"}


@pytest.mark.parametrize("size, step", [(6, 5), (10, 5), (23, 5), (60, 5), (150, 5)])
def test_lines_changed_all_over_go(spark, size, step):
    docs = {}
    for seed in range(40):
        line = words(size, seed).split()
        docs[seed] = " ".join(line)
        docs[100 + seed] = " ".join(f"other{seed}" if n % step == step - 1 else word for n, word in enumerate(line))
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    texts = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(frame).collect()}
    assert texts == {i: text if i < 100 else "" for i, text in docs.items()}


@pytest.mark.parametrize("size", [114, 120, 234, 240, 480])
def test_long_lines_go_if_a_sixth_of_the_words_is_left_out(spark, size):
    docs = {}
    for seed in range(20):
        line = words(size, seed).split()
        docs[seed] = " ".join(word for n, word in enumerate(line) if n % 6)
        docs[100 + seed] = " ".join(line)
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    texts = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(frame).collect()}
    assert texts == {i: text if i < 100 else "" for i, text in docs.items()}


def test_lines_only_near_a_later_one_of_a_group_go(spark):
    line = words(60, 3).split()
    docs = {i: " ".join("other" if n < 8 * i else word for n, word in enumerate(line)) for i in range(5)}
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    texts = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(frame).collect()}
    assert texts == lines_kept(docs) == {0: docs[0], 1: "", 2: "", 3: "", 4: ""}


def test_shuffled_rows_leave_the_disk_once_written(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {name for name in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}
    before = shuffled()
    rows = written(spark.range(1000).selectExpr("id % 7 AS key").groupBy("key").count())
    assert not shuffled() - before
    assert rows.count() == 7


def test_pipeline_drops_lines_changed_all_over(spark):
    lines = [words(60, seed).split() for seed in range(40)]
    changed = [" ".join("other" if n % 5 == 4 else word for n, word in enumerate(line)) for line in lines]
    docs = [(i, " ".join(line)) for i, line in enumerate(lines)] + [(100 + i, line) for i, line in enumerate(changed)]
    left = corpus_pipeline.drop_repeated_lines(spark, spark.createDataFrame(docs, "doc_id long, text string"), "")
    assert {r.doc_id for r in left.where("text <> ''").collect()} == set(range(40))


def test_copies_of_short_lines_and_lines_without_spaces_go(spark):
    docs = {1: "中文没有空格\nshort line", 2: "中文没有空格\nlast", 3: "short\tline\n\nend"}
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    texts = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(frame).collect()}
    assert texts == {1: docs[1], 2: "last", 3: "\nend"}


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(8)
    prints = {rng.getrandbits(64) for _ in range(30)}
    for _ in range(300):
        flips = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        prints.add(rng.choice(sorted(prints)) ^ flips)
    prints = sorted(prints)
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= simhash.MAX_BITS and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    classes = spark.createDataFrame(signed, "id long, fingerprint long")
    for block in (simhash.BLOCK, 7):
        links = simhash.near_links(classes, block=block)
        found = {r.node: r.component for r in connected_components(links).collect()}
        assert [found.get(i, i) for i in range(len(prints))] == group


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 200).selectExpr("id AS a", "id - 1 AS b")
    assert {r.component for r in connected_components(chain).collect()} == {0}


def test_simhash_keeps_one_document_of_each_group(spark):
    text = words(4000, 1)
    near = f"{text} more"
    docs = spark.createDataFrame([(5, text), (3, near), (9, text.upper()), (4, words(400, 2))], "doc_id long, text string")
    assert {r.doc_id for r in simhash.keep_first(docs).collect()} == {3, 4}


def test_benchmark_passages_are_found_and_documents_removed(spark):
    passage, short = words(25, 3), "Tiny item"
    benchmark = spark.createDataFrame([(1, passage), (2, short), (3, None), (2, short)], "item_id long, text string")
    text = {
        1: f"{words(30, 4)}, {passage.upper().replace(' ', ' -- ')}! {words(5, 5)}",
        2: " ".join(passage.split()[:9]),
        3: "a tiny, item tiny item",
        4: words(50, 6),
        5: None,
    }
    docs = spark.createDataFrame(list(text.items()), "doc_id long, text string")
    for table_size in (decontamination.MAX_TABLE_WINDOWS, 3):
        rows = decontamination.find_contamination(docs, benchmark, table_size).collect()
        found = {r.doc_id: (r.n_words, r.hit_words, r.item_ids) for r in rows}
        assert found[1] == (60, list(range(30, 55)), [1])
        assert found[3] == (5, [1, 2, 3, 4], [2])
        assert found[2] == (9, [], []) and found[4] == (50, [], []) and found[5] == (0, [], [])
    assert {r.doc_id for r in decontamination.remove_contaminated(docs, benchmark).collect()} == {2, 4, 5}


@pytest.mark.parametrize("make", [odd_documents, empty_documents])
def test_odd_rows_keep_their_columns(spark, make):
    docs = make(spark)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    lines = line_dedup.drop_repeated_lines(docs)
    clean = decontamination.remove_contaminated(docs, benchmark)
    first = simhash.keep_first(docs)
    assert lines.schema == docs.schema and clean.schema == docs.schema and first.schema == docs.schema
    assert lines.count() == clean.count() == docs.count()
    # The texts without words are one group, and so are the two equal ones, one of which comes twice.
    assert first.count() == (7 if docs.count() else 0)
