"""Tokens, pseudonyms, licence statements and web pages, on texts made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from costscope.llm import bpe, licenses, pseudonyms, web_text
from tests.llm.rows import empty_documents, odd_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_equal_the_tokenizers_library():
    ours, library = bpe.Vocabulary(bpe.read_definition(TOKENIZER)), Tokenizer.from_file(TOKENIZER)
    rng = random.Random(1)
    parts = [*"abcdehinorstTE \n\t'é中😀12.,!", "<|endoftext|>", "<|endof", "ing", " the", "aaaaaa", "\r\n", "́"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 40)))
        expected = library.encode(text, add_special_tokens=False).ids
        assert ours.encode(text) == expected
        assert ours.decode(expected) == library.decode(expected, skip_special_tokens=False)


def test_documents_decode_to_their_texts(spark):
    docs = odd_documents(spark)
    definition = bpe.read_definition(TOKENIZER)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = bpe.encode_documents(docs, definition).collect()
    assert len(rows) == docs.count() and all(r.decoded == texts[r.doc_id] for r in rows)
    assert bpe.encode_documents(empty_documents(spark), definition).count() == 0


def test_permutation_of_a_format_hits_every_value_once():
    permuter = pseudonyms.Permuter("key")
    for size in (2, 3, 10, 97, 1000):
        assert sorted(permuter.number(v, size, "k") for v in range(size)) == list(range(size))


@pytest.mark.parametrize(
    "value, kind",
    [
        ("4111 1111 1111 1111", "card"), ("203.0.113.7", "ip"), ("+1 (555) 555-0100", "phone"), ("2024-02-29", "date"),
        ("31.12.1999", "date"), ("jo.doe7@example.com", "email"), ("GB82WEST12345698765432", "iban"), ("078-05-1120", "ssn"),
        ("4111 1111 1111 1112", None), ("999.1.1.1", None), ("2023-02-30", None), ("DE89 3704 0044 0532 0130 00", "iban"),
        ("FR14 2004 1010 0505 0001 3M02 606", "iban"), ("NL91ABNA0417164300", "iban"), ("+14155552671", "phone"), ("+33 1 23 45 67 89", "phone"),
    ],
)
def test_pseudonyms_keep_the_format_and_stay_linked(value, kind):
    permuter = pseudonyms.Permuter("key")
    change = lambda k, v: pseudonyms.pseudonym(permuter, k, v)
    text, kinds = pseudonyms.replace_values(f"one {value}, two\n{value}", change)
    if kind is None:
        assert (text, kinds) == (f"one {value}, two\n{value}", [])
        return
    first, second = text.removeprefix("one ").split(", two\n")
    assert first == second != value and kinds == [kind, kind]
    # A pseudonym is a valid value again.
    assert pseudonyms.replace_values(first, change)[1] == [kind]


def test_values_beside_other_numbers_are_found():
    """Numbers made up for the test; the card number is a public example."""
    permuter = pseudonyms.Permuter("key")
    change = lambda k, v: pseudonyms.pseudonym(permuter, k, v)
    card = change("card", "4111 1111 1111 1111")
    for text in ("{} 12/27", "{} 123", "12 {}", "AB12 {}", "{} 12/27 and {}"):
        found, kinds = pseudonyms.replace_values(text.format(*["4111 1111 1111 1111"] * 2), change)
        assert found == text.format(card, card) and set(kinds) == {"card"}
    iban = change("iban", "GB82 WEST 1234 5698 7654 32")
    assert pseudonyms.replace_values("GB82 WEST 1234 5698 7654 32 OR CASH", change) == (f"{iban} OR CASH", ["iban"])
    assert pseudonyms.replace_values("555 123 4567 12345", change)[1] == ["phone"]


def test_licence_statements_and_suppression():
    n_words, phrases, found = licenses.scan("Code. Licensed under the Apache License, Version 2.0. See the MIT\nlicense! mit license")
    assert n_words == 15
    assert phrases == [{"label": "apache", "start": 4}, {"label": "mit", "start": 11}, {"label": "mit", "start": 13}]
    assert [(d["label"], d["score"]) for d in found] == [("apache-2.0", 0.95), ("mit-license", 0.8), ("mit-license", 0.6)]
    assert licenses.unsuppressed([(0, 9, 1, "in"), (0, 9, 2, "out"), (3, 12, 1, "over"), (4, 5, 1, "in")]) == [
        (0, 9, 2, "out"), (3, 12, 1, "over"),
    ]


@pytest.mark.parametrize(
    "text, label",
    [
        ("Licensed under CC BY-NC 4.0.", "cc-by-nc-4.0"), ("the GNU General Public License", "gpl"), ("Apache License", "apache"),
        ("This is GPLv3 code", "gpl-3.0"), ("LGPL-2.1-or-later", "lgpl-2.1"), ("released under MIT license", "mit-license"), ("Licensed under MIT", "mit-license"),
        ("Creative Commons Attribution-ShareAlike 3.0 Unported License", "cc-by-sa-3.0"),
        ("under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2", "gpl-2.0"),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "mit-license"),
        ("Redistribution and use in source and binary forms, with or without modification, are permitted", "bsd"),
        ("SPDX-License-Identifier: GPL-2.0-only", "gpl-2.0"), ("mit dem Apache nach Python 3.0", None),
    ],
)
def test_short_unversioned_and_full_licence_texts(text, label):
    assert [d["label"] for d in licenses.scan(text)[2]] == ([label] if label else [])


def test_scans_of_odd_rows(spark):
    docs = odd_documents(spark)
    assert licenses.scan_documents(docs).count() == pseudonyms.pseudonymise(docs, "key").count() == docs.count()
    assert licenses.scan_documents(empty_documents(spark)).count() == 0


PAGE = """<html><head><title>t</title></head><body><div class="top">Site</div><div class="menu"><a>{n}</a></div>
<div class="body"><h1>Title {n}</h1><p>First &amp; <b>bold</b>
 {n}<p>Second {n}<script>x("</p>")</script></div><div class="comments">Nice {n}</div><footer>(c)</footer></body></html>"""


def texts_of(spark, pages: list[str]) -> list[str]:
    rows = [(n, "http://a.example/x", page) for n, page in enumerate(pages)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    return [r.text for r in web_text.extract_pages(frame).orderBy("page_id").collect()]


def test_template_is_left_out_and_the_content_element_stays(spark):
    pages = [PAGE.format(n="abc" * n) for n in range(1, 6)]
    assert texts_of(spark, pages)[0] == "Title abc\nFirst & bold abc\nSecond abc"


def test_all_varying_parts_of_an_article_stay(spark):
    page = "<article><h1>Head {n}</h1><div class='lead'>Lead {n}</div><div class='body'><p>Long main text {n}<p>Read our terms</div></article>"
    assert texts_of(spark, [page.format(n=n) for n in range(3)])[1] == "Head 1\nLead 1\nLong main text 1"


def test_templates_come_from_all_pages_and_all_children(spark):
    many = "".join(f"<p>Part {n} of {{n}}" for n in range(80))
    rare = ["<div class='b'><p>Always here<p>Rare {n}</div>".format(n=n) for n in range(3)]
    pages = [f"<div class='a'>{many.format(n=n)}<p>Constant end</div>" for n in range(30)] + rare
    texts = texts_of(spark, pages)
    assert texts[0].split("\n") == [f"Part {n} of 0" for n in range(80)] and texts[30:] == ["Rare 0", "Rare 1", "Rare 2"]


def test_pages_of_all_kinds(spark):
    rows = [(n, "http://a.example/x", PAGE.format(n=f"n{'x' * n}")) for n in range(20)]
    rows += [(20, None, None), (21, "no url", ""), (22, "http://b.example", "<article>only <p>page"), (23, None, "plain")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in web_text.extract_pages(pages).collect()}
    assert texts[3] == "Title nxxx\nFirst & bold nxxx\nSecond nxxx"
    assert (texts[20], texts[21], texts[22], texts[23]) == ("", "", "only\npage", "plain")
    assert web_text.extract_pages(pages.limit(0)).count() == 0


def test_names_and_forms_around_the_article_do_not_drop_it():
    for start in ("<div class='content has-sidebar'>", "<div class='elementor-widget'>", "<form>", "<div class='widget'>"):
        for article in ("<p>The long main text</p>", "<article>Short</article>"):
            page = f"<body>{start}{article}</div></form><div class='share'>Share it</div>"
            assert web_text.extract(page) in ("The long main text", "Short")


def test_broken_and_very_deep_pages(spark):
    """Markup made up for the test, of kinds that hand-written pages have."""
    texts = {
        "<p>a<![foo bar]>b": "ab",
        "<![if IE]><p>a</p><![endif]>b": "a\nb",
        "<!--[if IE]><p>no</p><![endif]--><p>a</b></i>c": "ac",
        "<div>" * 20000 + "deep": "deep",
    }
    assert {page: web_text.extract(page) for page in texts} == texts
    deep = ["<div>" * 5000 + f"<p>{'text ' * n}" for n in range(1, 4)]
    assert texts_of(spark, deep)[1] == "text text"


def test_plain_numbers_keep_their_digits():
    permuter = pseudonyms.Permuter("secret")
    change = lambda kind, value: pseudonyms.pseudonym(permuter, kind, value)
    plain = [
        "20 000 000 people", "1 250 000 and 100.000.000", "ISBN 978-3-16-148410-0", "ISBN 978-0-306-40615-7", "9780306406157", "0-306-40615-2",
        "from 1999 2004 to 2024", "000-12-3456", "666-12-3456", "912-12-3456", "123-00-3456", "123-45-0000",
    ]
    for text in plain:
        assert pseudonyms.replace_values(text, change) == (text, [])
    for text in ("call 555-123-4567", "(030) 1234 5678", "030 1234 5678", "078-05-1120"):
        changed, kinds = pseudonyms.replace_values(text, change)
        assert changed != text and len(changed) == len(text) and len(kinds) == 1
    valid = [change("ssn", f"{area:03d}-45-6789") for area in range(1, 600)]
    assert len(set(valid)) == len(valid) and all(pseudonyms.SSN.fullmatch(v.replace("-", "")) for v in valid)
