"""Texts cut in three on small made-up rows, against a version that follows the definition with a regular expression."""

import hashlib
import re

import numpy as np

from tidemark.llm import fill_in_middle

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = ["one", "  two words \n", "ein Wörtchen 界界  mehr\tund\r\n\r\n mehr ", " \n ", "", None, "x <P> y", "a<S", "<M", "<",
         "long é " * 20000, "w" * 9000 + " end", *(f"text {k} of a few words, é" for k in range(60))]


def by_definition(doc_id, text):
    """Units, form, characters of prefix and middle, and the text in the order of its form."""
    text = text or ""
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_by_the_definition_and_restored(spark):
    rows = [(k, t, "own") for k, t in enumerate(TEXTS * 4)] + [(1, "  two words \n", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    made = fill_in_middle.fill_in_middle(docs)
    got = made.withColumn("restored", fill_in_middle.restored(made["form"], made["text"])).collect()
    assert sorted(tuple(r)[:6] for r in got) == sorted((k, *by_definition(k, t)) for k, t, _ in rows)
    texts = {k: t or "" for k, t, _ in rows}
    assert all(r.restored == texts[r.doc_id] for r in got)
    assert {r.form for r in got} == {"plain", "spm", "psm"}


def test_shares_are_parameters_and_ids_may_be_null(spark):
    docs = spark.createDataFrame([(k, "some words to cut") for k in range(40)] + [(None, "a b"), (None, "c d")],
                                 "doc_id long, text string")
    made = fill_in_middle.fill_in_middle(docs, percent=100, suffix_first=0).collect()
    assert len(made) == 42 and {r.form for r in made} == {"psm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).collect() == []


def test_cuts_are_found_across_blocks():
    rnd = np.random.default_rng(3)
    ends = rnd.random(fill_in_middle.BLOCK * 7 + 11) < 0.01
    ends[fill_in_middle.BLOCK:3 * fill_in_middle.BLOCK] = False
    points = rnd.random(len(ends)) < 0.8
    finder = fill_in_middle.CutFinder(ends, points)
    for k, at in enumerate(np.flatnonzero(ends), 1):
        assert finder.after(k) == (at + 1, points[:at + 1].sum())
    assert finder.after(0) == (0, 0)
