"""Each operator on small made-up rows: against brute force, exact round trips, and odd values."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import (bpe, chat, fingerprints, language, line_dedup, mixing, near_texts,
                          near_vectors, ngram_model, quality)
from tidemark.session import checkpoint_root

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
SCHEMA = "doc_id long, text string, lang string, source string, score double, ids string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts():
    rnd = random.Random(4)
    words = ["".join(rnd.choices("abcdeé'", k=rnd.randint(1, 5))) for _ in range(60)]
    texts = [" ".join(rnd.choices(words, k=40)) for _ in range(25)]
    texts += [t.replace(t.split()[9], "X", 1) for t in texts[:8]] + texts[:4]
    return [*texts, None, "", " \n\t ", "one", "Two words", "12 !? \n\n 界", "long " * 30000]


@pytest.fixture(scope="module")
def docs(spark):
    """Null and repeated ids, null, blank and long texts, a repeated row, and clashing column names."""
    rows = [(k, t, "en", f"s{k % 3}", 1.0, "own") for k, t in enumerate(made_up_texts())]
    rows += [rows[0], (None, "no id", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).cache()


def lowered(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def reached(nodes, links):
    found = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


def test_token_ids_equal_the_tokenizer_and_decode_to_the_text(docs):
    import tiktoken

    ranks = bpe.read_ranks(RANKS)
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    got = sorted((r.doc_id is None, r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist(), r.decoded.decode())
                 for r in rows)
    want = sorted((r.doc_id is None, r.doc_id or 0, own.encode_ordinary(r.text or ""), r.text or "")
                  for r in docs.collect())
    assert got == want


def test_near_texts_match_brute_force(docs):
    rows = near_texts.near_duplicates(docs, shingle=3, percent=80).collect()
    sets = {}
    for r in docs.where("doc_id is not null").collect():
        w = lowered(r.text)
        sets[r.doc_id] = {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = reached(sets, links)
    assert links and len(rows) == docs.count()
    for r in rows:
        assert r.component_id == want.get(r.doc_id) and r.kept == (r.doc_id == r.component_id)
        assert r.doc_id is None or r.n_shingles == len(sets[r.doc_id])


def test_near_vectors_match_brute_force(spark):
    rnd = np.random.default_rng(1)
    base = rnd.normal(size=(60, 16))
    near = base[:40] + rnd.normal(size=(40, 16)) * 0.08
    vectors = [v.tolist() for v in [*base, *near, base[0], base[0] * 3]]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    rows = near_vectors.near_vectors(spark.createDataFrame(
        list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")).collect()
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    links = [(a, b) for a, b in zip(*np.nonzero(linked)) if a < b]
    want = reached(range(len(vectors + odd)), links)
    for r in rows:
        n = int(linked[r.vec_id].sum()) - 1 if r.vec_id < len(vectors) else 0
        assert (r.n_links, r.component_id) == (n, want[r.vec_id])


@pytest.mark.parametrize("dims", [2, 64])
def test_near_vectors_share_a_cap_among_a_million(dims):
    rnd = np.random.default_rng(5)
    a, other = rnd.normal(size=(2, 2000, dims))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    other -= (a * other).sum(axis=1, keepdims=True) * a
    b = 0.95 * a + (1 - 0.95 ** 2) ** 0.5 * other / np.linalg.norm(other, axis=1, keepdims=True)
    plan = near_vectors.cap_threshold(1_000_000, 0.95)
    missed = [not np.intersect1d(x, y).size for x, y in zip(near_vectors._caps(a, *plan), near_vectors._caps(b, *plan))]
    assert sum(missed) <= 2


def test_repeated_passages_stay_where_they_stand_first(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\n\nb\nc\nd\ny"), (3, "a\nb"), (4, None), (5, ""), (6, "b\nc\nd"),
            (1, "a\nb\nc\nd"), (None, "q\nr\ns"), (7, "z\nz\nz\nz")]
    got = line_dedup.remove_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'own' as lines_removed"))
    assert {(r.doc_id, r.text, r.lines_removed) for r in got.collect()} == {
        (1, "a\nb\nc\nd", 0), (2, "x\ny", 5), (3, "a\nb", 0), (4, None, 0), (5, "", 0), (6, "", 3),
        (None, "q\nr\ns", 0), (7, "z", 3)}
    assert got.count() == len(rows)


def test_fifty_repeated_words_go_wherever_lines_break(spark):
    rnd = random.Random(6)
    word = iter(f"w{rnd.random()}" for _ in range(5000))
    passage, short, own = [[next(word) for _ in range(n)] for n in (50, 49, 900)]
    texts = [own[:60] + passage + own[60:90] + short, own[100:130] + passage + own[130:160] + short,
             own[200:203] + passage, passage + short + own[300:302], own[400:460] + ["x"] * 120 + own[460:470],
             own[20:60] + passage[:30], passage]
    rows = [(k, " ".join(t[:20 + k]) + "\n" + " ".join(t[20 + k:])) for k, t in enumerate(texts)]
    seen, want = set(), {}
    for k, text in sorted(rows):
        words, cut = text.split(), set()
        for at in range(len(words) - 49):
            run = tuple(words[at:at + 50])
            if run in seen:
                cut |= set(range(at, at + 50))
            seen.add(run)
        want[k, len(words)] = [w for at, w in enumerate(words) if at not in cut]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(
        [(k, t, len(t.split())) for k, t in rows], "doc_id long, text string, n int")).collect()
    assert {(r.doc_id, r.n): r.text.split() for r in got} == want
    assert len(want[1, 159]) == 109 and len(want[4, 190]) == 71 and want[6, 50] == []


def test_passages_of_few_different_words_go_and_only_one_step_stays_stored(spark):
    rnd = random.Random(9)
    words = [f"u{k}" for k in range(12)]
    texts = [[rnd.choice(words) for _ in range(150)], ["u1"] * 170, ["u1", "u2"] * 90]
    texts += [texts[0][30:90] + texts[1][:49], texts[2][5:120] + texts[0][100:149] + texts[1][:60], texts[0]]
    seen, want = set(), {}
    for k, t in enumerate(texts):
        cut = set()
        for at in range(len(t) - 49):
            run = tuple(t[at:at + 50])
            if run in seen:
                cut |= set(range(at, at + 50))
            seen.add(run)
        want[k] = [w for at, w in enumerate(t) if at not in cut]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")

    def stored():
        return {d for d, _, files in os.walk(checkpoint_root(spark)) if any(f.endswith(".parquet") for f in files)}

    before = stored()
    cut = line_dedup.remove_repeated_lines(docs)
    assert {r.doc_id: r.text.split() for r in cut.collect()} == want
    assert len(stored() - before) == 1


def test_white_space_before_a_passage_and_clashing_columns(spark):
    rnd = random.Random(8)
    words = [f"v{rnd.random()}" for _ in range(50)]
    rows = [(1, "  " + " ".join(words) + " end"), (2, " \t" + " ".join(words) + " other"), (3, " " + " ".join(words[1:]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "1 as _doc", "2 as _id", "3 as _lines", "4 as _text", "5 as at")
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert [got[k].text for k in (1, 2, 3)] == [rows[0][1], "other", rows[2][1]]
    assert got[2][2:7] == (1, 2, 3, 4, 5)


def test_only_maximal_conversations_are_formatted(spark):
    # Made-up chats: 2 continues 1, 3 equals 2, 4 differs in its first turn.
    rows = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "bot", "yes"), (3, 0, "user", "hi"),
            (3, 1, "bot", "yes"), (4, 0, None, "hi"), (4, 1, "bot", None), (4, 1, "bot", None), (None, 0, "user", "x")]
    got = chat.format_conversations(spark.createDataFrame(
        rows, "conv_id long, turn int, role string, text string")).collect()
    assert {(r.conv_id, r.n_turns, r.text) for r in got} == {
        (2, 2, "<|user|>\nhi\n<|bot|>\nyes\n"), (4, 2, "<|unknown|>\nhi\n<|bot|>\n\n")}


def test_mix_reaches_targets_and_is_repeatable(spark):
    rows = [(k, "w " * (k % 7 + 1), ["a", "b", None][min(k % 5, 2)]) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mix_plan(docs).collect()
    total = sum(r.size for r in plan)
    taken, target = Counter(), {r.source: r.target for r in plan}
    for r in plan:
        taken[r.source] += r.size * r.copies
        assert 0 <= r.copies <= 2
    assert abs(sum(target.values()) - 1.5 * total) < 1
    assert all(abs(taken[s] - target[s]) <= 14 for s in target)
    again = {(r.doc_id, r.copies) for r in mixing.mix_plan(docs.repartition(5)).collect()}
    assert again == {(r.doc_id, r.copies) for r in plan}
    assert mixing.mix(docs).count() == sum(r.copies for r in plan)


def test_repeated_rows_count_each_time_in_the_mix(spark):
    docs = spark.createDataFrame([(k, "w w w", "a" if k < 20 else "b") for k in [*range(40), *range(20)]],
                                 "doc_id long, text string, source string")
    plan = mixing.mix_plan(docs).collect()
    # 120 words of a and 60 of b; 150 % of them, by weights 5 and 2.
    assert {(r.source, r.source_size, round(r.target, 6)) for r in plan} == {
        ("a", 120, round(270 * 5 / 7, 6)), ("b", 60, round(270 * 2 / 7, 6))}
    taken = Counter()
    for r in plan:
        taken[r.source] += r.size * r.rows * r.copies
    assert abs(taken["a"] - 270 * 5 / 7) <= 12 and abs(taken["b"] - 270 * 2 / 7) <= 12


def test_language_and_quality_learn_and_handle_odd_texts(spark, docs):
    train = spark.createDataFrame([(k, t, lang) for k in range(40) for t, lang in (
        ("the thing that is there and then", "en"), ("der die das und nicht ein", "de"))],
        "doc_id long, text string, lang string")
    found = language.predict_language(docs.withColumnRenamed("ids", "lang_pred"), language.learn_profiles(train))
    by_text = {r.text: r.lang_pred for r in found.collect()}
    assert by_text[None] == by_text[""] == "und" and found.count() == docs.count()
    got = language.predict_language(train, language.learn_profiles(train)).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.lang_score <= 1 for r in got)

    rnd = random.Random(2)
    rows = [(k, " ".join(rnd.choices(["good", "plain", "words"], k=20)) if k % 2 else "BUY!! " * rnd.randint(9, 30))
            for k in range(200)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = texts.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality")
    model = quality.fit_quality(texts, labels)
    assert all((r.quality_score >= quality.GOOD) == (r.doc_id % 2 == 1)
               for r in quality.score_quality(texts, model).collect())
    assert quality.score_quality(docs, model).count() == docs.count()
    assert quality.fit_quality(texts, labels.limit(0))(np.zeros((2, quality.N_STATISTICS))).tolist() == [1, 1]


def test_pair_model_matches_brute_force(docs):
    texts = [[*lowered(r.text), "</s>"] for r in docs.collect()]
    words = Counter(w for t in texts for w in t)
    pairs = Counter(p for t in texts for p in zip(["<s>", *t], t))
    seen, follows = Counter(), Counter(w for _, w in pairs)
    for (v, _), n in pairs.items():
        seen[v] += n

    def discounts(counts):
        n = Counter(counts)
        base = n[1] / (n[1] + 2 * n[2])
        found = [k - (k + 1) * base * n[k + 1] / n[k] if n[k] else 0.5 * k for k in (1, 2, 3)]
        return [0, *(min(max(d, 0.05), k - 0.001) for k, d in enumerate(found, 1))]

    d, e = discounts(pairs.values()), discounts(follows.values())
    unseen = sum(e[min(n, 3)] for n in follows.values()) / len(pairs) / (len(words) + 1)

    def lower(w):
        return (follows[w] - e[min(follows[w], 3)]) / len(pairs) + unseen

    def probability(v, w):
        if not seen[v]:
            return lower(w)
        left = sum(d[min(n, 3)] for (a, _), n in pairs.items() if a == v)
        return (pairs[v, w] - d[min(pairs[v, w], 3)] + left * lower(w)) / seen[v]

    assert sum(probability("one", w) for w in [*words, "never seen"]) == pytest.approx(1)
    model = ngram_model.train(docs)
    assert (model.tokens, model.vocabulary) == (sum(words.values()), len(words))
    for r in ngram_model.score(docs, model).collect():
        t = [*lowered(r.text), "</s>"]
        if len(t) < 100:
            assert r.n_tokens == r.n_known == len(t)
            assert r.pair_score == pytest.approx(sum(math.log10(probability(*p)) for p in zip(["<s>", *t], t)))


def test_fingerprints_and_edited_texts(spark, docs, scratch):
    ordered = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    ordered.write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, scratch).collect()}
    texts = [r.text or "" for r in ordered.orderBy("doc_id").collect()]
    equal = {}
    for k, text in enumerate(texts):
        half = len(text) // 2
        edited = text[:len(text) - half] + texts[(k + 1) % len(texts)][:half]
        assert rows[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[k].n_chars == len(text) and 0 <= rows[k].near_edited <= 1
        equal.setdefault(text, set()).add(rows[k].fingerprint)
    assert all(len(f) == 1 for f in equal.values())


def test_empty_tables(docs):
    none = docs.limit(0)
    ranks = bpe.read_ranks(RANKS)
    assert bpe.encode(none, ranks).count() == near_texts.near_duplicates(none).count() == 0
    assert line_dedup.remove_repeated_lines(none).count() == mixing.mix(none).count() == 0
    assert language.learn_profiles(none) == {}
    model = ngram_model.train(none)
    assert ngram_model.score(docs, model).where("n_known = 0").count() == docs.count()
