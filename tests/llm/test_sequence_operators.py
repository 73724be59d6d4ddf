"""Periodic runs, the conversation tree and text likelihoods against plain versions on small made-up rows."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentikit.llm import context_model, conversation_trie, periodic_runs


def runs_of(words, min_length):
    """(start, stop, period) of every run, by trying all periods."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(min_length, 2 * q):
                found.setdefault((start, i + q), q)  # multiples of a period come later
            i += 1
    return sorted(((a, b, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_those_of_all_periods():
    draw = random.Random(1)
    for _ in range(400):
        kinds, least = draw.choice([1, 2, 2, 3, 5]), draw.choice([2, 3, 5, 12])
        texts = [[draw.randrange(kinds) for _ in range(draw.choice([0, 1, 2, 5, 13, 30, 60]))] for _ in range(draw.randrange(5))]
        want, at = [], 0
        for text in texts:
            want += [(a + at, b + at, q) for a, b, q in runs_of(text, least)]
            at += len(text)
        got = periodic_runs.runs_of_texts(np.array([len(t) for t in texts], np.int64), np.array(sum(texts, []), np.int64), least)
        assert [tuple(r) for r in got.tolist()] == want


def test_long_repetitions_take_no_quadratic_time():
    runs = periodic_runs.runs_of_texts(np.array([300_000]), np.zeros(300_000, np.int64), 12)
    assert runs.tolist() == [[0, 300_000, 1]]


def test_collapsed_texts(spark):
    song = "la " * 20 + "end"
    rows = [(1, song, 7), (2, None, 7), (3, " \n ", 7), (3, " \n ", 7), (None, "one two\tthree  four", 7), (5, " x y" * 6 + " ünï", 7), (6, "a b " * 5, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = sorted(map(tuple, periodic_runs.collapse_runs(docs).drop("text").collect()), key=repr)
    assert found == sorted(
        [(1, 21, [(0, 20, 1)], "la end"), (2, 0, [], ""), (3, 0, [], ""), (3, 0, [], ""), (None, 4, [], "one two three four"), (5, 13, [(0, 12, 2)], "x y ünï"), (6, 10, [], "a b a b a b a b a b")],
        key=repr,
    )
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_conversation_tree(spark):
    # Made-up chat turns.
    hello, bye, ask = ("user", "héllo"), ("bot", "bye"), ("user", "why")
    talks = {1: [hello, bye], 2: [hello, bye], 3: [hello, ask], 4: [], 5: [hello], 6: [bye], 7: [hello, bye, ask]}
    rows = [(c, turns, "x") for c, turns in talks.items()] + [(8, None, "x"), (9, [(None, "why")], "x")]
    table = spark.createDataFrame(rows, "conv_id long, turns array<struct<role: string, text: string>>, node string").repartition(3)
    nodes, ends = conversation_trie.build_trie(table)
    got = {(r["conv_id"], r["depth"]): r for r in nodes.collect()}
    figures = {k: (r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"]) for k, r in got.items()}
    assert figures == {
        (1, 0): (None, 9, 3, 4, 4 * 6 + 2 * 3),
        (1, 1): (1, 5, 2, 2, 4 * 6 + 2 * 3),
        (1, 2): (1, 3, 1, 1, 2 * 3),
        (7, 3): (1, 1, 0, 1, 0),
        (3, 2): (1, 1, 0, 1, 0),
        (6, 1): (1, 1, 0, 1, 0),
        (9, 1): (1, 1, 0, 1, 0),
    }
    ending = defaultdict(list)
    for row in ends.orderBy("node", "conv_id").collect():
        ending[bytes(row["node"])] += row["conv_ids"]
    assert ending[bytes(got[1, 0]["node"])] == [4, 8] and ending[bytes(got[1, 2]["node"])] == [1, 2]
    assert conversation_trie.build_trie(table.limit(0))[0].count() == 0


def test_ends_of_a_common_conversation_span_rows(spark):
    n = 5000
    table = spark.range(n).select(F.col("id").alias("conv_id"), F.expr("array(struct('user' as role, 'hi' as text))").alias("turns"))
    ends = conversation_trie.build_trie(table)[1]
    assert ends.count() > 4
    want = F.sha2(F.lit(",".join(map(str, range(n)))), 256)
    assert [r[0] for r in conversation_trie.digest_ends(ends).select(F.col("ends_sha256") == want).collect()] == [True]


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "x"), (1, None, None, None), (1, 2, "a", "y"), (2, 0, "a", "z")]
    got = conversation_trie.gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in got.collect()} == {1: [("", ""), ("a", "y"), ("b", "x")], 2: [("a", "z")]}


class PlainModel:
    """Prediction by partial matching over dictionaries."""

    def __init__(self, texts, order):
        self.order = order
        strings = Counter()
        for data in texts:
            data = b"\n" * order + data + b"\n"
            strings.update(data[i - order : i + 1] for i in range(order, len(data)))
        self.follow = [defaultdict(Counter) for _ in range(order + 1)]
        for length in range(order, -1, -1):
            for string, n in strings.items():
                self.follow[length][string[:-1]][string[-1]] = n
            strings = Counter(s[1:] for s in strings)

    def chance(self, context, byte):
        share, out = 1.0, set()
        for length in range(self.order, -1, -1):
            known = self.follow[length].get(context[len(context) - length :])
            if known is None:
                continue
            rest = {b: n for b, n in known.items() if b not in out}
            if byte in rest:
                return share * (rest[byte] - 0.5) / sum(rest.values())
            if rest:
                share *= 0.5 * len(rest) / sum(rest.values())
            out = set(known)
        return share / (256 - len(out))


def lowered(text):
    """The words in A-Z lower-cased, with single spaces."""
    return b" ".join(w.lower() for w in (text or "").encode().split()).decode()


def test_text_likelihoods_equal_a_plain_model(spark):
    draw = random.Random(4)
    texts = [" ".join(draw.choice(["to", "tea", "Été", "ten", "a\x00b", "in"]) for _ in range(draw.randint(0, 30))) for _ in range(40)]
    texts += [None, "", "zebra  QUIZ\x0b日本", texts[0]]
    rows = [(i, t, i % 3 > 0, "x") for i, t in enumerate(texts)] + [(None, "to tea", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, key string").repartition(3)
    for order in (1, 3, 5):
        plain = {i: lowered(t) for i, t, _, _ in rows}
        learned = [plain[i].encode() for i, _, learn, _ in rows if learn]
        model, words = PlainModel(learned, order), Counter(w for t in learned for w in [*t.split(), None])
        total, kinds = sum(words.values()), len(words)
        got = {r["doc_id"]: r for r in context_model.score_texts(docs, F.col("learn"), order, slice_bytes=300).collect()}
        assert len(got) == len(rows)
        for i, text in plain.items():
            data = b"\n" * order + text.encode() + b"\n"
            score = sum(math.log10(model.chance(data[k - order : k], data[k])) for k in range(order, len(data)))
            counts = [words[w] for w in [*text.encode().split(), None]]
            base = sum(math.log10((c + 0.5) / (total + 0.5 * (kinds + 1))) for c in counts)
            assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(counts), sum(c > 0 for c in counts), total)
            assert got[i]["base_score"] == pytest.approx(base) and got[i]["score"] == pytest.approx(score, rel=1e-5)
    assert sum(model.chance(b"\n\n to", b) for b in range(256)) == pytest.approx(1)


def test_likelihood_without_anything_to_learn(spark):
    docs = spark.createDataFrame([(1, "ab"), (2, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in context_model.score_texts(docs, F.lit(False)).collect()}
    assert got[1]["score"] == pytest.approx(-3 * math.log10(256)) and got[2]["base_score"] == 0 and got[1]["n_known"] == 0
    assert context_model.score_texts(docs.limit(0), F.lit(True)).count() == 0
