"""Corpus operators against brute-force versions on small tables built here."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from sentikit.llm import decontamination, line_dedup, mixing, queries, quality, repeated_text, simhash, token_counts, token_files, toxicity, vector_search

DOCS = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def corpus():
    """Made-up documents: repeated passages, copies, nulls, empty and long texts, repeated rows."""
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 8))) for _ in range(300)]
    line = lambda n: " ".join(draw.choice(words) for _ in range(n))
    passages = [line(20) for _ in range(4)]
    rows = []
    for i in range(120):
        parts = [line(draw.randint(1, 12)) for _ in range(draw.randint(1, 9))]
        if i % 3 == 0:
            parts.insert(draw.randint(0, len(parts)), draw.choice(passages))
        rows.append((i, "\n".join(parts), f"s{i % 4}" if i % 7 else None))
    rows += [(200, rows[3][1], "s1"), (201, rows[3][1] + " x", "s1"), (202, "", "s2"), (203, None, "s2"), (None, rows[6][1], "s0")]
    rows += [(204, "A! b", "s0"), (205, line(9000), "s3"), (206, rows[9][1], "s0"), (206, rows[9][1], "s0")]
    return rows


def frame(spark, rows, schema=DOCS):
    return spark.createDataFrame(rows, schema).repartition(3)


def test_tokens_are_counted_like_the_tokenizer_does():
    draw = random.Random(3)
    for _ in range(60):  # whole-number scores give many ties
        pieces = {"".join(draw.choice("ab▁") for _ in range(draw.randint(1, 4))): -float(draw.randint(1, 4)) for _ in range(6)}
        reference = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces.items()], 0, False))
        reference.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace(prepend_scheme="always")])
        texts = [" ".join("".join(draw.choice("abc") for _ in range(draw.randint(1, 12))) for _ in range(4)) for _ in range(4)]
        assert token_counts.PieceCounter(pieces).count(texts)[1] == [len(reference.encode(t).ids) for t in texts]


def test_texts_encode_like_the_whole_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        config = file.read()
    texts = ["", None, "Don't STOP  the naïve², it's 3rd!!", "ΑΣ ﬁ İ 日本語　x\x1cy", "a<|endoftext|>b", "é é ß\xad\xa0 \x00\x01"]
    reference = Tokenizer.from_str(config)
    want = [reference.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(i, "<u4").tolist() for i in token_files.TextEncoder(config).encode(texts)] == want


def test_token_files_round_trip_and_single_access(spark, corpus, scratch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        config = file.read()
    token_files.write_token_files(frame(spark, corpus), f"{scratch}/tokens", config, end_id=2, segment_bytes=2000)
    rows = sorted(token_files.read_token_files(spark, f"{scratch}/tokens").collect(), key=lambda r: r["start"])
    ids = [r["doc_id"] for r in rows]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0)) and len(ids) == len(corpus)
    assert [r["start"] for r in rows] == np.cumsum([0] + [r["n_tokens"] for r in rows])[:-1].tolist()
    reference, texts = Tokenizer.from_str(config), {(i, t) for i, t, _ in corpus}
    got = {(r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in rows}
    assert got == {(i, (*reference.encode(t or "", add_special_tokens=False).ids, 2)) for i, t in texts}
    one = token_files.read_token_files(spark, f"{scratch}/tokens", [205]).collect()
    assert [r["doc_id"] for r in one] == [205]


def test_apportionment_follows_the_highest_quotients():
    votes, won = [53.0, 24.0, 24.0, 0.0, 7.0], [0] * 5
    for _ in range(17):
        best = max(range(5), key=lambda i: (votes[i] / (2 * won[i] + 1), -i))
        won[best] += 1
    assert mixing.apportion(votes, 17).tolist() == won
    assert mixing.apportion([5.0, 5.0], 9, [2, 3]).tolist() == [2, 3]
    assert mixing.target_sizes([10, 100, 100], [1, 1, 1], 210, 3).tolist() == [30, 90, 90]


def test_mix_meets_targets_and_repeats(spark, corpus):
    docs = frame(spark, corpus)
    rows = mixing.mix_sources(docs, block_words=8).collect()
    taken, targets = Counter(), {}
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
    assert all(abs(taken[s] - t) <= 16 for s, t in targets.items())
    again = mixing.mix_sources(docs, block_words=8).collect()
    assert Counter(map(tuple, rows)) == Counter(map(tuple, again))
    words = mixing.mixed_documents(docs, block_words=8).select(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0]
    assert words == sum(taken.values())


def test_repeated_bytes_equal_brute_force(spark, corpus):
    lowest = {}
    for doc_id, text, _ in sorted((r for r in corpus if r[0] is not None), key=lambda r: r[0]):
        data = (text or "").encode()
        for i in range(len(data) - 49):
            lowest.setdefault(data[i : i + 50], doc_id)
    want = Counter()
    for doc_id, text, _ in corpus:
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - 49 if doc_id is not None else 0):
            if lowest[data[i : i + 50]] < doc_id:
                gone.update(range(i, i + 50))
        want[doc_id, data, tuple(sorted(gone))] += 1
    rows = repeated_text.find_repeats(frame(spark, corpus), bucket_bytes=10_000).collect()
    got = Counter((r["doc_id"], bytes(r["data"]), tuple(i for s in r["spans"] for i in range(s["start"], s["stop"]))) for r in rows)
    assert got == want and any(g for _, _, g in got)


def test_repeated_line_runs_equal_brute_force(spark):
    draw = random.Random(8)
    rows = [(i, "\n".join(draw.choice("abc") for _ in range(draw.randint(1, 12)))) for i in range(40)] + [(50, None), (51, "")]
    for size in (1, 3, 5):
        seen, want = set(), {}
        for doc_id, text in rows:
            lines, gone = (text or "").split("\n"), set()
            for i in range(len(lines) - size + 1):
                run = tuple(lines[i : i + size])
                gone.update(range(i, i + size) if run in seen else ())
                seen.add(run)
            kept = "\n".join(line for i, line in enumerate(lines) if i not in gone)
            want[doc_id] = (None if text is None else kept, len(lines), sorted(gone))
        found = line_dedup.remove_repeated_runs(frame(spark, rows, "doc_id long, text string"), size).collect()
        assert {r["doc_id"]: (r["text"], r["n_lines"], r["removed_lines"]) for r in found} == want


def test_long_passages_of_few_lines_go_like_brute_force(spark):
    draw = random.Random(9)
    choices = ["", "a b", "c d e", "f  g\th i", "j k l m n o p q", "長い文章です"]  # 0, 2, 3, 4, 8 and 6 words
    count = dict(zip(choices, (0, 2, 3, 4, 8, 6)))
    rows = [(i, "\n".join(draw.choice(choices) for _ in range(draw.randint(1, 7)))) for i in range(60)]
    for size, words in ((1, 9), (3, 8), (5, 12)):
        seen, want = set(), {}
        for doc_id, text in rows:
            lines, gone = text.split("\n"), set()
            for i in range(len(lines)):
                for stop in range(i + 1, len(lines) + 1):
                    run = tuple(lines[i:stop])
                    if len(run) >= size or sum(map(count.get, run)) >= words:
                        gone.update(range(i, stop) if run in seen else ())
                        seen.add(run)
            want[doc_id] = sorted(gone)
        found = line_dedup.remove_repeated_runs(frame(spark, rows, "doc_id long, text string"), size, words).collect()
        assert {r["doc_id"]: r["removed_lines"] for r in found} == want


def test_copy_of_a_long_line_goes(spark, scratch):
    line = " ".join(f"word{i}" for i in range(60))
    rows = [(1, f"start\n{line}"), (2, line), (3, f"{line}\nend"), (4, "start"), (5, "start")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r["doc_id"]: (r["n_lines"], r["n_removed"]) for r in queries.repeated_lines(spark, str(scratch)).collect()}
    assert found == {1: (2, 0), 2: (1, 1), 3: (2, 1), 4: (1, 0), 5: (1, 0)}


def test_benchmark_spans_equal_brute_force_in_any_number_of_blocks(spark, corpus):
    items = [(1, corpus[0][1]), (2, corpus[3][1][:60]), (3, "a b"), (4, ""), (5, None), (None, corpus[5][1]), (1, corpus[8][1])]
    phrases = {}
    for item, text in items:
        words = decontamination.words_of(text)
        for i in range(max(1, len(words) - 4) if words else 0):
            phrases.setdefault(tuple(words[i : i + 5]), set()).update([str(item)] if item is not None else [])
    want = Counter()
    for doc_id, text, _ in corpus:
        words, hit, held = decontamination.words_of(text), set(), set()
        for size in {len(p) for p in phrases}:
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in phrases:
                    hit.update(range(i, i + size))
                    held |= phrases[tuple(words[i : i + size])]
        want[doc_id, len(words), tuple(sorted(hit)), tuple(sorted(held))] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (10, 1_000_000):
        rows = decontamination.find_benchmark_spans(frame(spark, corpus), benchmark, window=5, block_words=block).collect()
        got = Counter((r["doc_id"], r["n_words"], tuple(i for s in r["spans"] for i in range(s["start"], s["stop"])), tuple(r["items"])) for r in rows)
        assert got == want


def test_fingerprints_and_masks():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c", b"b c d")]
    assert simhash.fingerprint("A b\tc  D", 3) & (1 << 64) - 1 == hashes[0] & hashes[1]
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(" ", 3) == 0
    for i in range(64):
        for j in range(i):
            assert any(not m >> i & 1 and not m >> j & 1 for m in simhash.covering_masks(2))


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_close_fingerprints_are_linked(spark, distance):
    draw = random.Random(distance)
    base = [draw.getrandbits(64) for _ in range(12)]
    values = sorted({simhash.signed(b ^ sum(1 << draw.randrange(64) for _ in range(k)) & (1 << 64) - 1) for b in base for k in range(5)})
    parent = {v: v for v in values}

    def root(v):
        return v if parent[v] == v else root(parent[v])

    for a in values:
        for b in values:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= distance:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    links = simhash.close_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), distance)
    got = {r["node"]: r["root"] for r in simhash.connected_components(links).collect()}
    assert {v: got.get(v, v) for v in values} == {v: root(v) for v in values}


def test_one_of_each_group_stays(spark, corpus):
    kept = simhash.keep_one_of_each_group(frame(spark, corpus)).collect()
    ids = Counter(r["doc_id"] for r in kept)
    assert ids[3] == 1 and not ids[200] and not ids[206] and not ids[None] and ids[202] + ids[203] == 1


def test_vectors_match_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.standard_normal((300, 12)).round(3)
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(300, None), (301, [0.0] * 12), (302, [float("nan")] * 12), (303, [1.0]), (304, [None] * 12), (0, rows[0][1])]
    found = vector_search.nearest_neighbours(frame(spark, rows + odd, "vec_id long, embedding array<double>"), "vec_id % 20 = 0", k=5, probe_share=1.0).collect()
    hits = 0
    for query in range(0, 300, 20):
        scores = vectors @ vectors[query]
        want = [i for i in np.lexsort((np.arange(300), -scores.round(9))) if i != query][:5]
        got = [r["vec_id"] for r in sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])]
        assert len(got) == 5
        hits += len(set(got) & set(want))
    assert hits >= 0.9 * 5 * 15
    assert not vector_search.nearest_neighbours(frame(spark, odd[:2], "vec_id long, embedding array<double>"), "true").collect()


def test_group_names_do_not_carry_the_label():
    """Made-up texts in which one group is mentioned mostly in texts labelled 1."""
    texts = [{b"muslim", b"awful"}] * 40 + [{b"christian", b"lovely"}] * 40 + [{b"muslim", b"lovely"}] * 4
    labels = np.array([1.0] * 40 + [0.0] * 44)
    free, tied = (toxicity.fit_word_weights(texts, labels, swap_penalty=p)[1] for p in (0.0, 5.0))
    assert abs(tied[b"muslim"] - tied[b"christian"]) < 0.5 * abs(free[b"muslim"] - free[b"christian"])
    assert toxicity.fit_word_weights([], np.zeros(0))[1] == {}


def test_beginnings_of_group_names_do_not_carry_the_label():
    """Made-up texts in which one group is mentioned mostly in texts labelled 1."""
    toxic, neutral, mention = map(toxicity.distinct_terms, ("Muslims awful", "Christians lovely", "Muslims lovely"))
    texts, labels = [toxic] * 40 + [neutral] * 40 + [mention] * 4, np.array([1.0] * 40 + [0.0] * 44)
    free, tied = (toxicity.fit_word_weights(texts, labels, swap_penalty=p)[1] for p in (0.0, 5.0))
    change = lambda weights: abs(sum(weights[t] for t in mention) - sum(weights[t] for t in neutral))
    assert change(tied) < 0.1 * change(free)
    assert all(abs(tied[t]) < 0.1 * abs(free[t]) for t in (b"musli-", b"chris-"))


def test_swapped_names_take_their_beginnings_along():
    swapped = toxicity.counterfactuals(toxicity.distinct_terms("Muslims sing"))
    assert toxicity.distinct_terms("Christians sing") in swapped and len(swapped) == 5
    for text in ("muslims in muslin", "muslims and muslim"):
        assert all(b"musli-" in terms for terms in toxicity.counterfactuals(toxicity.distinct_terms(text)) if b"muslims" not in terms)
    few = {b"muslims", b"musli-"}
    assert all(b"musli-" in terms for terms in toxicity.counterfactuals(few, toxicity.shared_beginnings(few | {b"muslin"})))


def test_additive_model_learns_an_interaction():
    x = np.random.default_rng(2).random((3000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit_additive_model(x[:2000], y[:2000])
    assert ((model.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.9


def test_classifiers_hold_out_a_fifth(spark, data_root):
    rows = queries.quality_scores(spark, str(data_root / "sf0.01")).where("held_out").collect()
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(str(data_root / "sf0.01" / "labels.parquet")).collect()}
    known = [(r["predicted"], labels[r["doc_id"]]) for r in rows if labels.get(r["doc_id"]) is not None]
    assert sum(p == q for p, q in known) >= 0.9 * len(known)
    toxic = queries.toxicity_scores(spark, str(data_root / "odd")).collect()
    assert all(0 <= r["score"] <= 1 for r in toxic)


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert not quality.score_quality(docs, labels).collect() and not toxicity.score_toxicity(docs, labels).collect()
    assert not simhash.group_near_duplicates(docs).collect() and not repeated_text.find_repeats(docs).collect()
    assert not mixing.mix_sources(docs).collect() and not line_dedup.remove_repeated_runs(docs).collect()
    assert not queries.judge_contamination(docs, spark.createDataFrame([], "item_id long, text string")).collect()
    assert not queries.token_file_digest(docs).collect()
