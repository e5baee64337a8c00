"""Corpus operators against brute force on small built corpora, odd rows included."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from brokerstat.llm import (corpus, exact_dedup, mixing, packing, quality_classifier, quality_rules, simhash,
                            substring_dedup, token_counts, toxicity)
from brokerstat.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, row long"


def words(seed: int, n: int) -> str:
    pick = np.random.default_rng(seed).integers(0, 3000, n)
    return " ".join(f"w{i:x}" for i in pick)


@pytest.fixture(scope="module")
def texts() -> list:
    base = words(1, 120)
    passage = words(2, 60)
    return [base, base, base.replace("w1", "W1"), base + " end", None, "", " \t\n", "one", "two words",
            words(3, 80) + "\n" + passage, passage + " " + words(4, 90), words(5, 6000), "ab " * 300,
            "aaaaaaaaaaaaaaaaaaaa" * 30, "\n".join([words(6, 9)] * 8), "é ß 漢字 ñ " * 40, words(7, 70) + " ### $$ %%", base]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns ``kept`` and ``row`` clash with names that the operators use themselves."""
    rows = [(i, t, None if i == 3 else "en", None if i == 5 else "s", None, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def result(df, key="doc_id") -> dict:
    rows = df.collect()
    assert len({r[key] for r in rows}) == len(rows)
    return {r[key]: r for r in rows}


def test_exact_copies(docs, texts):
    got = result(exact_dedup.duplicate_groups(docs))
    groups = collections.defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    for i, t in enumerate(texts):
        group = groups[t or ""]
        assert got[i][1:] == (max(group), len(group), i == max(group), hashlib.sha256((t or "").encode()).hexdigest())
    assert exact_dedup.drop_copies(docs).columns == docs.columns


def test_chunks_join_to_the_text_and_survive_an_insertion():
    data = words(8, 20000).encode()
    parts = exact_dedup.chunks(data)
    assert b"".join(parts) == data and max(map(len, parts)) <= exact_dedup.MAX_CHUNK
    moved = exact_dedup.chunks(b"something new " + data)
    assert len(set(parts) & set(moved)) > 0.8 * len(parts)


def test_identifier_clashes_fall_back_to_digests(docs, monkeypatch):
    want = sorted(map(tuple, exact_dedup.duplicate_groups(docs).collect()), key=str)
    monkeypatch.setattr(exact_dedup, "identifiers_hold", lambda recipes: False)
    assert sorted(map(tuple, exact_dedup.duplicate_groups(docs).collect()), key=str) == want


@pytest.mark.parametrize("max_runs", [20_000, 1])
def test_repeated_passages(docs, texts, monkeypatch, max_runs):
    monkeypatch.setattr(substring_dedup, "MAX_RUNS", max_runs)
    n = substring_dedup.LENGTH
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i:i + n] for d in data for i in range(len(d) - n + 1))
    got = result(substring_dedup.without_repeats(docs))
    for i, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for at in range(len(d) - n + 1):
            if seen[d[at:at + n]] > 1:
                gone[at:at + n] = True
        kept = np.frombuffer(d, np.uint8)[~gone].tobytes()
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"], bytes(got[i]["kept"])) == (len(d), gone.sum(), spans, kept)


def test_one_passage_in_many_surroundings(spark, monkeypatch):
    """Every text holds the same 120 bytes; some share more of the text around them, on either side."""
    monkeypatch.setattr(substring_dedup, "MAX_RUNS", 3)
    n, common = substring_dedup.LENGTH, words(60, 40)[:120]
    rows = [words(61 + i % 5, 40)[-(60 + i):] + common + words(70 + i % 7, 40)[:90 + i] + words(80 + i, 30) for i in range(40)]
    seen = collections.Counter(t[i:i + n] for t in rows for i in range(len(t) - n + 1))
    got = result(substring_dedup.without_repeats(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")))
    removed = []
    for i, t in enumerate(rows):
        gone = np.zeros(len(t), bool)
        for at in range(len(t) - n + 1):
            if seen[t[at:at + n]] > 1:
                gone[at:at + n] = True
        removed.append(int(gone.sum()))
        assert bytes(got[i]["kept"]).decode() == "".join(c for c, g in zip(t, gone) if not g)
    assert 0 < sum(r > 0 for r in removed)


def test_repeated_passages_of_texts_that_share_an_id(spark):
    passage, alone = words(50, 100), words(51, 300)
    rows = [(1, passage + words(52, 90)), (1, alone), (2, words(53, 20) + passage)]
    got = substring_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    removed = {r["n_bytes"]: r["n_removed"] for r in got}
    assert len(got) == 3 and removed[len(alone)] == 0
    assert all(removed[len(t)] >= len(passage) for _, t in rows if t != alone)


def test_suffixes_are_sorted():
    random = np.random.default_rng(0)
    for letters, n in ((1, 500), (2, 700), (30, 900), (3, 1), (3, 2)):
        data = random.integers(0, letters, n).astype(np.uint8)
        text, order = data.tobytes(), substring_dedup.sorted_suffixes(data).tolist()
        assert sorted(order) == list(range(n))
        cut = [text[i:i + substring_dedup.LENGTH] for i in order]
        assert cut == sorted(cut)


def slow_fingerprint(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    tokens = [w for w in lowered.replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not tokens:
        return 0
    shingles = [" ".join(tokens[i:i + 3]) for i in range(max(1, len(tokens) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("block", [8192, 2])
def test_near_duplicates(docs, texts, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", block)
    prints = [slow_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    got = result(simhash.near_duplicate_groups(docs))
    assert [got[i][1:] for i in range(len(texts))] == [(f"{p:016x}", g) for p, g in zip(prints, group)]


def test_pigeonhole_finds_every_close_pair(spark):
    random = np.random.default_rng(4)
    centres = random.integers(0, 1 << 63, 60, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in random.choice(64, k, replace=False)) for k in (1, 2, 3, 3, 5, 6)]
    prints = np.unique(np.concatenate([centres, *[centres ^ np.uint64(f) for f in flips]]))
    group = np.arange(len(prints))
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 3
    for _ in range(20):
        group = np.array([group[row].min() for row in near])
    frame = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fp long")
    together = simhash.correlations(frame)
    for count, distances in ((2, [1, 1]), (3, [1, 0, 0]), (4, [0, 0, 0, 0]), (4, [1, 0, 0, -1])):
        rows = simhash.blocks_of(simhash.probes(frame, simhash.bit_groups(frame, count, together), distances))
        links = rows.repartition("part", "key", "pair").sortWithinPartitions("part", "key", "pair").mapInArrow(
            simhash.bucket_links, "a long, b long")
        roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
        found = collections.defaultdict(set)
        for p, g in zip(prints.view(np.int64).tolist(), group.tolist()):
            found[g].add(roots.get(p, p))
        assert all(len(r) == 1 for r in found.values()) and len({min(r) for r in found.values()}) == len(found)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (7, 7)], "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert roots == {**dict.fromkeys(range(41), 0), 90: 90, 91: 90}


def test_packing_keeps_every_id(docs, texts):
    from tokenizers import Tokenizer
    path = packing.tokenizer_path()
    plain = Tokenizer.from_file(path)
    rows = packing.pack(docs.unionByName(docs.where("doc_id = 11")), path).collect()
    want = []
    for i, t in [*enumerate(texts), (11, texts[11])]:
        ids = np.array(plain.encode(t or "", add_special_tokens=False).ids + [0], "<u4")
        want += [(i, k, k * 2048, len(part), zlib.crc32(part.tobytes()))
                 for k, part in enumerate(ids[at:at + 2048] for at in range(0, len(ids), 2048))]
    assert sorted(tuple(r)[:5] for r in rows) == sorted(want)
    filled = collections.defaultdict(int)
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 2048 and len(filled) <= sum(filled.values()) / 2048 + 2


def test_plans_place_every_length_once():
    random = np.random.default_rng(2)
    for lengths in ([2048] * 3, [1], [700] * 10, random.integers(1, 2049, 4000), random.integers(500, 900, 3000)):
        counts = dict(collections.Counter(map(int, lengths)))
        placed, shapes = collections.Counter(), packing.plan(counts)
        for shape, n in shapes:
            assert sum(shape) <= 2048 and n > 0
            placed.update({k: v * n for k, v in collections.Counter(shape).items()})
        assert placed == counts
    assert packing.plan({}) == []


def plain_counts(text: str) -> tuple:
    """The counts of a text, one character, line and window after the other."""
    found, word = [], ""
    for letter in text + " ":
        if letter in quality_rules.SPACES:
            found, word = found + [word] * bool(word), ""
        else:
            word += letter
    windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
    often = collections.Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [line for line in text.split("\n") if any(c not in quality_rules.SPACES for c in line)]
    again = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(found), sum(map(len, found)), sum(c in quality_rules.SYMBOLS for c in text), again, len(lines), len(repeated)


def test_quality_counts_match_plain_loops(texts):
    random = np.random.default_rng(11)
    drawn = ["".join(random.choice(list("ab# \n\t"), 60)) for _ in range(300)]
    for text in [t or "" for t in texts if len(t or "") < 20_000] + drawn:
        assert quality_rules.text_counts(text) == plain_counts(text)


def test_quality_counts():
    text = "a b c x\na b c x\n\n  \n# a|b $\n"
    assert quality_rules.text_counts(text) == (11, 13, 3, 1, 3, 8)
    assert quality_rules.text_counts("") == (0, 0, 0, 0, 0, 0)


def test_quality_thresholds_follow_the_group(spark):
    """In the source 'code' symbols are normal, in 'news' the same text stands out."""
    plain = [(i, words(i, 80), "en", "news") for i in range(300)]
    code = [(1000 + i, words(i, 80).replace(" ", " # "), "en", "code") for i in range(300)]
    odd = [(5000, words(900, 80).replace(" ", " # "), "en", "news"), (5001, None, None, None), (5002, "x " * 90, "en", "news")]
    got = result(quality_rules.quality_verdicts(spark.createDataFrame(plain + code + odd, "doc_id long, text string, lang string, source string")))
    assert all(r["kept"] for i, r in got.items() if i < 5000)
    assert not any(got[i]["kept"] for i in (5000, 5001, 5002)) and not got[5000]["base_failed"]


def test_small_sources_keep_their_own_style(spark):
    plain = [(i, words(i, 80), "en", "news") for i in range(600)]
    code = [(1000 + i, words(i, 80).replace(" ", " # "), "en", "code") for i in range(20)]
    few = [(2000 + i, words(i, 80), "en", "blog") for i in range(20)]
    odd = [(5000, words(900, 80).replace(" ", " # "), "en", "blog")]
    got = result(quality_rules.quality_verdicts(spark.createDataFrame(plain + code + few + odd, "doc_id long, text string, lang string, source string")))
    assert {i for i, r in got.items() if not r["kept"]} == {5000}


def labelled(spark, good, bad, label):
    rows = [(i, good(i) if i % 3 else bad(i), int(i % 3 > 0)) for i in range(900)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(5000, None)], "doc_id long, text string")
    return docs, spark.createDataFrame([(i, v) for i, _, v in rows] + [(6000, None)], f"doc_id long, {label} int")


@pytest.mark.parametrize("label, score", [("toxic", toxicity.toxicity_scores), ("quality", quality_classifier.quality_scores)])
def test_classifiers_on_held_out_rows(spark, label, score):
    docs, labels = labelled(spark, lambda i: words(i, 60) + " nasty thing", lambda i: " ".join(["%%%", words(i, 3)] * 12), label)
    got = result(score(docs, labels))
    held = [i for i in range(900) if got[i]["held_out"]]
    assert 100 < len(held) < 400 and len(got) == 901
    assert np.mean([got[i]["predicted"] == int(i % 3 > 0) for i in held]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in got.values())
    nothing = result(score(docs, labels.limit(0)))
    assert {r["score"] for r in nothing.values()} == {0.5}


@pytest.mark.parametrize("label, score", [("toxic", toxicity.toxicity_scores), ("quality", quality_classifier.quality_scores)])
def test_classifiers_score_texts_with_long_words(spark, label, score):
    docs, labels = labelled(spark, lambda i: words(i, 20) + " " + "x" * 64, lambda i: words(i, 20) + " " + "漢" * 3333 + "y", label)
    got = result(score(docs, labels))
    assert len(got) == 901 and all(0 <= r["score"] <= 1 for r in got.values())


def test_token_counts_match_a_plain_search(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    scores = token_counts.prefix_counts(path).scores

    def count(word):
        text = token_counts.WORD_MARK + word
        best = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            size = len(text[end - 1].encode())
            options = [(best[end - 1][0] + token_counts.BYTE_SCORE * size, best[end - 1][1] + size)]
            options += [(best[s][0] + scores[text[s:end]], best[s][1] + 1) for s in range(end) if text[s:end] in scores]
            best.append(max(options, key=lambda o: o[0]))
        return best[-1][1]

    got = result(token_counts.token_counts(docs, path))
    known = {w: count(w) for t in texts for w in (t or "").split()}
    for i, t in enumerate(texts):
        assert got[i][1:] == (len((t or "").split()), sum(known[w] for w in (t or "").split()))


def test_mixing_reaches_its_targets(spark):
    rows = [(i, "x" * 100, "big" if i % 10 else "small") for i in range(20_000)] + [(99_999, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    targets = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double")
    columns = ["doc.*", "copy", "place"]
    mixed = mixing.replicated(docs, targets).select(*columns).collect()
    counts = collections.Counter(r["source"] for r in mixed)
    assert abs(counts["small"] / counts["big"] - 1) < 0.05 and abs(len(mixed) - 20_000) < 600
    assert [r["place"] for r in mixed] == sorted(r["place"] for r in mixed)
    copies = collections.Counter(r["doc_id"] for r in mixed if r["source"] == "small")
    assert max(copies.values()) > 8 and all(r["copy"] < copies[r["doc_id"]] for r in mixed if r["source"] == "small")
    # Salted instead of broadcast, the mix is the same.
    kept, mixing.BROADCAST_SOURCES = mixing.BROADCAST_SOURCES, 0
    try:
        assert mixing.replicated(docs, targets).select(*columns).collect() == mixed
    finally:
        mixing.BROADCAST_SOURCES = kept


def test_mixing_draws_for_each_text_without_an_id(spark):
    rows = [(None, f"text {i:05}", "nameless") for i in range(4000)] + [(i, f"text {i:05}", "named") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    targets = spark.createDataFrame([("nameless", 1.0), ("named", 3.0)], "source string, weight double")
    mixed = mixing.replicated(docs, targets).where("doc.source = 'nameless'").collect()
    assert abs(len(mixed) - 2000) < 200 and len({r["place"] for r in mixed}) == len(mixed)


def test_mixing_inverts_the_poisson_distribution(spark):
    """Every document's copies against a search through the distribution at its own draw."""
    rows = [(i, "x" * (1 + i % 9), f"s{i % 3}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    targets = spark.createDataFrame([("s0", 1.0), ("s1", 2.0), ("s2", 6.0)], "source string, weight double")
    sizes = collections.Counter()
    for _, text, source in rows:
        sizes[source] += len(text)
    rates = {s: w / 9 * sum(sizes.values()) / sizes[s] for s, w in (("s0", 1), ("s1", 2), ("s2", 6))}
    draws = {r[0]: r[1] for r in docs.select("doc_id", mixing.uniform(F.col("doc_id"), mixing.SEED)).collect()}
    expected = {}
    for i, _, source in rows:
        copies, chance = 0, math.exp(-rates[source])
        total = chance
        while total <= draws[i]:
            copies += 1
            chance *= rates[source] / copies
            total += chance
        expected[i] = copies
    got = collections.Counter(r["doc"]["doc_id"] for r in mixing.replicated(docs, targets).collect())
    assert got == collections.Counter(expected) and max(expected.values()) > 2


def test_ftrl_matches_plain_loops():
    """The sparse learner against one that goes over coordinates one by one."""
    random = np.random.default_rng(2)
    examples = [(np.unique(random.integers(0, 40, 12)).astype(np.int32), int(random.integers(0, 2))) for _ in range(400)]
    batch = pa.RecordBatch.from_arrays([pa.array([e[0] for e in examples], pa.list_(pa.int32())), pa.array([e[1] for e in examples])],
                                       ["places", "label"])
    z, n = collections.defaultdict(float), collections.defaultdict(float)

    def weight(i):
        if abs(z[i]) <= toxicity.L1:
            return 0.0
        return -(z[i] - math.copysign(toxicity.L1, z[i])) / ((toxicity.BETA + math.sqrt(n[i])) / toxicity.ALPHA + toxicity.L2)

    for places, label in examples:
        weights = {int(i): weight(int(i)) for i in places}
        gradient = 1 / (1 + math.exp(-sum(weights.values()))) - label
        for i, w in weights.items():
            step = (math.sqrt(n[i] + gradient ** 2) - math.sqrt(n[i])) / toxicity.ALPHA
            z[i] += gradient - step * w
            n[i] += gradient ** 2
    expected = {i: weight(i) for i in sorted(z) if weight(i)}
    got = dict(zip(*[c.to_pylist() for c in next(toxicity.fit(iter([batch]))).columns]))
    assert got.keys() == expected.keys() and got == pytest.approx(expected, rel=1e-5) and got


def test_poisson_steps():
    assert mixing.poisson_steps(0.0).tolist() == [1.0]
    for mean in (0.3, 4.0, 2000.0):
        steps = mixing.poisson_steps(mean)
        assert abs(steps[-1] - 1) < 1e-9 and abs((1 - steps).sum() - mean) < 1e-6 * max(mean, 1)


OWN = ["u", "rate", "copy", "copies", "place", "label", "steps", "doc", "draw", "size", "fp", "n", "tokens"]


def test_own_columns_keep_their_values(spark):
    """Columns named like those that operators make for themselves."""
    rows = [(i, words(i // 2, 70) + (" nasty" if i % 3 else " %%% # #"), "en", f"s{i % 2}", *[f"{c}{i}" for c in OWN]) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in OWN))
    for stage in (quality_rules.keep_good, exact_dedup.drop_copies, simhash.keep_one_per_group, mixing.mix):
        made = stage(docs)
        assert made.columns == docs.columns
        assert {tuple(r) for r in made.collect()} <= set(rows)
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(80)], "doc_id long, toxic int, quality int")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    for made in (toxicity.toxicity_scores(docs, labels), quality_classifier.quality_scores(docs, labels), packing.pack(docs, packing.tokenizer_path()),
                 substring_dedup.without_repeats(docs), token_counts.token_counts(docs, vocabulary), quality_rules.quality_verdicts(docs)):
        assert {r["doc_id"] for r in made.select("doc_id").collect()} == set(range(80))


def test_many_dropped_rows_are_joined_instead_of_sent(spark, docs, monkeypatch):
    sent = sorted(map(tuple, exact_dedup.drop_copies(docs).collect()), key=str)
    monkeypatch.setattr(corpus, "SENT_ROWS", 0)
    assert sorted(map(tuple, exact_dedup.drop_copies(docs).collect()), key=str) == sent


def test_a_text_of_many_rows_is_split_over_tasks(spark):
    """A third of the rows share a text, so also a fingerprint."""
    rows = spark.range(60_000).selectExpr("id as doc_id", "if(id % 3 = 0, 'the same words again', concat('w', id, ' x', id * 7, ' y', id)) as text")
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for made, group in ((exact_dedup.duplicate_groups(rows), "keep_id"), (simhash.near_duplicate_groups(rows), "component_id")):
            largest = collections.Counter(r[group] for r in made.collect()).most_common(1)[0][1]
            assert largest >= 20_000 and "skew=true" in made._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_a_very_long_word_keeps_no_memory(texts):
    counts = token_counts.prefix_counts(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    word = "base64AAAzZ9/" * 16  # longer than a word with nodes of its own
    nodes = len(counts.score)
    alone = counts[word]
    assert len(counts.score) == nodes and word not in counts
    short, token_counts.LONGEST_SHARED = token_counts.LONGEST_SHARED, 10_000
    try:
        assert counts[word] == alone
    finally:
        token_counts.LONGEST_SHARED = short


def test_empty_tables(spark, docs):
    none, path = docs.limit(0), packing.tokenizer_path()
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for made in (exact_dedup.duplicate_groups(none), substring_dedup.without_repeats(none), simhash.near_duplicate_groups(none),
                 packing.pack(none, path), quality_rules.quality_verdicts(none), mixing.mix(none),
                 toxicity.toxicity_scores(none, labels), quality_classifier.quality_scores(none, labels)):
        assert made.count() == 0


def test_filtering_stages_choose_rows_when_ids_are_null_or_repeat(spark):
    long_text = " ".join(f"word{i} stands beside{i}" for i in range(60))
    other = " ".join(f"another{i} tale{i} told" for i in range(60))
    docs = spark.createDataFrame(
        [(1, "en", "web", long_text, 7), (1, "en", "web", long_text, 7), (None, "en", None, other, 8),
         (None, "en", None, other, 8), (2, None, "web", None, 9), (3, "en", "web", "", 9)],
        "doc_id long, lang string, source string, text string, row int")
    for stage in (exact_dedup.drop_copies, simhash.keep_one_per_group):
        kept = stage(docs)
        assert kept.columns == docs.columns
        assert sorted((r["doc_id"] or 0, r["row"]) for r in kept.collect())[:2] == [(0, 8), (1, 7)]
        assert kept.count() == 3
    good = quality_rules.keep_good(docs)
    assert good.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in good.collect()) == [0, 0, 1, 1]
