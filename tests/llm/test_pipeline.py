"""The corpus pipeline on a small built corpus against its stages worked out by hand."""

from __future__ import annotations

import collections

import numpy as np

import corpus_pipeline
from brokerstat.llm import mixing, packing


def prose(seed: int, n: int = 90) -> str:
    return " ".join(f"w{i:x}" for i in np.random.default_rng(seed).integers(0, 4000, n))


def test_every_stage_takes_effect(spark, tmp_path):
    good = [(i, prose(i), "en", f"s{i % 2}") for i in range(60)]
    copies = [(100 + i, prose(i), "en", f"s{i % 2}") for i in range(20)]           # of these the larger ids stay
    long_text = prose(500, 1500)
    near = [(200, long_text, "en", "s0"), (201, long_text + " end", "en", "s0")]  # of these the smaller id stays
    poor = [(300, "too short", "en", "s0"), (301, None, None, None), (302, "again and again " * 40, "en", "s1")]
    schema = "doc_id long, text string, lang string, source string"
    spark.createDataFrame(good + copies + near + poor, schema).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()

    kept = spark.createDataFrame(good[20:] + copies + near[:1], schema)
    mixed = collections.Counter(r["doc_id"] for r in mixing.mix(kept).collect())
    assert collections.Counter(r["doc_id"] for r in packed if r["piece"] == 0) == mixed and len(mixed) > 20
    length = collections.defaultdict(int)
    for r in packed:
        length[r["sequence_id"]] += r["length"]
    assert max(length.values()) <= packing.CAPACITY
    counted = {r["doc_id"]: r["n"] for r in packing.pieces(kept, packing.tokenizer_path()).groupBy("doc_id").agg(
        {"length": "sum"}).toDF("doc_id", "n").collect()}
    assert sum(length.values()) == sum(n * counted[i] for i, n in mixed.items())
