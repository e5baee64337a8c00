"""Piece numbers, source bytes and decoded texts against the sentencepiece library."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from brokerstat.llm import piece_encoding

ODD = ["", " ", "  a ", "▁", "▁▁ ▁a", "\0x\0", "a" * 5000, "=" * 3001, " " * 777, "ab" * 900, "\n\n\t x", "ﬁ１２３４５", "👩‍👩‍👧 é é",
       "<s></s><unk><0x41>", "﻿abc", "\r\n", "a▁b", "​", "  　 ", " ​ a", "x" * 41 + "é" * 50]


def model_bytes() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL), "rb") as file:
        return file.read()


def texts() -> list[str]:
    pick = random.Random(5)
    characters = "ab ▁\nétheT1=-好\U0001F600<>s/.́ﬁ１㍿　​ｶﾞ"
    return ODD + ["".join(pick.choice(characters) for _ in range(pick.randint(1, 90))) for _ in range(2000)]


def with_rule(rule: str | None, trim: bool) -> bytes:
    """The model with another of the library's character maps."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model_bytes())
    if rule:
        other = sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_normalizer_spec()
        proto.normalizer_spec.ParseFromString(other)
        proto.normalizer_spec.add_dummy_prefix = proto.normalizer_spec.escape_whitespaces = True
    proto.normalizer_spec.remove_extra_whitespaces = trim
    return proto.SerializeToString()


@pytest.mark.parametrize("rule, trim", [(None, False), (None, True), ("nmt_nfkc", True), ("nmt_nfkc", False), ("nfkc_cf", True)])
def test_pieces_and_their_bytes(rule, trim):
    model = with_rule(rule, trim)
    own, library = piece_encoding.Pieces(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in texts():
        numbers, starts, ends = own.encode(text)
        expected = [(p.id, p.begin, p.end) for p in library.encode_as_proto(text).pieces]
        assert list(zip(numbers.tolist(), starts.tolist(), ends.tolist())) == expected, text
        assert own.decode(numbers) == library.decode(numbers.tolist()), text


def test_digests(spark):
    rows = [(i, t, "x", i) for i, t in enumerate([*ODD, None, "word " * 60_000])] + [(None, "a b", None, 1), (1, " ", None, 1)]
    library = sentencepiece.SentencePieceProcessor(model_proto=model_bytes())
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "")
        expected.append((doc_id, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids))))
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string, ids int").repartition(3)
    key = lambda r: (r[0] is None, r[0] or 0, r[1], r[2])
    assert sorted(map(tuple, piece_encoding.encoding_digests(docs, model_bytes()).collect()), key=key) == sorted(expected, key=key)
    assert piece_encoding.encoding_digests(docs.limit(0), model_bytes()).count() == 0
