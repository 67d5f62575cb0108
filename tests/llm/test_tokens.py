"""Ids, decoded texts and token counts against the tokenizer libraries."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from siteledger.llm.sentencepiece_codec import decode, encode
from siteledger.llm.token_counts import count_tokens
from tests.llm.conftest import odd_texts

SPACES = ["a  b", " a ", "   ", "a▁b", "x ▁ ▁y", "\n\n x", "a\x00b", "<s> x</s> <unk>", "ﬁ １ 　", "tab\there\r\n"]


@pytest.fixture(scope="module")
def tokenizers() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_round_trip(spark, tokenizers):
    model = os.path.join(tokenizers, "piece_bpe_32k.model")
    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = odd_texts() + SPACES
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, IDS string")
    rows = decode(encode(docs, model), model).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = processor.encode(texts[r.doc_id] or "")
        assert r.ids == expected, repr(texts[r.doc_id])
        assert r.decoded == processor.decode(expected)


def test_no_rows(spark, tokenizers):
    model = os.path.join(tokenizers, "piece_bpe_32k.model")
    assert decode(encode(spark.createDataFrame([], "text string"), model), model).count() == 0


def test_token_counts(spark, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(1)
    letters = " \n\t'strevlmda9١.,!é漢　\xa0\x85\x1c_-"
    texts = odd_texts() + SPACES + ["a<|endoftext|> b<|endoftext|><|endoftext|>", "<|endoftext|", "'ll", "I'r", " 's", "we're'"]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(0, 200))) for _ in range(3000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, N_Tokens string")
    rows = count_tokens(docs, path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.n_tokens == len(library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids), repr(texts[r.doc_id])
