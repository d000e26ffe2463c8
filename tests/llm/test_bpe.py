"""Test trie-based BPE against naive pairwise merging, and full-text encoding against the ``tokenizers`` library."""

import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from patronage.llm import bpe
from patronage.llm.arrays import to_list_array
from patronage.llm.merges import MergeTable
from tests.llm.corpus import documents, generate_text, add_conflicting_columns

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "  two  spaces \n\n x\t",
    "It's THEY'LL 'sam",
    "ΟΔΟΣ İ ẞ é ́",
    "日本語 テスト　x  y",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
    "12345 ½ ...!!!",
    "x</w> y",
    "\x00\x1c\x85 😀",
    "a" * 5001,
    "=" * 777,
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request):
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    return bpe.BpeCodec(path), Tokenizer.from_file(str(path))


@pytest.mark.parametrize("seed", range(30))
def test_trie_encoding_matches_naive_bpe(seed):
    rng = random.Random(seed)
    vocab = ["a", "b"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(
            range(len(vocab)), [1 / len(token) ** 2 for token in vocab], k=2
        )
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    words = ["".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(200)]

    def encode_naive(word):
        tokens = [vocab.index(symbol) for symbol in word]
        merged_ids = {merge[:2]: merge[2] for merge in merges}
        while candidates := [
            (merged_ids[pair], i)
            for i, pair in enumerate(zip(tokens, tokens[1:]))
            if pair in merged_ids
        ]:
            token, i = min(candidates)
            tokens[i : i + 2] = [token]
        return tokens

    assert dict(MergeTable({"a": 0, "b": 1}, merges).encode(words)) == {
        word: encode_naive(word) for word in words
    }


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(st.text() | st.text(" \n\t  a'sBé<|1.́"), min_size=1, max_size=5))
def test_encode_and_decode_match_reference_tokenizer(pair, texts):
    codec, tokenizer = pair
    ids = to_list_array(*codec.encode(pa.array(texts)))
    assert ids.to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(ids).to_pylist() == tokenizer.decode_batch(
        ids.to_pylist(), skip_special_tokens=False
    )


def test_trailing_whitespace_is_encoded_independently_of_next_text(pair):
    codec, tokenizer = pair
    texts = ["", "\n\n", "0", "a\n\n", "", "b", ""]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert to_list_array(*codec.encode(pa.array(texts))).to_pylist() == expected


def test_dataframe_encode_and_decode_match_reference_tokenizer(spark, pair):
    codec, tokenizer = pair
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(6), 400_000, "fr"),
        *EDGE_CASE_TEXTS,
    ]
    df = add_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "token_ids", "decoded"
    )
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    decoded = tokenizer.decode_batch(expected, skip_special_tokens=False)
    two_pass = bpe.decode(bpe.encode(df, codec), codec).toArrow()
    assert (
        two_pass["token_ids"].to_pylist() == expected
        and two_pass["decoded"].to_pylist() == decoded
    )
    one_pass = bpe.encode_and_decode(df, codec).collect()
    assert [
        (np.frombuffer(row.packed_ids, "<u4").tolist(), row.decoded) for row in one_pass
    ] == [*zip(expected, decoded)]
    assert bpe.encode(documents(spark, []), codec).collect() == []


def test_decoding_skips_nulls_and_unknown_ids(pair):
    codec, tokenizer = pair
    ids = pa.array([None, [], [70, None, -3, 10**6, 127]], pa.list_(pa.int32()))
    assert codec.decode(ids).to_pylist() == ["", "", tokenizer.decode([70, 127])]


def test_rejects_tokenizer_with_dropout(tmp_path):
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(
            encoding="utf-8"
        )
    )
    spec["model"]["dropout"] = 0.1
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="supported"):
        bpe.BpeCodec(tmp_path / "other.json")
