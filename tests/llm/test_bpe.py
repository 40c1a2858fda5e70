import random

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from pulseward.llm import queries
from pulseward.llm.arrays import flatten_string_array
from pulseward.llm.bpe_vocabulary import Vocabulary
from pulseward.llm.pretokens import PreTokenizer

TEXT_FRAGMENTS = [
    *" \n\t'!.1é日😀\xa0\x1csdlatmSA",
    "'s",
    "'re",
    "'ll",
    "ve",
    "  ",
    "the",
    "<|endoftext|>",
    "<|",
    "\u0558",
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.byte_vocabulary()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=8).map(
            "".join
        ),
        min_size=1,
    )
)
def test_pre_tokenizer_matches_hugging_face(texts):
    reference = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False)
    expected = [
        [
            text[start:end].encode()
            for _, (start, end) in reference.pre_tokenize_str(text)
        ]
        for text in texts
    ]
    words, counts = PreTokenizer([]).cut(pa.array(texts))
    assert (words.to_pylist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_token_pair_is_compatible_iff_it_round_trips_through_merge(vocabulary):
    left, right = np.random.default_rng(3).integers(0, 3000, (2, 20_000))
    left[:3000] = right[:3000] = np.arange(3000)
    token_bytes = vocabulary.spellings.to_pylist()
    data, offsets = flatten_string_array(
        pa.array(
            [token_bytes[a] + token_bytes[b] for a, b in zip(left, right, strict=True)]
        )
    )
    merged = [
        part[part >= 0].tolist()
        for part in np.split(vocabulary.merge(data, np.diff(offsets)), offsets[1:-1])
    ]
    expected = [
        tokens == [a, b] for tokens, a, b in zip(merged, left, right, strict=True)
    ]
    assert vocabulary.compatible(left, right).tolist() == expected and 0 < sum(
        expected
    ) < len(expected)


def test_encode_falls_back_to_merge_only_for_mispredicted_words(monkeypatch):
    token_ids = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"abc": 258,
    }
    small_vocab = Vocabulary(token_ids, [(b"b", b"c"), (b"a", b"b"), (b"ab", b"c")], {})
    merge_calls = []
    original_merge = small_vocab.merge
    monkeypatch.setattr(
        small_vocab,
        "merge",
        lambda data, lengths: merge_calls.append(bytes(data))
        or original_merge(data, lengths),
    )
    tokens = small_vocab.encode(
        np.frombuffer(b"abdabcbca", np.uint8), np.array([3, 3, 3])
    )
    assert tokens[tokens >= 0].tolist() == [257, ord("d"), ord("a"), 256, 256, ord("a")]
    assert merge_calls == [b"abc"]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(queries.tokenizer_file("word_bpe_49k.json"))
