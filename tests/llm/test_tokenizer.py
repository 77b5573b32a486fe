import string

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from caseloom.llm import tokenizer
from caseloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.llm.corpora import (
    library,
    encode_with_reference_tokenizer,
    generate_prose,
    generate_tokenizer_edge_cases,
)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_small_cache_and_batch_sizes_preserve_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokenizer, "CACHED_SEGMENTS", 50)
    monkeypatch.setattr(tokenizer, "BATCH_BYTES", 2000)
    encoder = tokenizer.HuggingFaceEncoder(library(name).to_str())
    for texts in (
        [""],
        generate_tokenizer_edge_cases(2000, 20),
        [".a", "b", ".", "it's.'s a,'re)"],
        [generate_prose(1, 2000)] * 2,
        [],
    ):
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
            encode_with_reference_tokenizer(name, text) for text in texts
        ]


def test_cache_is_exact_at_slot_limits_and_reencodes_only_oversized_segments():
    def fake_encode(segment):
        return [ord(char) for char in segment if char != "x"]

    def encode_batch(segments):
        cache_misses.extend(segments.to_pylist())
        return pa.array(map(fake_encode, segments.to_pylist()), pa.list_(pa.int32()))

    cacheable = ["a", "a\x00", "x", "x" * 22 + "a", "x" * 22 + "b", "a" * 11, "😀"]
    oversized = ["x" * 23 + "a", "x" * 23 + "b", "x" * 23 + "a" * 256, "a" * 12]
    cache = tokenizer.SegmentCache({"added_tokens": []})
    cache_misses = []
    for text in [*cacheable, *oversized] * 2:
        assert cache.encode(pa.array([text]), encode_batch).to_pylist() == [
            fake_encode(text)
        ]
    assert cache_misses == cacheable + oversized * 2


@pytest.mark.parametrize(
    "variant", ["as it is", "keeps case", "has a word as a special token"]
)
def test_plain_word_ids_match_reference_tokenizer(variant):
    reference = Tokenizer.from_str(library(WORD_TOKENIZER).to_str())
    if variant == "keeps case":
        reference.normalizer = None
    elif variant == "has a word as a special token":
        reference.add_special_tokens(["MASK"])
    encoder = tokenizer.HuggingFaceEncoder(reference.to_str())
    unicode_sample = " ".join(
        f"{char} A{char}{char}" for char in map(chr, range(0x500))
    )
    for text in [
        "Only PLAIN words\vunMASKed\nI " + "ab" * 300,
        "1 é!",
        "J\u030c <|ENDOFTEXT|> Ok\n",
        unicode_sample,
    ]:
        assert encoder.encode(pa.array([text])).to_pylist() == [
            reference.encode(text, add_special_tokens=False).ids
        ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_splitting_between_letter_and_punctuation_preserves_token_ids(name):
    texts = [
        f"we{first}{second}ll{first}s{first}\u0338"
        for first in string.punctuation
        for second in string.printable
    ]
    encoded = tokenizer.HuggingFaceEncoder(library(name).to_str()).encode(
        pa.array(texts)
    )
    assert encoded.to_pylist() == [
        encode_with_reference_tokenizer(name, text) for text in texts
    ]
