import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from caseloom.llm.arrays import slice_by_weight
from caseloom.llm.words import TokenizedTexts
from tests.llm.corpora import split_words

texts = st.lists(
    st.lists(st.sampled_from(["a", "é", "\0", "abcdefgh", " ", " ", "\n", " "])).map(
        "".join
    )
)


@settings(deadline=None)
@given(texts, st.integers(1, 6))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, size):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    expected = [split_words(text) for text in texts]
    ngrams = [
        tuple(words[start : start + size])
        for words in expected
        for start in range(len(words))
    ]
    hashes = tokenized.grams(size).tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )
    assert tokenized.joined(
        np.arange(len(tokenized)), tokenized.counts
    ).to_pylist() == [" ".join(words) for words in expected]


def test_slice_by_weight_batches_all_items_by_weight_limit():
    assert list(slice_by_weight(np.array([2, 3, 9, 0, 1, 5]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]
