"""Tokenizer loading, and corpus encoding with a cache that avoids re-encoding repeated words."""

import json
import os
import string
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain, pairwise
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from caseloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_byte_buffers,
    list_lengths,
    mix64,
    lengths_to_offsets,
    slice_by_weight,
)
from caseloom.llm.words import BATCH_BYTES, is_white_space

CACHED_SEGMENTS = 3_000_000
# Size of a cache slot, in bytes and in token ids. The last element of each stores the length in use.
_SLOT_BYTES, _SLOT_IDS = 24, 12
_SEGMENTS_PER_CALL = 256
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WIDE_SPACE_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_MARKS = string.punctuation.encode()
# Matches a word of Latin, Greek and Cyrillic letters that are unchanged by NFC and each lowercase to one letter.
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-įĲ-žΑ-ΡΣ-ώЀ-џ]+$"
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# Normalizers and pre-tokenizers whose output for a word does not depend on its position in the text.
_LOCAL_STEPS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
]
# Pre-tokenizers that scan left to right without lookbehind and start a new pre-token at every word.
_WORD_SPLITTERS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]
Built = TypeVar("Built")
BatchEncodeFn = Callable[[pa.Array], pa.ListArray]


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of ``name`` in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class BroadcastTokenizer(Generic[Built]):
    """Broadcasts a tokenizer file to the executors, where each Python worker calls ``build`` on its JSON once.

    The file size scales with the vocabulary. The file only needs to exist on the machine that submits the job.
    """

    def __init__(
        self, spark: SparkSession, tokenizer_file: str, build: Callable[[str], Built]
    ):
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(tokenizer_file).read_text("utf-8")}
        )
        self._build = build

    def get(self) -> Built:
        """Return this worker's instance, building it on first use."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(state["definition"])
        return state["built"]


def _flatten_steps(component: dict | None) -> Iterator[dict]:
    if component and component["type"] == "Sequence":
        for step in (
            component.get("normalizers") or component.get("pretokenizers") or []
        ):
            yield from _flatten_steps(step)
    elif component:
        yield component


def is_word_local(settings: dict) -> bool:
    """Return whether the tokenizer is known to encode each word independently of the preceding text."""

    def matches_any(step: dict, specs: list[dict]) -> bool:
        return any(
            all(step.get(name) == value for name, value in spec.items())
            for spec in specs
        )

    normalizers = list(_flatten_steps(settings["normalizer"]))
    splitters = list(_flatten_steps(settings["pre_tokenizer"]))
    return (
        any(matches_any(step, _WORD_SPLITTERS) for step in splitters[:1])
        and all(
            matches_any(step, _LOCAL_STEPS) for step in [*normalizers, *splitters[1:]]
        )
        # Collapsing whitespace crosses word boundaries, so it is only safe if the splitter then drops whitespace.
        and (
            splitters[0]["type"] == "Split"
            or all(step["type"] != "Replace" for step in normalizers)
        )
        and not settings["model"].get("dropout")
        and not any(
            any(
                token[option]
                for option in ("lstrip", "rstrip", "single_word", "normalized")
            )
            or any(map(str.isspace, token["content"]))
            for token in settings["added_tokens"]
        )
    )


def pack_token_ids(token_ids: pa.ListArray) -> pa.Array:
    """Serialize each list of token ids as little-endian unsigned 32-bit integers."""
    data = token_ids.flatten().to_numpy().astype("<u4").view(np.uint8)
    return to_binary_array(data, 4 * lengths_to_offsets(list_lengths(token_ids)))


def _to_padded_rows(values: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """Split ``values`` into zero-padded rows whose last element is the length, or ``width`` if truncated."""
    rows = sliding_window_view(np.pad(values, (0, width)), width)[
        lengths_to_offsets(lengths)[:-1]
    ]
    lengths = np.minimum(lengths, width)
    rows *= np.tri(width + 1, width, -1, values.dtype).take(lengths, axis=0)
    rows[:, -1] = lengths
    return rows


class SegmentCache:
    """Encodes texts segment by segment, calling ``encode_fn`` only on cache misses.

    A text is split before each ASCII whitespace character that directly precedes a word, and before each punctuation
    mark that directly follows an ASCII letter. No token of a word-local tokenizer spans such a boundary or depends on
    the text on the other side.

    The cache is direct-mapped: a segment's hash selects a single slot, so lookups take constant time at any load.
    Each slot stores the segment itself as the key, so hash collisions cannot cause false hits.
    """

    def __init__(self, settings: dict):
        self._keys = np.zeros((CACHED_SEGMENTS, _SLOT_BYTES // 8), np.uint64)
        self._ids = np.zeros((CACHED_SEGMENTS, _SLOT_IDS), np.uint16)
        added_tokens = [token["content"].encode() for token in settings["added_tokens"]]
        self._opens_word = ~is_white_space(np.arange(256))
        self._opens_word[_WIDE_SPACE_BYTES + [token[0] for token in added_tokens]] = (
            False
        )
        self._is_mark = np.isin(
            np.arange(256), list(set(_MARKS).difference(*added_tokens))
        )

    def starts_word(self, segments: pa.Array) -> np.ndarray:
        """Return a mask of the segments that start with whitespace and a word, so follow any text with a boundary."""
        data, offsets = get_byte_buffers(segments)
        second_bytes = data.take(offsets[:-1] + 1, mode="clip")
        return (
            (np.diff(offsets) > 1)
            & is_white_space(data[offsets[:-1]])
            & self._opens_word[second_bytes]
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        space_idx = np.flatnonzero(is_white_space(data[:-1]))
        punct_idx = np.flatnonzero(self._is_mark[data])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_idx] = self._opens_word[data[space_idx + 1]]
        # Ignore the lookahead at a text's last byte, because the next byte belongs to another text.
        is_boundary[offsets - 1] = False
        is_boundary[punct_idx] = _IS_LETTER[data[punct_idx - 1]]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _remember(
        self, slots: np.ndarray, keys: np.ndarray, encoded: pa.ListArray
    ) -> None:
        """Cache each segment that fits in a slot, evicting the previous entry."""
        ids = _to_padded_rows(
            encoded.flatten().to_numpy(), list_lengths(encoded), _SLOT_IDS
        )
        cacheable = np.flatnonzero(
            (keys.view(np.uint8)[:, -1] < _SLOT_BYTES) & (ids[:, -1] < _SLOT_IDS)
        )
        slots, first_idx = np.unique(slots[cacheable], return_index=True)
        if ids.max() > np.iinfo(self._ids.dtype).max:
            self._ids = self._ids.astype(np.int32)
        self._keys[slots], self._ids[slots] = (
            keys[cacheable[first_idx]],
            ids[cacheable[first_idx]],
        )

    def _lookup(
        self, segments: pa.DictionaryArray, encode_fn: BatchEncodeFn
    ) -> pa.ListArray:
        """Return the token ids of each segment, encoding and caching any misses."""
        data, offsets = get_byte_buffers(segments.dictionary)
        keys = _to_padded_rows(data, np.diff(offsets), _SLOT_BYTES).view(np.uint64)
        hashes = reduce(lambda acc, chunk: mix64(acc + chunk), keys.T, np.uint64(0))
        slots = (hashes % np.uint64(len(self._keys))).view(np.int64)
        is_hit = (self._keys.take(slots, axis=0) == keys).all(axis=1)
        rows = self._ids.take(slots[is_hit], axis=0)
        ids = to_list_array(
            rows[np.arange(_SLOT_IDS) < rows[:, -1:]].astype(np.int32),
            rows[:, -1].astype(np.int64),
        )
        positions = np.cumsum(is_hit) - 1
        if len(misses := np.flatnonzero(~is_hit)):
            encoded = encode_fn(segments.dictionary.take(misses))
            self._remember(slots[misses], keys[misses], encoded)
            positions[misses] = len(ids) + np.arange(len(misses))
            ids = pa.concat_arrays([ids, encoded])
        return ids.take(positions[segments.indices.to_numpy()])

    def encode(self, texts: pa.Array, encode_fn: BatchEncodeFn) -> pa.ListArray:
        """Return the token ids of each text.

        The cache holds no reference to its encoder, so both are freed when a job ends.
        """
        data, offsets = get_byte_buffers(texts)
        boundaries = self._cuts(data, offsets)
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for batch in slice_by_weight(np.diff(boundaries), BATCH_BYTES):
            segments = (
                to_binary_array(data, boundaries[batch.start : batch.stop + 1])
                .view(pa.string())
                .dictionary_encode()
            )
            encoded.append(self._lookup(segments, encode_fn))
        ids = pa.concat_arrays(encoded)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, offsets)), ids.values
        )


def _has_end_of_word_suffix(settings: dict) -> bool:
    """Return whether a word-local tokenizer is a byte-level BPE that drops whitespace and ends words with ``</w>``."""
    model = settings["model"]
    suffix = model.get("end_of_word_suffix")
    return (
        suffix == "</w>"
        and [step["type"] for step in _flatten_steps(settings["pre_tokenizer"])]
        == ["Split", "ByteLevel"]
        and not (model.get("continuing_subword_prefix") or model.get("ignore_merges"))
        and all(
            {byte, byte + suffix} <= model["vocab"].keys()
            for byte in pre_tokenizers.ByteLevel.alphabet()
        )
        and not any(token["content"].isalpha() for token in settings["added_tokens"])
    )


class _PlainWordEncoder:
    """Fast path that runs the BPE model directly on ``_PLAIN_WORD`` matches. Requires ``_has_end_of_word_suffix``.

    Such a word is a single pre-token that the normalizers at most lowercase, and its last token marks the word
    boundary. Regex splitting and offset tracking, which cost more than the merges, can therefore be skipped.
    """

    def __init__(self, settings: dict):
        vocabulary, merges, suffix = (
            settings["model"][name]
            for name in ("vocab", "merges", "end_of_word_suffix")
        )
        merge_pairs = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in merges
        ]
        self._bare = Tokenizer(
            models.BPE(
                vocabulary, merge_pairs, cache_capacity=0, end_of_word_suffix=suffix
            )
        )
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        ((space, _),) = byte_level.pre_tokenize_str(" ")
        self._bare.pre_tokenizer = pre_tokenizers.Sequence(
            [byte_level, pre_tokenizers.CharDelimiterSplit(space)]
        )
        self._lowers = any(
            step["type"] == "Lowercase"
            for step in _flatten_steps(settings["normalizer"])
        )
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word."""
        batch_sizes = np.diff(
            np.arange(0, len(words), _SEGMENTS_PER_CALL), append=len(words)
        )
        texts = pc.binary_join(
            to_list_array(pc.utf8_lower(words) if self._lowers else words, batch_sizes),
            " ",
        ).to_pylist()
        ids = np.fromiter(
            chain.from_iterable(
                self._bare.encode_batch_fast([text])[0].ids for text in texts
            ),
            np.int32,
        )
        return to_list_array(
            ids, np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)
        )


class HuggingFaceEncoder:
    """Wraps a Hugging Face tokenizer, with truncation, padding and the addition of special tokens disabled."""

    def __init__(self, definition: str):
        settings = json.loads(definition) | {
            "truncation": None,
            "padding": None,
            "post_processor": None,
        }
        self.tokenizer = Tokenizer.from_str(json.dumps(settings))
        self._cache = SegmentCache(settings) if is_word_local(settings) else None
        self._plain = (
            _PlainWordEncoder(settings)
            if self._cache and _has_end_of_word_suffix(settings)
            else None
        )

    def _encode_each(self, segments: pa.Array) -> pa.ListArray:
        if not self._plain:
            return self._encode_joined(segments)
        words = pc.ascii_ltrim_whitespace(segments)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_ids = self._plain.encode(words.filter(is_plain))
        other_ids = self._encode_joined(segments.filter(~is_plain))
        positions = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_ids, other_ids]).take(positions)

    def _encode_joined(self, texts: pa.Array) -> pa.ListArray:
        """Encode segments, concatenating those that start a word onto earlier ones to amortize per-call overhead."""
        segments = texts.to_numpy(zero_copy_only=False).tolist()
        ids = []
        token_starts = [np.empty(0, np.int64)]
        offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        is_batch_start = ~self._cache.starts_word(texts) | (
            np.arange(len(texts)) % _SEGMENTS_PER_CALL == 0
        )
        for start, stop in pairwise([*np.flatnonzero(is_batch_start), len(texts)]):
            encoding = self.tokenizer.encode(
                "".join(segments[start:stop]), add_special_tokens=False
            )
            ids += encoding.ids
            token_starts.append(
                offsets[start]
                + np.fromiter(chain.from_iterable(encoding.offsets), np.int64)[::2]
            )
        return to_list_array(
            pa.array(ids, pa.int32()),
            np.diff(np.searchsorted(np.concatenate(token_starts), offsets)),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._cache:
            return self._cache.encode(texts, self._encode_each)
        ids = [
            self.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))
