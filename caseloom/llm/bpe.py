"""Byte-level byte-pair encoding (BPE) and decoding, vectorized as batched merge rounds over flat numpy arrays.

Token ids and decoded text match the ``tokenizers`` library for the same tokenizer file. No shuffle is required.
"""

import json
import re
from collections.abc import Iterator
from functools import cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex, pre_tokenizers

from caseloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_byte_buffers,
    list_lengths,
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from caseloom.llm.corpus import select_utf8_texts
from caseloom.llm.tokenizer import (
    SegmentCache,
    BroadcastTokenizer,
    is_word_local,
    pack_token_ids,
)
from caseloom.llm.words import BATCH_BYTES, split_batches

# Pre-tokenization regex; merges never cross the pieces it matches. L is letters, N numbers and S white space.
_PRETOKENIZE_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
# Bytes that map to their own code point in a vocabulary file. The remaining bytes map, in order, to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@cache
def _build_pretokenize_pattern() -> str:
    """Fill ``_PRETOKENIZE_TEMPLATE`` with explicit ranges, as Python and the library may differ in Unicode version."""
    unicode_chars = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x40000))))

    def expand_class(character_class: str) -> str:
        splitter = pre_tokenizers.Split(
            Regex(character_class + "+"), "removed", invert=True
        )
        return "".join(
            f"{run[0]}-{run[-1]}" for run, _ in splitter.pre_tokenize_str(unicode_chars)
        )

    return _PRETOKENIZE_TEMPLATE.format(
        L=expand_class(r"\p{L}"), N=expand_class(r"\p{N}"), S=expand_class(r"\s")
    )


class MergeTable:
    """Lookup table of BPE merge rules, built from ``(left id, right id, merged id)`` rows in rank order."""

    def __init__(self, merges: np.ndarray):
        keys = merges[:, 0] << 32 | merges[:, 1]
        self._no_merge = len(merges)
        self._ranks = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._ranks]
        self._merged = merges[:, 2].astype(np.int32)

    def _rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Look up the merge rank of the pair starting at each position, using binary search."""
        keys = symbols[positions].astype(np.int64) << 32 | symbols[positions + 1]
        indices = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(
            self._keys[indices] == keys, self._ranks[indices], self._no_merge
        )

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Apply BPE merges to a batch of non-empty words, given as flat symbols and lengths, and return their tokens.

        Each round merges all occurrences of each word's lowest-ranked pair and drops finished words from the array.
        """
        output_starts = lengths_to_offsets(lengths)[:-1]
        tokens = np.empty_like(symbols)
        counts = np.empty_like(lengths)
        # Append a sentinel to each word so that merges cannot cross word boundaries.
        symbols, lengths, word_ids = (
            np.insert(symbols, output_starts + lengths, -1),
            lengths + 1,
            np.arange(len(lengths)),
        )
        ranks = np.full(len(symbols), self._no_merge, np.int32)
        stale_positions = np.flatnonzero((symbols[:-1] >= 0) & (symbols[1:] >= 0))
        while len(word_ids):
            ranks[stale_positions] = self._rank(symbols, stale_positions)
            starts = lengths_to_offsets(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            done = min_ranks == self._no_merge
            done_ids = word_ids[done]
            sizes = lengths[done] - 1
            tokens[concat_ranges(output_starts[done_ids], sizes)], counts[done_ids] = (
                symbols[concat_ranges(starts[done], sizes)],
                sizes,
            )

            positions = np.flatnonzero(
                ranks == np.repeat(np.where(done, -1, min_ranks), lengths)
            )
            # For overlapping occurrences, as in "aaaa", merge every other one, starting from the left.
            run_start = np.maximum.accumulate(
                positions * run_start_mask(positions - np.arange(len(positions)))
            )
            positions = positions[(positions - run_start) % 2 == 0]
            symbols[positions] = self._merged[ranks[positions]]
            ranks[positions] = ranks[positions[positions > 0] - 1] = -1
            keep_mask = np.repeat(~done, lengths)
            keep_mask[positions + 1] = False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            lengths = segment_sums(keep_mask, lengths)[~done]
            word_ids = word_ids[~done]
            stale_positions = np.flatnonzero(ranks[:-1] < 0)
        return to_list_array(tokens[concat_ranges(output_starts, counts)], counts)


class ByteLevelCodec:
    """Batch encoder and decoder for one tokenizer file. Added tokens found in the text map to their own ids."""

    def __init__(self, definition: str, piece_pattern: str):
        config = json.loads(definition)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        unsupported_options = [
            model.get(name)
            for name in (
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ]
        is_byte_level = (model["type"], pre_tokenizer.get("type")) == (
            "BPE",
            "ByteLevel",
        ) and is_word_local(config)
        if not is_byte_level or config["normalizer"] or any(unsupported_options):
            raise ValueError("the tokenizer is not a plain byte-level BPE")
        vocabulary = model["vocab"]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        byte_to_char = {byte: chr(byte) for byte in _PRINTABLE_BYTES}
        byte_to_char |= {
            byte: chr(0x100 + n)
            for n, byte in enumerate(sorted(set(range(256)) - set(byte_to_char)))
        }

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            np.array(
                [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
            )
        )
        self._byte_ids = np.array(
            [vocabulary[byte_to_char[byte]] for byte in range(256)], np.int32
        )
        self._added_texts = pa.array(added_tokens, pa.string())
        self._added_ids = pa.array(added_tokens.values(), pa.int32())
        self._added = re.compile(
            f"({'|'.join(map(re.escape, sorted(added_tokens, key=len, reverse=True))) or '(?!)'})"
        )
        self._pieces = re.compile(piece_pattern)
        self._cache = SegmentCache(config)

        char_to_byte = {ord(char): byte for byte, char in byte_to_char.items()}
        id_to_bytes = {
            n: text.translate(char_to_byte).encode("latin-1")
            for text, n in vocabulary.items()
            if text not in added_tokens
        }
        id_to_bytes |= {n: text.encode() for text, n in added_tokens.items()}
        # The last entry is empty and is the fallback for unknown ids.
        self._token_bytes = pa.array(
            [id_to_bytes.get(n, b"") for n in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )

    def _split(self, segment: str) -> list[str]:
        parts = enumerate(self._added.split(segment))
        return [
            piece
            for index, part in parts
            for piece in ([part] if index % 2 else self._pieces.findall(part))
        ]

    def _encode_each(self, segments: list[str]) -> pa.ListArray:
        pretokenize = (
            self._split
            if self._added.search("".join(segments))
            else self._pieces.findall
        )
        pieces_by_segment = pa.array(
            map(pretokenize, segments), pa.list_(pa.string()), size=len(segments)
        )
        pieces = pieces_by_segment.flatten().dictionary_encode()
        data, offsets = get_byte_buffers(pieces.dictionary)
        symbols = self._byte_ids[data]
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        added_ids = (
            self._added_ids.take(pc.index_in(pieces.dictionary, self._added_texts))
            .fill_null(-1)
            .to_numpy()
        )
        symbols[starts[added_ids >= 0]], lengths[added_ids >= 0] = (
            added_ids[added_ids >= 0],
            1,
        )
        tokens = self._merges.merge(
            symbols[concat_ranges(starts, lengths)], lengths
        ).take(pieces.indices)
        return to_list_array(
            tokens.flatten(),
            segment_sums(list_lengths(tokens), list_lengths(pieces_by_segment)),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return self._cache.encode(
            texts,
            lambda uncached: self._encode_each(
                uncached.to_numpy(zero_copy_only=False).tolist()
            ),
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._token_bytes) - 1
        data, offsets = get_byte_buffers(
            self._token_bytes.take(
                np.where(ids < 0, unknown_id, np.minimum(ids, unknown_id))
            )
        )
        text_bytes = to_binary_array(
            data, offsets[lengths_to_offsets(list_lengths(token_ids))]
        )
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()],
            pa.string(),
        )


def _broadcast_codec(
    df: DataFrame, tokenizer_file: str
) -> BroadcastTokenizer[ByteLevelCodec]:
    return BroadcastTokenizer(
        df.sparkSession,
        tokenizer_file,
        partial(ByteLevelCodec, piece_pattern=_build_pretokenize_pattern()),
    )


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row into ``(doc_id, n_tokens, token_ids)``, without adding special tokens.

    ``packed`` returns the ids as binary (little-endian unsigned 32-bit integers) instead of an array.
    ``round_trip`` decodes the ids in the same pass and adds the result as a ``decoded`` column.

    Null or empty text yields no tokens, and long text is not truncated. Rows are processed independently, so null and
    duplicate ids pass through. Other columns are ignored, and empty input produces no rows.
    """
    broadcast_codec = _broadcast_codec(docs, tokenizer_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids = broadcast_codec.get().encode(batch["text"])
            columns = {"doc_id": batch["doc_id"], "n_tokens": list_lengths(ids)}
            columns["token_ids"] = pack_token_ids(ids) if packed else ids
            if round_trip:
                columns["decoded"] = broadcast_codec.get().decode(ids)
            yield pa.record_batch(columns)

    schema = f"doc_id BIGINT, n_tokens BIGINT, token_ids {'BINARY' if packed else 'ARRAY<INT>'}"
    return select_utf8_texts(docs).mapInArrow(
        encode_batches, schema + (", decoded STRING" if round_trip else "")
    )


def decode(tokens_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each ``(doc_id, token_ids)`` row into ``(doc_id, text)``, keeping special tokens in the text.

    A null or empty list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 bytes are
    replaced with U+FFFD.
    """
    broadcast_codec = _broadcast_codec(tokens_df, tokenizer_file)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_weight(
                list_lengths(batch["token_ids"]), BATCH_BYTES // 4
            ):
                texts = broadcast_codec.get().decode(batch["token_ids"][row_slice])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "text": texts}
                )

    typed_df = tokens_df.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id",
        "CAST(token_ids AS ARRAY<BIGINT>) AS token_ids",
    )
    return typed_df.mapInArrow(decode_batches, "doc_id BIGINT, text STRING")
