"""Byte-level BPE tokenization of Arrow batches with the ``tokenizers`` library.

A vocabulary represents each byte as one printable character. Encoding splits the texts at
whitespace where the pre-tokenizer pattern is guaranteed to split too, tokenizes only the segments
missing from the task's cache, and reuses the cached ids for the rest. Decoding inverts the byte
mapping and concatenates the bytes of all tokens before reading them as UTF-8, because a character
may span several tokens.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from gigledger.llm.batches import (
    Batches,
    LazyBroadcast,
    to_binary_array,
    counts_to_offsets,
    iter_chunks,
    flatten_bytes,
    set_default_batch_size,
    to_list_array,
    map_batches,
)
from gigledger.llm.corpus import doc_id, text_or_empty

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# A task clears its segment cache once it exceeds this size.
REMEMBERED_BYTES = 12 << 20
# Limit the input per call: the library needs on the order of a hundred bytes per input byte.
_LIBRARY_CALL_BYTES = 32 << 10

# Lookup tables of bytes that never start, or never end, a UTF-8 whitespace character.
_OPENS_SOLID = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_ENDS_SOLID = np.isin(np.arange(256), [*range(0x21, 0x7F), *range(0xB0, 0xC0)])

# Printable Latin-1 bytes map to themselves; the rest map to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHERS = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_TO_CHARACTER = {byte: byte for byte in _PRINTABLE} | dict(
    zip(_OTHERS, range(256, 512))
)
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}


@dataclass(frozen=True)
class Vocabulary:
    """A serialized ``tokenizers`` tokenizer and the bytes of each token id (null if unassigned)."""

    tokenizer_json: str
    token_bytes: pa.BinaryArray

    @classmethod
    def load(
        cls, name: str = DEFAULT_VOCABULARY, directory: str | None = None
    ) -> Vocabulary:
        """Load a tiktoken or ``tokenizers`` JSON file; ``directory`` defaults to TOKENIZER_DIR.

        In either format, the vocabulary must use the standard byte-level pre-tokenizer pattern.
        """
        content = Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
            encoding="utf-8"
        )
        if name.endswith(".json"):
            config = json.loads(content)
            if (config["pre_tokenizer"] or {}).get("type") != "ByteLevel":
                raise ValueError(f"{name} isn't a plain byte-level vocabulary.")
            pairs = config["model"]["merges"]
            merges = [
                tuple(pair.split(" ") if isinstance(pair, str) else pair)
                for pair in pairs
            ]
            return cls.from_merges(config["model"]["vocab"], merges)

        ranks = {
            base64.b64decode(token)
            .decode("latin-1")
            .translate(BYTE_TO_CHARACTER): int(rank)
            for token, rank in map(str.split, content.splitlines())
        }
        # Any two tokens that concatenate to another token form a merge, ordered by its rank.
        merges = (
            (token[:split_at], token[split_at:])
            for token in sorted(ranks, key=ranks.get)
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        return cls.from_merges(ranks, merges)

    @classmethod
    def from_merges(
        cls, ids: dict[str, int], merges: Iterable[Sequence[str]]
    ) -> Vocabulary:
        """Build a vocabulary from a mapping of printable tokens to ids and the ordered merges."""
        # Only tasks need the instantiated tokenizer, which uses far more memory than its config.
        template = Tokenizer(models.BPE(ignore_merges=True))
        template.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        config = json.loads(template.to_str())
        config["model"] |= {"vocab": ids, "merges": list(map(" ".join, merges))}
        token_bytes = [None] * (max(ids.values()) + 1)
        for token, token_id in ids.items():
            token_bytes[token_id] = token.translate(CHARACTER_TO_BYTE).encode("latin-1")
        return cls(json.dumps(config), pa.array(token_bytes, pa.binary()))

    def bytes_of(self, ids: pa.ListArray) -> pa.BinaryArray:
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.token_bytes))
        )
        tokens = self.token_bytes.take(pc.if_else(in_range, flat_ids, None))
        token_lists = to_list_array(
            tokens, counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        )
        return pc.if_else(
            ids.is_valid(), pc.binary_join(token_lists, pa.scalar(b"")), None
        )


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    offsets: bool = True,
    decoded: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids`` and, optionally, their ``starts`` and ``stops``.

    Offsets are zero-based character positions; a character that spans several tokens belongs to
    each of them. With ``decoded``, the same task also converts the ids back to bytes, avoiding the
    second Python worker that ``decode`` would start.

    Special tokens are neither added nor recognised. Null text is treated as empty, invalid UTF-8
    becomes U+FFFD, and each row is encoded independently, even if its id is null or duplicated.
    """
    vocab_broadcast = LazyBroadcast(docs_df.sparkSession, vocabulary)

    def encode_batches(batches: Batches) -> Iterator[list]:
        encoder = _Encoder(vocab_broadcast.value)
        for batch in batches:
            for chunk, ids in encoder.encode(batch):
                columns = [
                    chunk["doc_id"],
                    ids,
                    *(encoder.offsets(ids) if offsets else ()),
                ]
                yield (
                    [*columns, vocab_broadcast.value.bytes_of(ids)]
                    if decoded
                    else columns
                )

    schema = "doc_id bigint, ids array<int>"
    schema += ", starts array<int>, stops array<int>" if offsets else ""
    schema += ", decoded binary" if decoded else ""
    texts_df = docs_df.select(
        doc_id(), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return map_batches(texts_df, encode_batches, schema)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids``, adding or replacing the columns ``decoded`` (the exact bytes) and ``text``.

    In ``text``, a partial character at either end becomes U+FFFD. Both columns are null if ``ids``
    is null or contains a null or out-of-vocabulary id.
    """
    set_default_batch_size(encoded_df.sparkSession)
    vocab_broadcast = LazyBroadcast(encoded_df.sparkSession, vocabulary)

    @F.arrow_udf("binary")
    def to_bytes(ids: pa.Array) -> pa.Array:
        return vocab_broadcast.value.bytes_of(ids)

    decoded_df = encoded_df.withColumn(
        "decoded", to_bytes(F.col("ids").cast("array<int>"))
    )
    return decoded_df.withColumn(
        "text", F.make_valid_utf8(F.col("decoded").cast("string"))
    )


class _Encoder:
    """A per-task tokenizer that caches the token ids of previously seen segments."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Disable parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.tokenizer_json)
        data, token_offsets = flatten_bytes(vocabulary.token_bytes)
        is_char_start = np.append(data & 0xC0 != 0x80, True)
        self._n_bytes = np.diff(token_offsets)
        self._n_characters = np.diff(counts_to_offsets(is_char_start)[token_offsets])
        self._starts_midway = ~is_char_start[token_offsets[:-1]]
        self._forget()

    def encode(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
        """Yield each chunk of the batch with the token ids of its texts."""
        if self._pieces.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        chunks = [
            (chunk, *_split_at_whitespace(chunk["text"]))
            for chunk in iter_chunks([batch])
        ]
        all_segments = [self._pieces, *(segments for _, segments, _ in chunks)]
        # The dictionary is ordered by first appearance, so cached segments keep their indices.
        dict_array = pa.concat_arrays(all_segments).dictionary_encode()
        cursor = len(self._pieces)
        pa.default_memory_pool().release_unused()
        self._ids = pa.concat_arrays(
            [self._ids, *self._encode_new(dict_array.dictionary[cursor:])]
        )
        self._pieces = dict_array.dictionary
        for chunk, segments, text_offsets in chunks:
            ids = self._ids.take(dict_array.indices[cursor : cursor + len(segments)])
            cursor += len(segments)
            yield chunk, to_list_array(ids.values, ids.offsets.to_numpy()[text_offsets])

    def offsets(self, ids: pa.ListArray) -> Sequence[pa.ListArray]:
        flat_ids = ids.values.to_numpy()
        text_offsets = ids.offsets.to_numpy()
        char_offsets = counts_to_offsets(self._n_characters[flat_ids])
        text_starts = np.repeat(char_offsets[text_offsets[:-1]], np.diff(text_offsets))
        starts = char_offsets[:-1] - self._starts_midway[flat_ids]
        stops = char_offsets[1:]
        return [
            to_list_array((pos - text_starts).astype(np.int32), text_offsets)
            for pos in (starts, stops)
        ]

    def _encode_new(self, segments: pa.BinaryArray) -> Iterator[pa.ListArray]:
        for chunk in iter_chunks(
            [pa.record_batch({"text": segments})], limit=_LIBRARY_CALL_BYTES
        ):
            texts = chunk["text"]
            [encoding] = self._tokenizer.encode_batch_fast(
                [texts.cast(pa.string()).to_pylist()],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids, (_, segment_offsets) = np.array(encoding.ids, np.int32), flatten_bytes(
                texts
            )
            yield to_list_array(
                ids,
                np.searchsorted(counts_to_offsets(self._n_bytes[ids]), segment_offsets),
            )

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )


def _split_at_whitespace(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the segments of all texts and each text's offsets into that array.

    The pre-tokenizer pattern always starts a match at whitespace adjacent to non-whitespace, and
    matches the preceding input as if the text ended there, so splitting there is safe.
    """
    data, text_offsets = flatten_bytes(texts)
    space_indices = np.flatnonzero((data == 0x20) | (data == 0x0A))
    before, after = (data.take(space_indices + shift, mode="clip") for shift in (-1, 1))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    is_boundary[space_indices] |= _ENDS_SOLID[before] | (
        _OPENS_SOLID[after] & ~is_boundary[space_indices + 1]
    )
    segment_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, segment_offsets), np.searchsorted(
        segment_offsets, text_offsets
    )
