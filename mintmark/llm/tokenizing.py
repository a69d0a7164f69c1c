"""Cached tokenization of pre-tokens, the text segments whose boundaries no token crosses.

A small set of pre-tokens makes up most of a corpus, so each is encoded once by the tokenizer library and cached by its
64-bit hash. The resulting token ids match the library's output for the full text.
"""

import json
import os
import re
from base64 import b64decode
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import Protocol

import numpy as np
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from mintmark.llm.arrays import segmented_arange

# A worker's cache is cleared when full, at which point it uses about 100 MB.
MAX_CACHED_PRETOKENS = 1 << 21
MAX_CACHED_IDS = 1 << 23
PRETOKEN_BATCH_SIZE = 1 << 16

# Pre-tokenization regex for byte-level BPE (Radford et al., 2019). Rank files do not include it.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Safe split point: no match or lookahead in that pattern crosses from the end of a word into a space.
_WORD_END = re.compile(r"(?<=\S)(?= )")


class HashTable:
    """A vectorized open-addressing hash table that maps 64-bit hashes to non-negative numbers."""

    def __init__(self, capacity: int, kind: type = np.int32):
        num_slots = 1 << (2 * max(capacity, 1) - 1).bit_length()
        self.keys = np.zeros(num_slots, np.uint64)
        self.values = np.full(num_slots, -1, kind)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, stopping at the first empty slot if the key is absent."""
        mask = len(self.keys) - 1
        slots = keys.view(np.int64) & mask
        pending = np.flatnonzero(self.keys[slots] != keys)
        while len(pending):
            pending = pending[self.values[slots[pending]] >= 0]
            slots[pending] = (slots[pending] + 1) & mask
            pending = pending[self.keys[slots[pending]] != keys[pending]]
        return slots

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if it is absent."""
        return self.values[self._slots(keys)]

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert or update entries. Keys must be distinct, and the total entry count must not exceed the capacity."""
        while len(keys):
            slots = self._slots(keys)
            self.keys[slots] = keys
            is_stored = self.keys[slots] == keys
            self.values[slots[is_stored]] = values[is_stored]
            keys = keys[~is_stored]
            values = values[~is_stored]


class Encoder(Protocol):
    def split(self, text: bytes) -> list[bytes]:
        """Split UTF-8 text into pre-tokens."""

    def encode(self, pretokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count of each pre-token."""


def _split_with_leading_whitespace(text: bytes) -> list[bytes]:
    """Split text into words, preserving each word's leading whitespace."""
    return (
        list(map(str.encode, _WORD_END.split(text.decode(errors="replace"))))
        if text
        else []
    )


def _flatten_token_ids(encoded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(
        map(len, encoded), np.int64
    )


class WordEncoder:
    """Encoder for ``tokenizers`` files. Pre-tokens are words, with leading whitespace kept only for byte-level BPE."""

    def __init__(self, content: bytes):
        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(content)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        keeps_spaces = (
            is_byte_level
            and not config["normalizer"]
            and not any(token["rstrip"] for token in added_tokens)
        )
        self.split = _split_with_leading_whitespace if keeps_spaces else bytes.split
        test_text = " One,  two\t3\n\nit's \x0b\x0c\r. "
        expected_ids = self.tokenizer.encode(test_text, add_special_tokens=False).ids
        unsupported_tokens = [
            token for token in added_tokens if len(token["content"].split()) != 1
        ]
        if (
            unsupported_tokens
            or expected_ids != self.encode(self.split(test_text.encode()))[0].tolist()
        ):
            raise ValueError(
                "Only tokenizers that drop white space, or plain byte-level ones, work word by word."
            )

    def encode(self, pretokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = [pretoken.decode(errors="replace") for pretoken in pretokens]
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32), np.bincount(
            np.array(encoding.word_ids, int), minlength=len(words)
        )


class RankEncoder:
    """Encoder for ``tiktoken`` rank files trained with ``BYTE_LEVEL_PATTERN``. It has no special tokens."""

    def __init__(self, content: bytes):
        ranks = {
            b64decode(token): int(rank)
            for token, rank in map(bytes.split, content.strip().splitlines())
        }
        self.encoding = Encoding(
            "ranks",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    split = staticmethod(_split_with_leading_whitespace)

    def encode(self, pretokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_token_ids(
            [self.encoding.encode_ordinary(pretoken.decode()) for pretoken in pretokens]
        )


class PieceEncoder:
    """Encoder for SentencePiece models without normalization. A pre-token starts at a run of spaces or a newline."""

    def __init__(self, content: bytes):
        self.processor = SentencePieceProcessor(model_proto=content)
        pieces = self.processor.id_to_piece(list(range(self.processor.vocab_size())))
        crosses_boundary = any(
            "▁" in piece.lstrip("▁") or "\n" in piece for piece in pieces
        )
        prefix_ids = self.processor.encode("\n")
        if (
            crosses_boundary
            or self.processor.unk_id() in prefix_ids
            or self.processor.normalize("Ａ  b\n") != "▁Ａ▁▁b\n"
        ):
            raise ValueError(
                "Only SentencePiece models with byte fallback and without normalisation are supported."
            )
        self.lead = len(prefix_ids)

    @staticmethod
    def split(text: bytes) -> list[bytes]:
        if not text:
            return []
        prefixed = b" " + text.replace("▁".encode(), b" ")
        # 0xFF never occurs in valid UTF-8, so it is safe to use as a delimiter.
        return (
            prefixed.replace(b" ", b"\xff ")
            .replace(b" \xff", b" ")
            .replace(b"\n", b"\xff\n")[1:]
            .split(b"\xff")
        )

    def encode(self, pretokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # The model prepends a space to every input. Add a newline so that space cannot merge with the pre-token.
        prefixed = ["\n" + pretoken.decode(errors="replace") for pretoken in pretokens]
        return _flatten_token_ids(
            [ids[self.lead :] for ids in self.processor.encode(prefixed, num_threads=1)]
        )


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, broadcast so that executors do not need a local copy."""

    content: bytes
    suffix: str

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a ``.json``, ``.model`` or ``.tiktoken`` file and validate that it can encode pre-tokens independently.

        Relative paths are resolved against the ``TOKENIZER_DIR`` environment variable, if set.
        """
        file_path = Path(os.environ.get("TOKENIZER_DIR", "")) / path
        vocabulary = cls(file_path.read_bytes(), file_path.suffix)
        vocabulary.encoder()
        return vocabulary

    def encoder(self) -> Encoder:
        return {".model": PieceEncoder, ".tiktoken": RankEncoder}.get(
            self.suffix, WordEncoder
        )(self.content)


class TokenCache:
    """Per-worker cache of token ids by pre-token. Entry i holds the ids ``pool[borders[i]:borders[i + 1]]``."""

    def __init__(self, encoder: Encoder, capacity: int = MAX_CACHED_PRETOKENS):
        self.encoder, self.capacity = encoder, capacity
        self._clear()

    def _clear(self) -> None:
        self.table, self.size = HashTable(self.capacity), 0
        self.borders, self.pool = np.zeros(self.capacity + 1, np.int64), bytearray()

    def _entries(self, pretokens: list[bytes], hashes: np.ndarray) -> np.ndarray:
        if (
            self.size + len(hashes) > self.capacity
            or self.borders[self.size] > MAX_CACHED_IDS
        ):
            self._clear()
        entries = self.table.get(hashes)
        misses = np.flatnonzero(entries < 0)
        if len(misses):
            keys, first_indices, inverse_indices = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            ids, token_counts = self.encoder.encode(
                [pretokens[index] for index in misses[first_indices].tolist()]
            )
            new_entries = np.arange(self.size, self.size + len(keys))
            self.table.put(keys, new_entries)
            self.borders[new_entries + 1] = self.borders[self.size] + np.cumsum(
                token_counts
            )
            self.pool += ids.astype("<u4").tobytes()
            self.size += len(keys)
            entries[misses] = new_entries[inverse_indices]
        return entries

    def encode(
        self, pretokens: list[bytes], hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids (little-endian uint32) and the token count of each pre-token."""
        ids = [np.empty(0, "<u4")]
        lengths = [np.empty(0, np.int64)]
        step = min(2 * PRETOKEN_BATCH_SIZE, self.capacity)
        for offset in range(0, len(pretokens), step):
            entries = self._entries(
                pretokens[offset : offset + step], hashes[offset : offset + step]
            )
            starts = self.borders[entries]
            counts = self.borders[entries + 1] - starts
            ids.append(
                np.frombuffer(self.pool, "<u4")[
                    np.repeat(starts, counts) + segmented_arange(counts)
                ]
            )
            lengths.append(counts)
        return np.concatenate(ids), np.concatenate(lengths)


@lru_cache(maxsize=1)
def worker_cache(vocabulary: Vocabulary) -> TokenCache:
    """Return this worker process's token cache, which is reused across tasks."""
    return TokenCache(vocabulary.encoder())
