"""Tokenize Arrow columns with a pretrained tokenizer, producing the same ids as its own library.

Texts are split into words at boundaries that no token spans. This bounds memory use for long texts and lets a batch
encode each distinct word once. Safe split points depend on the tokenizer, so each fast path is validated against the
library at load time and is enabled only if the output matches.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kerbline.llm.arrays import (
    BATCH_BYTES,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
)

# Bytes of context needed on either side to decide whether a split point is safe.
CONTEXT_BYTES = 4
_SPLIT_RULES = ("before_space", "after_newline", "after_letter")
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Latin, Greek and Cyrillic letters lie below this code point.
_ALPHABETIC_END = 0x500
_MAX_PLAIN_LETTERS = 32


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_encoder(path: str) -> Encoder:
    """Load an encoder from a ``tokenizers`` .json or ``sentencepiece`` .model file. Executors get it by broadcast."""
    return Encoder(path)


class _LetterMerger:
    """Vectorised BPE encoder for words that consist of letters with an optional leading space."""

    def __init__(self, tokenizer: Tokenizer, model: dict) -> None:
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""

        def to_symbol_ids(text: str) -> list[int]:
            text = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            pieces = [
                piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
            ]
            in_vocabulary = len(pieces) == 1 and all(
                {s, s + suffix} <= vocabulary.keys() for s in pieces[0]
            )
            return [vocabulary[symbol] for symbol in pieces[0]] if in_vocabulary else []

        symbol_table = [
            to_symbol_ids(chr(code)) if chr(code).isalpha() else []
            for code in range(_ALPHABETIC_END)
        ]
        letters = "".join(
            chr(code) for code, symbols in enumerate(symbol_table) if symbols
        )
        symbol_table[ord(" ")] = to_symbol_ids(" a")[:-1]
        self.pattern = f"^ ?[{letters}]{{1,{_MAX_PLAIN_LETTERS}}}$" if letters else "^$"
        self._spellings = pa.array(symbol_table, _TOKEN_IDS_TYPE)
        self._final = np.arange(max(vocabulary.values()) + 1)
        for symbol in {symbol for symbols in symbol_table for symbol in symbols}:
            self._final[symbol] = vocabulary[tokenizer.id_to_token(symbol) + suffix]
        self._pairs = pd.Index(
            [
                vocabulary[left] << 32 | vocabulary[right]
                for left, right in model["merges"]
            ]
        )
        self._merged = np.array(
            [vocabulary[left + right] for left, right in model["merges"]]
        )

    def encode(self, words: pa.Array) -> pa.Array:
        code_points = np.frombuffer(
            flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        char_symbols = self._spellings.take(code_points)
        offsets = char_symbols.offsets.to_numpy()[
            lengths_to_offsets(pc.utf8_length(words).to_numpy())
        ]
        symbols = char_symbols.values.to_numpy().copy()
        lengths = np.diff(offsets)
        symbols[offsets[1:] - 1] = self._final[symbols[offsets[1:] - 1]]
        ids = np.full(len(symbols), -1, np.int32)
        max_length = int(lengths.max(initial=0))
        # Process words of equal length as a matrix. After one merge each, unfinished words carry over to the next length.
        starts = np.empty(0, np.int64)
        rows = np.empty((0, max_length), np.int64)
        for length in range(max_length, 0, -1):
            positions = np.arange(length)
            new_starts = offsets[:-1][lengths == length]
            starts = np.r_[starts, new_starts]
            rows = np.vstack([rows, symbols[new_starts[:, None] + positions]])
            ranks = self._pairs.get_indexer((rows[:, :-1] << 32 | rows[:, 1:]).ravel())
            # Pairs without a merge rule have rank -1, which sorts last when viewed as unsigned.
            ranks = np.c_[ranks.reshape(len(rows), length - 1), np.full(len(rows), -1)]
            merge_idx = ranks.view(np.uint64).argmin(axis=1)
            best_ranks = ranks[np.arange(len(rows)), merge_idx]
            done = best_ranks < 0
            ids[starts[done, None] + positions] = rows[done]
            starts = starts[~done]
            rows = rows[~done]
            merge_idx = merge_idx[~done]
            rows = np.where(
                positions[:-1] < merge_idx[:, None], rows[:, :-1], rows[:, 1:]
            )
            rows[np.arange(len(rows)), merge_idx] = self._merged[best_ranks[~done]]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(ids >= 0)[offsets].astype(np.int32), ids[ids >= 0]
        )


class Encoder:
    """Encodes text without adding special tokens, truncating or padding. Special tokens in the input get their ids."""

    def __init__(self, path: str) -> None:
        self._cuts: list[str] = []
        self._merger = self._token_texts = merger = None
        if path.endswith(".model"):
            self._library = SentencePieceProcessor(model_file=path)
            self.n_ids = self._library.vocab_size()
        else:
            self._library = Tokenizer.from_file(path)
            self._library.no_truncation()
            self._library.no_padding()
            self.n_ids = max(self._library.get_vocab().values()) + 1
            model = json.loads(self._library.to_str())["model"]
            if model.get("merges") and self._library.pre_tokenizer:
                if not any(
                    model[option]
                    for option in (
                        "dropout",
                        "continuing_subword_prefix",
                        "ignore_merges",
                    )
                ):
                    merger = _LetterMerger(self._library, model)
            if self._library.decoder is None:
                self._token_texts = pa.array(
                    [
                        self._library.id_to_token(token_id)
                        for token_id in range(self.n_ids)
                    ]
                )
        self._choose_shortcuts(merger)

    def __setstate__(self, state: dict) -> None:
        # Unpickling happens on an executor, where Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        vars(self).update(state)

    def _choose_shortcuts(self, merger: _LetterMerger | None) -> None:
        """Enable the fast paths that match the library on all short combinations of representative characters."""
        probes = ["".join(characters) for characters in product("sAé1 \n.'", repeat=4)]
        probes += [f"one{token} two {token}" for token in self._added_tokens()] + [
            "Some longer words, übrigens."
        ]
        expected = [token_id for ids in self.encode_whole(probes) for token_id in ids]

        def matches_library() -> bool:
            return self.encode(pa.array(probes))[0].tolist() == expected

        for rule in _SPLIT_RULES:
            self._cuts.append(rule)
            if not matches_library():
                self._cuts.pop()
        self._merger = merger
        if not matches_library():
            self._merger = None

    def _added_tokens(self) -> list[str]:
        if isinstance(self._library, Tokenizer):
            return [
                token.content
                for token in self._library.get_added_tokens_decoder().values()
            ]
        return []

    def encode_whole(self, texts: list[str]) -> list[list[int]]:
        """Encode each text directly with the library, bypassing the fast paths."""
        if isinstance(self._library, Tokenizer):
            return [
                encoding.ids
                for encoding in self._library.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        return self._library.encode(texts, num_threads=1)

    def safe_places(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes before which the UTF-8 text ``data`` can be split without changing its tokens."""
        non_space = data > 32
        # Non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
        possible_spaces = np.flatnonzero((data == 0xC2) | (data - np.uint8(0xE1) < 3))
        for offset in range(3):
            non_space[np.minimum(possible_spaces + offset, len(data) - 1)] = False
        safe = np.zeros(len(data), bool)
        between_non_spaces = non_space[:-2] & non_space[2:]
        if "before_space" in self._cuts:
            safe[1:-1] |= between_non_spaces & (data[1:-1] == 32)
        if "after_newline" in self._cuts:
            safe[2:] |= between_non_spaces & (data[1:-1] == 10)
        if "after_letter" in self._cuts:
            safe[1:] |= ((data[:-1] | 32) - np.uint8(ord("a")) < 26) & (
                data[1:] - np.uint8(ord("!")) < 15
            )
        return safe

    def _batches(
        self, texts: pa.Array, batch_bytes: int
    ) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
        """Split the concatenated ``texts`` into batches of similar byte size, at safe points within a text if needed.

        Yields the token ids of the distinct words, each word's dictionary index, and the number of words in the batch
        before each text boundary: zero if the boundary precedes the batch, all of them if it follows the batch.
        """
        if not isinstance(self._library, Tokenizer):
            # SentencePiece prepends a space to its input, so give every word a leading space here and strip it later.
            texts = pc.binary_join_element_wise(
                "", texts.cast(pa.string()), " ", null_handling="replace"
            )
        data, offsets = flatten_bytes(texts)
        last_split = 0
        for start, end in pairwise(
            np.linspace(0, len(data), -(-len(data) // batch_bytes) + 1).astype(np.int64)
        ):
            context_start = max(0, start - CONTEXT_BYTES)
            safe = np.append(
                self.safe_places(data[context_start : end + CONTEXT_BYTES]), False
            )
            safe[offsets[(offsets > start) & (offsets <= end)] - context_start] = True
            splits = np.r_[
                last_split,
                start
                + 1
                + np.flatnonzero(
                    safe[start + 1 - context_start : end + 1 - context_start]
                ),
            ]
            if len(splits) > 1:
                words = pc.dictionary_encode(to_binary_array(data, splits))
                word_offsets = np.searchsorted(splits[1:], offsets, side="right")
                yield self._encode_words(words.dictionary), words.indices, word_offsets
                last_split = splits[-1]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        fast_path, parts = np.zeros(len(words), bool), []
        if self._merger:
            strings = words.view(pa.string())
            fast_path = pc.match_substring_regex(
                strings, self._merger.pattern
            ).to_numpy(zero_copy_only=False)
            parts.append(self._merger.encode(strings.filter(fast_path)))
        prefix_length = 0 if isinstance(self._library, Tokenizer) else 1
        fallback = [
            word[prefix_length:].decode(errors="replace")
            for word in words.filter(~fast_path).to_pylist()
        ]
        parts += [
            pa.array(self.encode_whole(fallback[i : i + 1000]), _TOKEN_IDS_TYPE)
            for i in range(0, len(fallback), 1000)
        ]
        return pa.concat_arrays(parts).take(
            np.where(
                fast_path, fast_path.cumsum(), fast_path.sum() + (~fast_path).cumsum()
            )
            - 1
        )

    def count(self, texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> np.ndarray:
        """Count the tokens in each text without materialising its token ids."""
        offsets = np.zeros(len(texts) + 1, np.int64)
        for word_tokens, word_indices, word_offsets in self._batches(
            texts, batch_bytes
        ):
            offsets += lengths_to_offsets(
                word_tokens.value_lengths().take(word_indices).to_numpy()
            )[word_offsets]
        return np.diff(offsets)

    def encode(
        self, texts: pa.Array, batch_bytes: int = BATCH_BYTES
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` as little-endian uint32, and the offsets delimiting each text."""
        parts = [np.empty(0, np.int32)]
        offsets = np.zeros(len(texts) + 1, np.int64)
        for word_tokens, word_indices, word_offsets in self._batches(
            texts, batch_bytes
        ):
            batch_tokens = word_tokens.take(word_indices)
            parts.append(batch_tokens.values.to_numpy())
            offsets += batch_tokens.offsets.to_numpy()[word_offsets]
        return np.concatenate(parts, dtype="<u4", casting="unsafe"), offsets

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode ``ids`` into the same texts as the library, including special tokens."""
        if self._token_texts is not None:
            # A tokenizer without a decoder joins the tokens with spaces.
            return pc.binary_join(
                pa.ListArray.from_arrays(
                    offsets.astype(np.int32), self._token_texts.take(ids)
                ),
                " ",
            )
        options = (
            {"skip_special_tokens": False}
            if isinstance(self._library, Tokenizer)
            else {}
        )
        texts = [
            self._library.decode(ids[start:end].tolist(), **options)
            for start, end in pairwise(offsets)
        ]
        return pa.array(texts, pa.string())
