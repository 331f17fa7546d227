"""Vectorized byte-level byte-pair encoding (BPE) for batches of texts.

A batch's distinct pre-tokens are stored as one ragged array of symbols. Each pass merges the
lowest-ranked pair within every pre-token at once. Fully merged pre-tokens skip later passes.
"""

import json
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from loanatlas.llm.ragged import (
    texts_to_buffers,
    expand_ranges,
    lengths_to_offsets,
    run_starts,
    buffers_to_texts,
)

_LETTER, _NUMBER, _OTHER, _SPACE, _UNKNOWN = range(5)
# Suffixes that form a separate pre-token together with a leading apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class BytePairEncoder:
    """A byte-level BPE encoder that produces the same token ids as the `tokenizers` library."""

    def __init__(self, tokenizer_json: str):
        """Build the encoder from the contents of a tokenizer JSON file."""
        config = json.loads(tokenizer_json)
        _require_plain_byte_level(config)
        vocab = config["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        left, right, self._merged = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        ).T
        rank_by_id = np.full(max(vocab.values()) + 1, -1)
        rank_by_id[self._merged] = np.arange(len(merges))
        if (
            np.maximum(rank_by_id[left], rank_by_id[right]) >= np.arange(len(merges))
        ).any():
            raise ValueError(
                "Every merge must rank after the merges that make its parts."
            )
        self._pairs = pd.Index(left << 32 | right)
        self._byte_ids = np.array(
            [vocab[character] for character in _byte_characters()]
        )
        self._added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self._classes: dict[int, int] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each non-null text."""
        indices, text_offsets, _, offsets = self._tokenize(texts)
        return np.diff(lengths_to_offsets(np.diff(offsets)[indices])[text_offsets])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts as a flat array of token ids and per-text offsets."""
        indices, text_offsets, ids, offsets = self._tokenize(texts)
        lengths = np.diff(offsets)[indices]
        return (
            ids[expand_ranges(offsets[indices], lengths)[1]],
            lengths_to_offsets(lengths)[text_offsets],
        )

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Dictionary-encode the texts' pre-tokens and tokenize each dictionary entry.

        Returns dictionary indices with per-text offsets, then token ids with per-entry offsets.
        """
        data, offsets = texts_to_buffers(texts)
        added_starts, added_ends, added_ids = self._added_tokens(data, offsets)
        is_start = self._pre_token_starts(
            data, np.concatenate([offsets, added_starts, added_ends])
        )
        is_start[expand_ranges(added_starts + 1, added_ends - added_starts - 1)[1]] = (
            False
        )
        starts = np.flatnonzero(is_start)
        pre_tokens = buffers_to_texts(data, starts).dictionary_encode()
        ids, lengths = self._merge(*texts_to_buffers(pre_tokens.dictionary))
        indices = pre_tokens.indices.to_numpy().astype(np.int64)
        indices[np.searchsorted(starts, added_starts)] = len(lengths) + np.arange(
            len(added_starts)
        )
        ids = np.concatenate([ids, added_ids]).astype(np.uint32)
        lengths = np.concatenate([lengths, np.ones_like(added_starts)])
        return (
            indices,
            np.searchsorted(starts, offsets),
            ids,
            lengths_to_offsets(lengths),
        )

    def _merge(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all BPE merges and return the token ids and the token count per pre-token."""
        no_merge_rank = len(self._pairs)
        output_ids = np.full(len(data), -1)
        symbols = self._byte_ids[data]
        byte_positions = np.arange(len(data))
        lengths = np.diff(offsets)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(lengths):
            bounds = lengths_to_offsets(lengths)
            ranks[bounds[1:] - 1] = no_merge_rank
            min_ranks = np.minimum.reduceat(ranks, bounds[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            is_active = target_ranks != no_merge_rank
            finished_idx = np.flatnonzero(~is_active)
            output_ids[byte_positions[finished_idx]] = symbols[finished_idx]

            sites = _drop_overlapping_sites(
                np.flatnonzero(is_active & (ranks == target_ranks))
            )
            symbols[sites] = self._merged[ranks[sites]]
            is_active[sites + 1] = False
            new_positions = lengths_to_offsets(is_active)
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            byte_positions = byte_positions[active_idx]
            ranks = ranks[active_idx]
            sites = new_positions[sites]
            lengths = np.diff(new_positions[bounds])[min_ranks != no_merge_rank]
            ranks[sites - 1] = self._ranks(symbols[sites - 1], symbols[sites])
            ranks[sites] = self._ranks(
                symbols[sites], symbols.take(sites + 1, mode="clip")
            )
        return output_ids[output_ids >= 0], np.diff(
            lengths_to_offsets(output_ids >= 0)[offsets]
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right).astype(np.int32)
        return np.where(ranks < 0, len(self._pairs), ranks)

    def _added_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find added tokens in the texts and return their starts, ends and ids as three rows."""
        longest_first = sorted(self._added, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        matches = []
        if self._added and pattern.search(raw := data.tobytes()):
            for start, end in zip(offsets, offsets[1:]):
                matches += [
                    (*m.span(), self._added[m[0]])
                    for m in pattern.finditer(raw, start, end)
                ]
        return np.array(matches, np.int64).reshape(-1, 3).T

    def _pre_token_starts(self, data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return a mask of pre-token starts under the byte-level split pattern, plus the end.

        A pre-token is a run of characters of one class. The last whitespace character before other
        text is a separate pre-token, or a prefix of that text if it is a space. No pre-token
        crosses any of the `boundaries`.
        """
        classes = self._byte_classes(data)
        is_boundary = np.zeros(len(data) + 3, bool)
        is_boundary[boundaries] = True
        is_start = is_boundary[:-2] | np.append(run_starts(classes), True)

        is_space = classes == _SPACE
        last_space = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_boundary[1 : len(data)]
        )
        is_start[last_space + 1] = data[last_space] != ord(" ")
        while (is_continuation_byte := data[last_space] >> 6 == 2).any():
            last_space = last_space - is_continuation_byte
        is_start[last_space] = True

        apostrophes = np.flatnonzero(is_start[:-1] & (data == ord("'")))
        padded = np.pad(data, (0, 2))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, 1):
                matches = matches[
                    (padded[matches + offset] == byte) & ~is_boundary[matches + offset]
                ]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return is_start

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        table = bytes([*map(self._class_of, range(128)), *[_UNKNOWN] * 128])
        classes = np.frombuffer(bytearray(data).translate(table), np.uint8)
        non_ascii = np.flatnonzero(data >= 128)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        inverse, uniques = pd.factorize(code_points)
        class_lookup = np.array([*map(self._class_of, uniques.tolist())], np.uint8)
        classes[non_ascii] = np.repeat(
            class_lookup[inverse], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        )
        return classes

    def _class_of(self, code_point: int) -> int:
        """Classify a code point by probing `tokenizers`, so both use the same Unicode version."""
        if code_point not in self._classes:
            split = ByteLevel(add_prefix_space=False).pre_tokenize_str
            examples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
            matches = (
                kind
                for kind, c in examples.items()
                if len(split(c + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matches, _SPACE)
        return self._classes[code_point]


def _drop_overlapping_sites(sites: np.ndarray) -> np.ndarray:
    """Resolve overlapping merge sites, as in "aaaa", by keeping every other one from the left."""
    is_run_start = run_starts(sites - np.arange(len(sites)))
    return sites[(sites - np.maximum.accumulate(sites * is_run_start)) & 1 == 0]


def _byte_characters() -> list[str]:
    """Return the byte-to-Unicode table.

    Printable bytes other than space map to themselves; the rest map to code points from U+0100.
    """
    fallbacks = iter(range(256, 512))
    return [
        chr(b if chr(b).isprintable() and b != ord(" ") else next(fallbacks))
        for b in range(256)
    ]


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE, without a normalizer, is supported."
        )
