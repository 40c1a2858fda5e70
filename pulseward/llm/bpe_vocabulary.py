"""Byte-level BPE vocabulary with vectorised, speculative encoding.

A token sequence is the BPE encoding of its text if and only if each adjacent pair is the encoding of
its own text. A cheap greedy longest-match encoding can therefore be verified pair by pair, and only
words with an incompatible pair fall back to full BPE merging.
"""

import heapq
import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from pulseward.llm.arrays import flatten_string_array, offsets, segment_ids

_NO_MERGE_RANK = np.iinfo(np.int32).max
# Merging in rounds is quadratic in word length, so longer words use a heap.
_MAX_BYTES_IN_ROUNDS = 64
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


class Vocabulary:
    """Array-backed storage for tokens, ranked merges and a token trie.

    Encodings are aligned with the input bytes: each token's id is stored at the position of its first
    byte, and all other positions hold -1.
    """

    def __init__(
        self,
        token_to_id: dict[bytes, int],
        merges: list[tuple[bytes, bytes]],
        special_tokens: dict[str, int],
    ):
        self.specials = special_tokens
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        id_to_token |= {
            token_id: text.encode() for text, token_id in special_tokens.items()
        }
        self.size = max(id_to_token) + 1
        self.spellings = pa.array(
            [id_to_token.get(token_id, b"") for token_id in range(self.size)],
            pa.large_binary(),
        )
        self._of_byte = np.array(
            [token_to_id[bytes([byte])] for byte in range(256)], np.int32
        )

        merge_table = np.array(
            [
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in merges
            ],
            np.int32,
        )
        self._left, self._right, self._merged = merge_table.reshape(-1, 3).T.copy()
        self._pairs = pd.Index(self._left.astype(np.int64) * self.size + self._right)
        ranks = np.arange(len(merges))
        self._born = np.full(self.size, -1)
        self._born[self._merged] = ranks
        max_child_rank = np.maximum(self._born[self._left], self._born[self._right])
        if (self._born[self._merged] != ranks).any() or (max_child_rank >= ranks).any():
            raise ValueError(
                "each token must come from one merge, ranked after those of its parts"
            )
        self._build_trie()

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file, raising ``ValueError`` unless it is plain byte-level BPE."""
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            (
                model["type"],
                pre_tokenizer.get("type"),
                pre_tokenizer.get("use_regex", True),
            )
            != ("BPE", "ByteLevel", True)
            or config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
            or any(
                token[option]
                for token in added_tokens
                for option in ("lstrip", "rstrip", "single_word")
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        # The file stores printable bytes unchanged and maps the rest, in order, to code points from U+0100.
        remapped_bytes = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        to_latin = dict(enumerate(remapped_bytes, 256))
        token_bytes = {
            token: token.translate(to_latin).encode("latin-1")
            for token in model["vocab"]
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            {
                token_bytes[token]: token_id
                for token, token_id in model["vocab"].items()
            },
            [(token_bytes[left], token_bytes[right]) for left, right in pairs],
            {token["content"]: token["id"] for token in added_tokens},
        )

    def _build_trie(self) -> None:
        """Build a trie of the tokens whose text BPE-encodes to the token itself. Edge n leads to node n + 1."""
        data, bounds = flatten_string_array(self.spellings)
        first_tokens = np.append(self.merge(data, np.diff(bounds)), -1)[bounds[:-1]]
        reachable_ids = np.flatnonzero(first_tokens == np.arange(self.size))
        edges: dict[int, int] = {}
        terminal_nodes = []
        for token in self.spellings.take(reachable_ids).to_pylist():
            node = 0
            for byte in token:
                node = edges.setdefault(node * 256 + byte, len(edges) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(list(edges))
        self._token_at = np.full(len(edges) + 1, -1, np.int32)
        self._token_at[terminal_nodes] = reachable_ids

    def encode(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the BPE encoding of concatenated words, aligned with the bytes of ``data``."""
        tokens = self.propose(data, lengths)
        starts = np.flatnonzero(tokens >= 0)
        word_ids = segment_ids(lengths)[starts]
        pairs = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        needs_fallback = np.zeros(len(lengths), bool)
        needs_fallback[
            word_ids[
                pairs[
                    ~self.compatible(tokens[starts[pairs]], tokens[starts[pairs + 1]])
                ]
            ]
        ] = True
        fallback_mask = np.repeat(needs_fallback, lengths)
        tokens[fallback_mask] = self.merge(data[fallback_mask], lengths[needs_fallback])
        return tokens

    def propose(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the greedy longest-match encoding."""
        bounds = offsets(lengths)
        word_end = np.repeat(bounds[1:], lengths)
        longest_match = np.empty(len(data), np.int32)
        match_end = np.empty(len(data), np.int64)
        positions = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        depth = 0
        while len(positions):
            node = self._edges.get_indexer(node * 256 + data[positions + depth]) + 1
            depth += 1
            token = self._token_at[node]
            matched = np.flatnonzero(token >= 0)
            longest_match[positions[matched]], match_end[positions[matched]] = (
                token[matched],
                positions[matched] + depth,
            )
            active = np.flatnonzero(
                (node > 0) & (positions + depth < word_end[positions])
            )
            positions, node = positions[active], node[active]

        tokens = np.full(len(data), -1, np.int32)
        positions = bounds[:-1][lengths > 0]
        while len(positions):
            tokens[positions] = longest_match[positions]
            positions = match_end[positions[match_end[positions] < word_end[positions]]]
        return tokens

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each token pair is the BPE encoding of its concatenated text.

        Undoes the merges next to the token boundary, latest first, and looks for a merge across the
        boundary that would have applied earlier. Ties in rank go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        rank_limit = np.full(len(left), _NO_MERGE_RANK)
        while len(pair_indices):
            crosses_boundary = self._rank(left, right) < rank_limit
            is_compatible[pair_indices[crosses_boundary]] = False
            latest_rank = np.maximum(self._born[left], self._born[right])
            active = np.flatnonzero(~crosses_boundary & (latest_rank >= 0))
            pair_indices = pair_indices[active]
            left = left[active]
            right = right[active]
            latest_rank = latest_rank[active]
            undo_right = self._born[right] == latest_rank
            left = np.where(undo_right, left, self._right[latest_rank])
            right = np.where(undo_right, self._left[latest_rank], right)
            rank_limit = latest_rank + undo_right
        return is_compatible

    def merge(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Run standard BPE: merge the lowest-rank pair, leftmost first, until no merge applies."""
        tokens = self._of_byte[data]
        is_short = lengths <= _MAX_BYTES_IN_ROUNDS
        short_mask = np.repeat(is_short, lengths)
        tokens[short_mask] = self._merge_in_rounds(
            tokens[short_mask], lengths[is_short & (lengths > 0)]
        )
        for start, length in zip(
            offsets(lengths)[:-1][~is_short], lengths[~is_short], strict=True
        ):
            tokens[start : start + length] = self._merge_by_heap(
                tokens[start : start + length].tolist()
            )
        return tokens

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left.astype(np.int64) * self.size + right)
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)

    def _merge_in_rounds(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply one merge per word in each round until no merges remain."""
        positions = np.arange(len(tokens))
        while len(positions):
            bounds = offsets(lengths)
            ranks = np.append(
                self._rank(tokens[positions[:-1]], tokens[positions[1:]]),
                _NO_MERGE_RANK,
            )
            ranks[bounds[1:] - 1] = _NO_MERGE_RANK
            rank, best = np.divmod(
                np.minimum.reduceat(
                    ranks * len(positions) + np.arange(len(positions)), bounds[:-1]
                ),
                len(positions),
            )
            active = rank < _NO_MERGE_RANK
            best = best[active]
            tokens[positions[best]], tokens[positions[best + 1]] = (
                self._merged[rank[active]],
                -1,
            )
            keep_mask = np.repeat(active, lengths)
            keep_mask[best + 1] = False
            positions = positions[keep_mask]
            lengths = lengths[active] - 1
        return tokens

    def _merge_by_heap(self, tokens: list[int]) -> list[int]:
        size = len(tokens)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(pos: int) -> None:
            if (
                pos >= 0
                and next_pos[pos] < size
                and (pair_key := tokens[pos] * self.size + tokens[next_pos[pos]])
                in self._pairs
            ):
                heapq.heappush(
                    heap,
                    (
                        self._pairs.get_loc(pair_key),
                        pos,
                        tokens[pos],
                        tokens[next_pos[pos]],
                    ),
                )

        for pos in range(size):
            push_candidate(pos)
        while heap:
            rank, pos, left, right = heapq.heappop(heap)
            if tokens[pos] == left and tokens[next_pos[pos]] == right:
                tokens[pos], tokens[next_pos[pos]] = int(self._merged[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return tokens
