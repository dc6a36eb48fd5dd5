"""State machines for byte-level BPE: a bytes-to-tokens transducer and an incremental UTF-8 decoder."""

from __future__ import annotations

import math
from collections.abc import Mapping

# A candidate tokenization: its completed tokens and the number of pending bytes they cover.
_Hypothesis = tuple[tuple[int, ...], int]


def compile_merges(ranks: Mapping[bytes, int]) -> dict[int, tuple[int, int]]:
    """Map each token to the pair of tokens it is merged from, omitting tokens that no merge produces."""
    if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
        raise ValueError(f"The vocabulary has no token for the byte {missing[0]}")
    merges: dict[int, tuple[int, int]] = {}
    for token, rank in ranks.items():
        parts = [bytes([byte]) for byte in token]
        while len(parts) > 2:
            min_rank, pos = min(
                (ranks.get(a + b, math.inf), i)
                for i, (a, b) in enumerate(zip(parts, parts[1:]))
            )
            if min_rank == math.inf:
                break
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        if len(parts) == 2:
            if any(len(part) > 1 and ranks[part] > rank for part in parts):
                raise ValueError(
                    f"Token {rank} is merged from a later token, so the ranks are no order of merges"
                )
            merges[rank] = ranks[parts[0]], ranks[parts[1]]
    return merges


class BpeTransducer:
    """Encodes bytes from left to right, with one table lookup per byte.

    A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded in isolation, yields
    the same two tokens. A nondeterministic transducer therefore only has to guess token boundaries and check each token
    against the previous one. This class determinizes it by subset construction. A state holds the active hypotheses,
    and a token is emitted once they all agree on it, so the lookahead depends on the vocabulary rather than the input.
    States and transitions are built lazily, and the cache is cleared when it reaches `max_moves` transitions.
    """

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        merges: Mapping[int, tuple[int, int]],
        max_moves: int = 300_000,
    ):
        self._halves, self._max_moves = merges, max_moves
        self._merged = {pair: token for token, pair in merges.items()}
        self._tokens = {
            token_bytes: rank
            for token_bytes, rank in ranks.items()
            if len(token_bytes) == 1 or rank in merges
        }
        self._lengths = {
            rank: len(token_bytes) for token_bytes, rank in self._tokens.items()
        }
        self._unfinished = {
            token_bytes[:end]
            for token_bytes in self._tokens
            for end in range(1, len(token_bytes))
        }
        self._moves: dict[int, tuple[tuple[int, ...], int]] = {}
        self._forget()

    def encode(self, data: bytes) -> list[int]:
        """Encode `data` as a list of token ids."""
        get_transition = self._moves.get
        state = 0
        tokens = []
        for byte in data:
            emitted, state = get_transition(state << 8 | byte) or self._determinise(
                state, byte
            )
            tokens += emitted
        _, hypotheses = self._states[state]
        tokens += hypotheses[-1][0]
        return tokens

    def _forget(self) -> None:
        """Reset the cache to the start state. A state's last hypothesis always covers all of its pending bytes."""
        self._states: list[tuple[bytes, tuple[_Hypothesis, ...]]] = [(b"", (((), 0),))]
        self._numbers = {b"": 0}
        self._moves.clear()

    def _determinise(self, state: int, byte: int) -> tuple[tuple[int, ...], int]:
        pending, hypotheses = self._states[state]
        if len(self._moves) >= self._max_moves:
            self._forget()
            state = self._number(pending, hypotheses)
        pending += bytes([byte])
        encoding = self._close(pending, hypotheses)
        active = [
            hypothesis
            for hypothesis in hypotheses
            if pending[hypothesis[1] :] in self._unfinished
        ]
        prefix_len = len(encoding)
        for tokens, _ in active:
            while tokens[:prefix_len] != encoding[:prefix_len]:
                prefix_len -= 1
        active.append((encoding, len(pending)))
        if prefix_len:
            n_consumed = sum(map(self._lengths.get, encoding[:prefix_len]))
            pending, active = pending[n_consumed:], [
                (tokens[prefix_len:], end - n_consumed) for tokens, end in active
            ]
        transition = self._moves[state << 8 | byte] = encoding[
            :prefix_len
        ], self._number(pending, tuple(active))
        return transition

    def _number(self, pending: bytes, hypotheses: tuple[_Hypothesis, ...]) -> int:
        state_id = self._numbers.setdefault(pending, len(self._states))
        if state_id == len(self._states):
            self._states.append((pending, hypotheses))
        return state_id

    def _close(
        self, pending: bytes, hypotheses: tuple[_Hypothesis, ...]
    ) -> tuple[int, ...]:
        """Encode the pending bytes as if the input ended here. Exactly one hypothesis leads to this encoding."""
        for tokens, end in hypotheses:
            last_token = self._tokens.get(pending[end:])
            if last_token is not None and (
                not tokens or self._stay_apart(tokens[-1], last_token)
            ):
                return (*tokens, last_token)
        raise ValueError(f"The merges do not encode {pending!r}")

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE preserves the boundary between two adjacent tokens.

        Undo the merges at the boundary in reverse order, checking whether a merge across it would have applied first.
        """
        merges, rank_limit = self._halves, math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if left in merges and (left > right or right not in merges):
                rank_limit, left = left, merges[left][1]
            elif right in merges:
                rank_limit, right = (
                    right + 1,
                    merges[right][0],
                )  # The leftmost merge applies first when ranks tie.
            else:
                return True
        return False


class Utf8StreamDecoder:
    """Decodes UTF-8 incrementally, buffering an incomplete trailing character. Invalid bytes become U+FFFD."""

    def __init__(self) -> None:
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        """Decode `chunk` and return the characters it completes."""
        data = self._held + chunk
        # Track the bytes seen and still needed for the last character. Only the last three bytes can affect this.
        n_seen = n_needed = 0
        for byte in data[-3:]:
            if 0xC2 <= byte <= 0xF4:
                n_seen = 1
                n_needed = 1 + (byte >= 0xE0) + (byte >= 0xF0)
            elif 0x80 <= byte <= 0xBF and n_needed > 1:
                n_seen, n_needed = n_seen + 1, n_needed - 1
            else:
                n_seen = n_needed = 0
        complete, self._held = data[: len(data) - n_seen], data[len(data) - n_seen :]
        return complete.decode(errors="replace")

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for a new stream."""
        buffered, self._held = self._held, b""
        return buffered.decode(errors="replace")
