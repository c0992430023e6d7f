"""State machines for byte-level BPE: one encodes bytes to tokens, the other decodes bytes to text."""

import math
import struct
from collections.abc import Mapping
from itertools import pairwise
from os.path import commonprefix

MAX_TRANSITIONS = 400_000

_END_OF_PIECE = 256


class MergeTransducer:
    """A finite-state transducer that applies rank-ordered BPE merges to a piece in a single pass over its bytes.

    No merge crosses a token boundary of the final result, so the bytes before such a boundary can be tokenized
    independently. A nondeterministic machine would guess where the last, incomplete token starts; it can only
    start where the remaining bytes are a prefix of a vocabulary entry. A deterministic state represents all
    candidate starts. It buffers the bytes on which they still disagree, and a transition emits their common
    token prefix, so the lookahead depends on the vocabulary and not on the input.

    Transitions are computed lazily and cached. The cache is cleared when it reaches ``max_transitions``.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ) -> None:
        self._ranks = ranks
        self._unfinished = {token[:end] for token in ranks for end in range(len(token))}
        self._max_transitions = max_transitions
        # State ids are multiples of 257, so adding a symbol gives a unique transition key.
        self._states: dict[bytes, int] = {b"": 0}
        self._held_back: dict[int, bytes] = {0: b""}
        self._transitions: dict[int, tuple[bytes, int]] = {}

    def encode(self, piece: bytes) -> bytes:
        """Return the token ids of a piece, packed as little-endian unsigned 32-bit integers."""
        get_transition = self._transitions.get
        state = 0
        ids = []
        for symbol in (*piece, _END_OF_PIECE):
            emitted, state = get_transition(state + symbol) or self._add_transition(
                state, symbol
            )
            ids.append(emitted)
        return b"".join(ids)

    @property
    def lookahead(self) -> int:
        """The maximum number of bytes buffered by any cached state."""
        return max(map(len, self._states))

    def _add_transition(self, state: int, symbol: int) -> tuple[bytes, int]:
        buffer = self._held_back[state]
        if len(self._transitions) >= self._max_transitions:
            for table in (self._states, self._held_back, self._transitions):
                table.clear()
            self._state_of(b"")
            state = self._state_of(buffer)
        if symbol == _END_OF_PIECE:
            output_tokens = self._merge(buffer)
        else:
            buffer += bytes([symbol])
            candidates = [
                start
                for start in range(len(buffer) + 1)
                if buffer[start:] in self._unfinished
            ]
            output_tokens = (
                commonprefix([self._merge(buffer[:start]) for start in candidates])
                if candidates[0]
                else []
            )
        ids = struct.pack(
            f"<{len(output_tokens)}I", *map(self._ranks.__getitem__, output_tokens)
        )
        transition = self._transitions[state + symbol] = ids, self._state_of(
            buffer[sum(map(len, output_tokens)) :]
        )
        return transition

    def _state_of(self, buffer: bytes) -> int:
        state = self._states.setdefault(buffer, len(self._states) * (_END_OF_PIECE + 1))
        self._held_back.setdefault(state, buffer)
        return state

    def _merge(self, buffer: bytes) -> list[bytes]:
        """Apply BPE merges to a short buffer, lowest rank first, breaking ties by the leftmost pair."""
        get_rank = self._ranks.get
        tokens = [buffer[index : index + 1] for index in range(len(buffer))]
        pair_ranks = [
            get_rank(left + right, math.inf) for left, right in pairwise(tokens)
        ]
        while pair_ranks and (min_rank := min(pair_ranks)) < math.inf:
            index = pair_ranks.index(min_rank)
            tokens[index] += tokens.pop(index + 1)
            del pair_ranks[index]
            for pair_index in range(max(0, index - 1), min(index + 1, len(pair_ranks))):
                pair_ranks[pair_index] = get_rank(
                    tokens[pair_index] + tokens[pair_index + 1], math.inf
                )
        return tokens


# Well-formed UTF-8 (Unicode, table 3-7): maps each lead byte range to its valid continuation byte ranges.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_UTF8_SEQUENCES = {
    range(0xC2, 0xE0): (_CONTINUATION_BYTES,),
    range(0xE0, 0xE1): (range(0xA0, 0xC0), _CONTINUATION_BYTES),
    range(0xE1, 0xED): (_CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xED, 0xEE): (range(0x80, 0xA0), _CONTINUATION_BYTES),
    range(0xEE, 0xF0): (_CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xF0, 0xF1): (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xF1, 0xF4): (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    range(0xF4, 0xF5): (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
}
_CONTINUATIONS_BY_LEAD_BYTE = {
    lead: continuations
    for lead_range, continuations in _UTF8_SEQUENCES.items()
    for lead in lead_range
}


class IncrementalUtf8Decoder:
    """Decodes bytes that arrive in chunks, since a token may end in the middle of a character.

    An incomplete trailing character is buffered. Invalid bytes become U+FFFD regardless of chunk boundaries.
    """

    def __init__(self) -> None:
        self._unfinished = b""

    def feed(self, chunk: bytes) -> str:
        """Decode ``chunk`` and return the characters it completes."""
        data = self._unfinished + chunk
        expected, n_pending = (), 0
        # UTF-8 is self-synchronizing, so the last three bytes determine the state.
        for byte in data[-3:]:
            if expected and byte in expected[0]:
                expected, n_pending = expected[1:], n_pending + 1
            else:
                expected = _CONTINUATIONS_BY_LEAD_BYTE.get(byte, ())
                n_pending = 1
        n_complete = len(data) - (n_pending if expected else 0)
        self._unfinished = data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer, returning U+FFFD if the stream ends mid-character."""
        pending, self._unfinished = self._unfinished, b""
        return pending.decode(errors="replace")
