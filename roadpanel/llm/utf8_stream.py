"""Incremental UTF-8 decoding for chunks that may end in the middle of a character."""

# Decoder state: the valid range for each remaining byte of the current character.
State = tuple[range, ...]

_CONTINUATION_BYTES = range(0x80, 0xC0)

# Well-formed sequences per the Unicode Standard, as (lead bytes, continuation byte ranges).
_SEQUENCES: tuple[tuple[range, State], ...] = (
    (range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    (range(0xE0, 0xE1), (range(0xA0, 0xC0), _CONTINUATION_BYTES)),
    (range(0xE1, 0xED), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xED, 0xEE), (range(0x80, 0xA0), _CONTINUATION_BYTES)),
    (range(0xEE, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xF0, 0xF1), (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    (range(0xF4, 0xF5), (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
)
_STATE_BY_LEAD_BYTE = {
    byte: state for lead_bytes, state in _SEQUENCES for byte in lead_bytes
}
_MAX_PENDING_BYTES = 3


class Utf8StreamDecoder:
    """Decoder that emits each character as soon as it is complete. Invalid bytes become U+FFFD."""

    def __init__(self) -> None:
        self._pending = b""

    def feed(self, data: bytes) -> str:
        """Decode a chunk, buffering any incomplete trailing character."""
        data = self._pending + data
        # UTF-8 is self-synchronising, so the state depends only on the last three bytes.
        state: State = ()
        n_pending = 0
        for byte in data[-_MAX_PENDING_BYTES:]:
            if state and byte in state[0]:
                state, n_pending = state[1:], n_pending + 1
            else:
                state = _STATE_BY_LEAD_BYTE.get(byte, ())
                n_pending = 1
        n_complete = len(data) - n_pending if state else len(data)
        self._pending = data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def close(self) -> str:
        """Flush the buffer at end of stream. An incomplete character becomes U+FFFD."""
        remaining, self._pending = self._pending, b""
        return remaining.decode(errors="replace")
