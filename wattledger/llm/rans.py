"""A static range asymmetric numeral system (rANS) coder (Duda, 2013) with interleaved lanes (Giesen, 2014).

Symbols are assigned to lanes round-robin. Each lane has a 64-bit state, and all lanes share one stream
of 32-bit words, so advancing all of them takes only a few vectorised operations.
"""

import zlib

import numpy as np

SCALE_BITS = 20
STATE_LOWER_BOUND = 1 << 32

# Each lane's final state adds eight bytes of overhead, so a block gets one lane per this many symbols.
SYMBOLS_PER_LANE = 512


class FrequencyTable:
    """Frequencies indexed by symbol, which must sum to ``2 ** SCALE_BITS``."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        if self.frequencies.sum() != 1 << SCALE_BITS:
            raise ValueError("The frequency table is damaged.")
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.checksum = zlib.crc32(self.to_bytes())

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalise raw counts, giving every observed symbol a frequency of at least 1."""
        free_slots = (1 << SCALE_BITS) - np.count_nonzero(counts)
        frequencies = (counts > 0) + np.floor(
            counts * (free_slots / max(counts.sum(), 1))
        ).astype(np.int64)
        frequencies[counts.argmax()] += (1 << SCALE_BITS) - frequencies.sum()
        return cls(frequencies)

    @classmethod
    def from_bytes(cls, data: bytes) -> "FrequencyTable":
        return cls(np.frombuffer(data, "<u4"))

    def to_bytes(self) -> bytes:
        return self.frequencies.astype("<u4").tobytes()

    def encode(self, symbols: np.ndarray) -> bytes:
        """Encode ``symbols`` as the final lane states followed by the 32-bit words in decoding order."""
        num_lanes = _lane_count(len(symbols))
        states = np.full(num_lanes, STATE_LOWER_BOUND, "<u8")
        words = []
        for start in reversed(range(0, len(symbols), num_lanes)):
            batch = symbols[start : start + num_lanes].astype(np.intp)
            state = states[: len(batch)]
            frequency = self.frequencies.take(batch)
            renorm_lanes = np.flatnonzero(state >> (64 - SCALE_BITS) >= frequency)
            renorm_states = state.take(renorm_lanes)
            words.append(renorm_states.astype("<u4").tobytes())
            state[renorm_lanes] = renorm_states >> 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (quotient << SCALE_BITS) + remainder + self.starts.take(batch)
        return states.tobytes() + b"".join(reversed(words))

    def decode(self, encoded: bytes, num_symbols: int) -> np.ndarray:
        """Decode ``num_symbols`` symbols from ``encoded``.

        Raises ``ValueError`` if input is left over or a lane does not return to the encoder's initial state.
        """
        num_lanes = _lane_count(num_symbols)
        states = np.frombuffer(encoded, "<u8", num_lanes).copy()
        words = np.frombuffer(encoded, "<u4", offset=states.nbytes)
        alphabet = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        slot_to_symbol = np.repeat(alphabet, self.frequencies.astype(np.intp))
        symbols = np.empty(num_symbols, "<u4")
        for start in range(0, num_symbols, num_lanes):
            state = states[: num_symbols - start]
            slot = state & ((1 << SCALE_BITS) - 1)
            symbols[start : start + num_lanes] = batch = slot_to_symbol.take(
                slot.view(np.intp)
            ).astype(np.intp)
            state[:] = (
                self.frequencies.take(batch) * (state >> SCALE_BITS)
                + slot
                - self.starts.take(batch)
            )
            renorm_lanes = np.flatnonzero(state < STATE_LOWER_BOUND)
            state[renorm_lanes] = (
                state.take(renorm_lanes) << 32 | words[: len(renorm_lanes)]
            )
            words = words[len(renorm_lanes) :]
        if len(words) or (states != STATE_LOWER_BOUND).any():
            raise ValueError("The coded block is damaged.")
        return symbols


def _lane_count(num_symbols: int) -> int:
    return num_symbols // SYMBOLS_PER_LANE + 1
