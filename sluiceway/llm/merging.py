"""Vectorized byte-pair encoding (BPE) merges over batches of sequences in ragged numpy arrays."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd

from sluiceway.llm.ragged import lengths_to_row_indices

# A merge is encoded as rank * 2^32 + merged symbol, so the lowest code is the next merge to apply.
_NO_MERGE = np.iinfo(np.int64).max
_SYMBOL_MASK = (1 << 32) - 1


class MergeTable:
    """A vocabulary's BPE merge rules, given as ``(left, right) -> (rank, merged symbol)``."""

    def __init__(self, merges: Mapping[tuple[int, int], tuple[int, int]]):
        self._pairs = pd.Index(
            [left << 32 | right for left, right in merges], dtype=np.int64
        )
        codes = [rank << 32 | merged for rank, merged in merges.values()]
        self._codes = np.array([*codes, _NO_MERGE], np.int64)

    def merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges until none remain, and return the resulting symbols and sequence lengths.

        Each iteration merges the lowest-ranked pair of every sequence and removes finished
        sequences from the working arrays. This is equivalent to merging one leftmost pair at a time.
        """
        symbols = symbols.astype(np.int32)
        seq_ids = lengths_to_row_indices(lengths)
        codes = self._codes_at(np.arange(len(symbols)), symbols, seq_ids)
        final_symbols = [symbols[:0]]
        final_seq_ids = [seq_ids[:0]]
        while len(symbols):
            starts = np.flatnonzero(np.diff(seq_ids, prepend=-1))
            min_codes = np.minimum.reduceat(codes, starts).repeat(
                np.diff(starts, append=len(codes))
            )
            active = min_codes != _NO_MERGE
            final_symbols.append(symbols[~active])
            final_seq_ids.append(seq_ids[~active])

            positions = _drop_overlaps(np.flatnonzero((codes == min_codes) & active))
            positions = self._until_overtaken(positions, symbols, seq_ids, codes)
            symbols[positions] = codes[positions] & _SYMBOL_MASK
            active[positions + 1] = False
            stale = np.zeros(len(symbols), bool)
            stale[positions] = True

            keep_idx = np.flatnonzero(active)
            symbols = symbols[keep_idx]
            seq_ids = seq_ids[keep_idx]
            codes = codes[keep_idx]
            stale = stale[keep_idx]
            stale[:-1] |= stale[1:]
            positions = np.flatnonzero(stale)
            codes[positions] = self._codes_at(positions, symbols, seq_ids)

        seq_ids = np.concatenate(final_seq_ids)
        ordered_symbols = np.concatenate(final_symbols)[
            np.argsort(seq_ids, kind="stable")
        ]
        return ordered_symbols, np.bincount(seq_ids, minlength=len(lengths))

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._codes[self._pairs.get_indexer(left.astype(np.int64) << 32 | right)]

    def _codes_at(
        self, positions: np.ndarray, symbols: np.ndarray, seq_ids: np.ndarray
    ) -> np.ndarray:
        """Return the merge code for the symbol at each position and the next in its sequence."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        has_next = (next_positions > positions) & (
            seq_ids[next_positions] == seq_ids[positions]
        )
        return np.where(
            has_next,
            self._look_up(symbols[positions], symbols[next_positions]),
            _NO_MERGE,
        )

    def _until_overtaken(
        self,
        positions: np.ndarray,
        symbols: np.ndarray,
        seq_ids: np.ndarray,
        codes: np.ndarray,
    ) -> np.ndarray:
        """Keep each sequence's merge positions up to the first that creates a lower-ranked pair."""
        non_last_idx = np.flatnonzero(np.diff(seq_ids[positions]) == 0)
        pos = positions[non_last_idx]
        merged = codes[pos] & _SYMBOL_MASK
        left_symbols = np.where(
            positions[non_last_idx - 1] == pos - 2, merged, symbols[pos - 1]
        )
        left_codes = np.where(
            (pos > 0) & (seq_ids[pos - 1] == seq_ids[pos]),
            self._look_up(left_symbols, merged),
            _NO_MERGE,
        )
        has_lower_rank = (
            np.minimum(left_codes, self._look_up(merged, symbols[pos + 2])) < codes[pos]
        )
        deferred_seq_ids = np.full(len(positions), -1)
        deferred_seq_ids[non_last_idx[has_lower_rank] + 1] = seq_ids[
            pos[has_lower_rank]
        ]
        return positions[np.maximum.accumulate(deferred_seq_ids) != seq_ids[positions]]


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, so "aaaaa" merges into "aa aa a"."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) & 1 == 0]
