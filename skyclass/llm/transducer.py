"""A minimal acyclic finite-state transducer (FST) that maps byte strings to their lexicographic ordinals.

The FST is built from sorted terms in a single pass (Daciuk, Mihov, Watson and Watson, 2000). Each arc outputs the
number of terms skipped by following it, so the outputs along a term's path sum to its ordinal.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
import pyarrow as pa

UNKNOWN = -1


@dataclass(frozen=True)
class Transducer:
    """Array-backed FST. ``arcs`` holds sorted ``state * 256 + byte`` keys; the last state is the start state."""

    arcs: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray
    accepting: np.ndarray

    @classmethod
    def build(cls, terms: Iterable[bytes]) -> Transducer:
        """Build an FST from sorted, distinct terms. A state is frozen once no later term can pass through it."""
        state_ids: dict[tuple, int] = {}
        arcs = []
        targets = []
        outputs = []
        accepting = []
        n_terms = []
        # States on the previous term's path. Each is an accepting flag followed by its finished (byte, target) arcs.
        path, prev_term = [[False]], b""

        def freeze_state(state: tuple) -> int:
            if state not in state_ids:
                state_ids[state], term_count = len(state_ids), int(state[0])
                for byte, target in state[1:]:
                    arcs.append(state_ids[state] << 8 | byte)
                    targets.append(target)
                    outputs.append(term_count)
                    term_count += n_terms[target]
                accepting.append(state[0])
                n_terms.append(term_count)
            return state_ids[state]

        def freeze_suffix(depth: int) -> None:
            while len(path) > depth + 1:
                target = freeze_state(tuple(path.pop()))
                path[-1].append((prev_term[len(path) - 1], target))

        for i, term in enumerate(terms):
            if i and term <= prev_term:
                raise ValueError(
                    "The terms of a transducer have to be distinct and sorted"
                )
            prefix_len = len(commonprefix([prev_term, term]))
            freeze_suffix(prefix_len)
            path.extend([False] for _ in term[prefix_len:])
            path[-1][0], prev_term = True, term
        freeze_suffix(0)
        freeze_state(tuple(path[0]))
        arc_arrays = (
            np.array(arcs, np.int64),
            np.array(targets, np.int32),
            np.array(outputs, np.int32),
        )
        return cls(*arc_arrays, np.array(accepting))

    def ordinals(self, terms: pa.LargeBinaryArray) -> np.ndarray:
        """Return each term's ordinal, or ``UNKNOWN``. The lookup is vectorized across terms, one byte per iteration."""
        result = np.full(len(terms), UNKNOWN)
        if not len(terms):
            return result
        offsets = np.frombuffer(
            terms.buffers()[1], np.int64, len(terms) + 1, 8 * terms.offset
        )
        data = np.frombuffer(terms.buffers()[2] or b"", np.uint8)
        arcs = np.append(self.arcs, len(self.accepting) << 8)
        active, pos = np.arange(len(terms)), offsets[:-1]
        state = np.full(len(terms), len(self.accepting) - 1)
        ordinal = np.zeros(len(terms), np.int64)
        while len(active):
            at_end = pos == offsets[active + 1]
            accepted = at_end & self.accepting[state]
            result[active[accepted]] = ordinal[accepted]
            remaining = np.flatnonzero(~at_end)
            arc_keys = state[remaining].astype(np.int64) << 8 | data[pos[remaining]]
            arc_idx = np.searchsorted(arcs, arc_keys)
            remaining = remaining[arcs[arc_idx] == arc_keys]
            arc_idx = arc_idx[arcs[arc_idx] == arc_keys]
            active = active[remaining]
            pos = pos[remaining] + 1
            state = self.targets[arc_idx]
            ordinal = ordinal[remaining] + self.outputs[arc_idx]
        return result
