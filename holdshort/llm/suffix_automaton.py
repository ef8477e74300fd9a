"""Parse texts into the longest phrases that occur in a reference text (Ziv and Merhav, 1993)."""

import numpy as np

from holdshort.llm.batches import sizes_to_offsets

# With fewer active texts than this, a scalar loop is faster than a vectorized step.
_MIN_LANES = 24


def build_suffix_automaton(reference: bytes) -> np.ndarray:
    """Build the suffix automaton of `reference` as (state, byte, next state) rows.

    Paths from state 0 correspond to substrings. The automaton has at most two states and three
    transitions per input byte (Blumer et al., 1985).
    """
    transitions = [{}]
    suffix_link = [-1]
    length = [0]
    last = 0
    for byte in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        length.append(length[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = next_state = transitions[state][byte]
        if length[next_state] > length[state] + 1:
            transitions.append(transitions[next_state].copy())
            suffix_link.append(suffix_link[next_state])
            length.append(length[state] + 1)
            suffix_link[next_state] = suffix_link[last] = len(transitions) - 1
            while state >= 0 and transitions[state].get(byte) == next_state:
                transitions[state][byte] = suffix_link[last]
                state = suffix_link[state]
    rows = [
        (state, byte, target)
        for state, edges in enumerate(transitions)
        for byte, target in edges.items()
    ]
    return np.array(rows, np.int32).reshape(-1, 3)


class CrossParser:
    """Interleaves texts so an automaton can read the next byte of each in one vectorized step."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self._order = np.argsort(-np.diff(offsets), kind="stable")
        texts = [data[offsets[i] : offsets[i + 1]] for i in self._order]
        n_steps = len(texts[_MIN_LANES]) if len(texts) > _MIN_LANES else 0
        self._tails = [text[n_steps:] for text in texts[:_MIN_LANES]]

        n_active = np.searchsorted([-len(text) for text in texts], -np.arange(n_steps))
        step_starts = sizes_to_offsets(n_active)
        self._steps = list(zip(step_starts.tolist(), n_active.tolist()))
        self._by_step = np.empty(step_starts[-1], np.uint8)
        for lane, text in enumerate(texts):
            head = text[:n_steps]
            self._by_step[step_starts[: len(head)] + lane] = head

    def n_phrases(self, automaton: np.ndarray) -> np.ndarray:
        """Count the phrases in each text. A byte missing from the reference is its own phrase."""
        byte_to_column, table = _build_transition_table(automaton)
        symbols = byte_to_column[self._by_step]
        states, counts = np.zeros((2, len(self._order)), np.int64)
        for start, n_active in self._steps:
            entries = table.take(states[:n_active] + symbols[start : start + n_active])
            counts[:n_active] += entries & 1
            states[:n_active] = entries >> 1

        entries = table.data
        for lane, tail in enumerate(self._tails):
            entry, count = int(states[lane]) << 1, 0
            for symbol in byte_to_column[tail].data:
                entry = entries[(entry >> 1) + symbol]
                count += entry & 1
            counts[lane] += count
        return counts[np.argsort(self._order)]


def _build_transition_table(automaton: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte-to-column mapping and a flattened transition table with one row per state.

    Each entry is twice the next state's row offset, plus 1 if the byte starts a new phrase.
    """
    states, byte_values, targets = automaton.T
    alphabet = np.unique(byte_values)
    byte_to_column = np.zeros(256, np.uint16)
    width = len(alphabet) + 1
    byte_to_column[alphabet] = np.arange(1, width)
    entries = 2 * width * targets + (states == 0)

    restart_row = np.ones(width, np.int32)
    restart_row[byte_to_column[byte_values[states == 0]]] = entries[states == 0]
    table = np.tile(restart_row, targets.max(initial=0) + 1)
    table[states * width + byte_to_column[byte_values]] = entries
    return byte_to_column, table
