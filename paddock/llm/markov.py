"""Hidden Markov model over symbols: Baum-Welch counts and scaled forward scores.

Many sequences are handled at once: they are sorted by length, and each step
in time is one matrix product over all sequences that still run.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Counts:
    """Expected uses, which add up over any parts of the training data."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


@dataclass
class HiddenMarkov:
    start: np.ndarray  # states
    moves: np.ndarray  # states by states
    emits: np.ndarray  # symbols by states; each column sums to 1

    @staticmethod
    def from_counts(counts: Counts, uses: np.ndarray) -> HiddenMarkov:
        """Normalise counts. A little of the overall use of each symbol keeps all of them possible."""
        share = (uses + 0.1) / (uses.sum() + 0.1 * len(uses))
        emits = counts.emits + 50 * share[:, None]
        moves = counts.moves + 0.1
        start = counts.start + 0.1
        return HiddenMarkov(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))

    @staticmethod
    def seeded(sequences: list[np.ndarray], symbols: int, states: int, rounds: int, seed: int = 11) -> HiddenMarkov:
        """Starting parameters: each sequence begins in a random state, then Baum-Welch."""
        random = np.random.default_rng(seed)
        tokens = np.concatenate(sequences) if sequences else np.empty(0, np.int64)
        of = np.repeat(random.integers(0, states, len(sequences)), [len(s) for s in sequences])
        emits = np.bincount(tokens * states + of, minlength=symbols * states).reshape(symbols, states).astype(float)
        uses = np.bincount(tokens, minlength=symbols)
        model = HiddenMarkov.from_counts(Counts(np.ones(states), np.eye(states) * 50 + 1, emits), uses)
        for _ in range(rounds if sequences else 0):
            model = HiddenMarkov.from_counts(model.expected(sequences)[0], uses)
        return model

    def single(self) -> HiddenMarkov:
        """The same model in single precision, enough for expected counts."""
        return HiddenMarkov(*(a.astype(np.float32) for a in (self.start, self.moves, self.emits)))

    def _forward(self, sequences: list[np.ndarray]):
        length = np.array([len(s) for s in sequences])
        rank = np.argsort(-length, kind="stable")
        sized = length[rank]
        running = len(sized) - np.searchsorted(sized[::-1], np.arange(sized[0]), "right")
        at = np.concatenate(([0], np.cumsum(running)))
        # time-major order: all first symbols, all second symbols, ...
        step = np.arange(sized.sum()) - np.repeat(np.cumsum(sized) - sized, sized)
        order = np.argsort(step, kind="stable")
        tokens = np.concatenate([sequences[i] for i in rank])[order]
        owner = np.repeat(rank, sized)[order]
        seen = self.emits[tokens]
        states, scale = np.empty_like(seen), np.empty(len(tokens), seen.dtype)
        now = np.broadcast_to(self.start, (len(sized), len(self.start)))
        for t, n in enumerate(running):
            now = (now[:n] if t == 0 else now[:n] @ self.moves) * seen[at[t]:at[t + 1]]
            total = now.sum(axis=1)
            now /= total[:, None]
            states[at[t]:at[t + 1]], scale[at[t]:at[t + 1]] = now, total
        return tokens, owner, seen, states, scale, running, at

    def log10(self, sequences: list[np.ndarray]) -> np.ndarray:
        """log10 of each sequence's probability. Sequences are not empty."""
        _, owner, _, _, scale, _, _ = self._forward(sequences)
        return np.bincount(owner, weights=np.log10(scale), minlength=len(sequences))

    def expected(self, sequences: list[np.ndarray]) -> tuple[Counts, float]:
        """Expected counts over the sequences, and their total log10 probability."""
        tokens, _, seen, states, scale, running, at = self._forward(sequences)
        moves, kind = np.zeros(self.moves.shape), seen.dtype
        after = np.ones((running[-1], len(self.start)), kind)
        for t in range(len(running) - 1, 0, -1):
            here, n = slice(at[t], at[t + 1]), running[t]
            ahead = seen[here] * after / scale[here, None]
            moves += states[at[t - 1]:at[t - 1] + n].T @ ahead
            states[here] *= after
            after = np.ones((running[t - 1], len(self.start)), kind)
            after[:n] = ahead @ self.moves.T
        states[:at[1]] *= after
        size = len(self.emits)
        emits = np.stack([np.bincount(tokens, weights=states[:, k], minlength=size)
                          for k in range(states.shape[1])], axis=1)
        return Counts(states[:at[1]].sum(axis=0), moves * self.moves, emits), float(np.log10(scale).sum(dtype=float))
