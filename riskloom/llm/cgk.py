"""Locality-sensitive hashing for edit distance using the CGK embedding.

A random walk over a sequence emits the current symbol at each step, and a random bit derived from
the step and symbol determines whether it advances. Two walks diverge after an edit but soon
resynchronize, so a small edit distance maps to a small Hamming distance. Each hash table samples a
few positions of a walk. See Chakraborty, Goldenberg and Koucký (STOC 2016), and Zhang and
Zhang, "EmbedJoin" (KDD 2017).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

PADDING = 0
SAMPLES_PER_TABLE = 3
TABLES_PER_WALK = 4
MAX_WALKS = 512
_TRIALS = 400


@dataclass(frozen=True)
class CgkHasher:
    """Hashes fixed-size windows using CGK random walks, with several hash tables per walk."""

    coins: np.ndarray
    positions: np.ndarray
    multipliers: np.ndarray

    @classmethod
    def draw(cls, size: int, n_walks: int, seed: int) -> CgkHasher:
        """Create a hasher with ``n_walks`` random walks for windows of ``size`` symbols.

        A walk advances every other step on average, so ``2 * size`` steps span a window. A table's
        sample positions are several steps apart so that they usually select different symbols.
        """
        rng = np.random.default_rng([seed, size])
        n_steps = 2 * size
        shape = (n_walks, TABLES_PER_WALK, SAMPLES_PER_TABLE)
        spacing = min(4, n_steps // (2 * SAMPLES_PER_TABLE)) * np.arange(
            SAMPLES_PER_TABLE
        )
        return cls(
            coins=rng.integers(2**32, size=(n_steps, n_walks, 1), dtype=np.uint32),
            positions=np.sort(rng.integers(n_steps - spacing[-1], size=shape))
            + spacing,
            multipliers=rng.integers(2**64, size=(*shape, 1), dtype=np.uint64),
        )

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the symbols indexed by [step, walk, window], padded past each window's end."""
        n_windows, size = windows.shape
        padded = (
            np.column_stack([windows, np.full(n_windows, PADDING)])
            .astype(np.uint32)
            .ravel()
        )
        cursors = np.tile(np.arange(n_windows) * (size + 1), (len(self.positions), 1))
        embedded = np.empty((len(self.coins), *cursors.shape), np.uint32)
        for symbols, step_multipliers in zip(embedded, self.coins):
            padded.take(cursors, out=symbols, mode="clip")
            cursors += symbols * step_multipliers >> 31
        return embedded

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return the bucket keys indexed by [table, window].

        Each table has its own multipliers to avoid key collisions between tables.
        """
        walk_indices = np.arange(len(self.positions))[:, None, None]
        sampled = self.embed(windows)[self.positions, walk_indices] + 1
        return (sampled * self.multipliers).sum(axis=2).reshape(-1, len(windows))


def _simulate_edits(
    size: int, edits: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate random windows and return them before and after ``edits`` random edits."""
    texts = rng.integers(1, 2**31, (_TRIALS, size + edits))
    originals = texts[:, :size]
    columns = np.arange(size + edits)
    for _ in range(edits):
        edit_positions = rng.integers(size, size=(_TRIALS, 1))
        # Source indices shift by -1 for an insertion, 0 for a substitution and 1 for a deletion.
        shifts = rng.integers(-1, 2, (_TRIALS, 1))
        source_indices = (columns + shifts * (columns >= edit_positions)).clip(
            0, columns[-1]
        )
        is_new_symbol = (columns == edit_positions) & (shifts < 1)
        shifted = np.take_along_axis(texts, source_indices, axis=1)
        texts = np.where(is_new_symbol, rng.integers(1, 2**31, (_TRIALS, 1)), shifted)
    return originals, texts[:, :size]


def calibrate_hasher(
    size: int, edits: int, target_recall: float, seed: int = 0
) -> CgkHasher:
    """Add walks until recall on simulated windows with ``edits`` edits meets ``target_recall``."""
    originals, edited = _simulate_edits(
        size, edits, np.random.default_rng([seed, size, edits])
    )
    n_walks = 1
    while n_walks <= MAX_WALKS:
        hasher = CgkHasher.draw(size, n_walks, seed)
        if (hasher.keys(originals) == hasher.keys(edited)).any(
            axis=0
        ).mean() >= target_recall:
            return hasher
        n_walks += (n_walks + 1) // 2
    raise ValueError(
        f"recall {target_recall} is out of reach at {edits} edits in {size} words"
    )
