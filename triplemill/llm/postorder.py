"""Post-order layout of a Merkle tree as an append-only log, where each parent directly follows its last child.

A node is identified by its ``level`` above the leaves and its ``index`` within that level. Each level is split into
sibling groups (runs) of ``arity`` consecutive nodes, the last of which may be smaller. A parent's digest is the hash
of its children's concatenated hex digests.
"""

from binascii import hexlify
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import count

import numpy as np


@dataclass(frozen=True)
class TreeShape:
    """The layout of a tree with at least one leaf."""

    leaves: int
    arity: int

    @property
    def height(self) -> int:
        """The level of the root. In a single-leaf tree, the leaf is the root."""
        return next(level for level in count() if self.width(level) == 1)

    def width(self, level: int) -> int:
        """Return the number of nodes at ``level``."""
        return -(-self.leaves // self.arity**level)

    def runs(self, level: int, first: int, last: int) -> np.ndarray:
        """Return the indexes from ``first`` to ``last`` at ``level``, expanded to complete sibling groups."""
        return np.arange(
            first - first % self.arity,
            min(last - last % self.arity + self.arity, self.width(level)),
        )

    def position(self, level: int, indexes: np.ndarray) -> np.ndarray:
        """Return the log positions of the nodes with the given ``indexes`` at ``level``.

        Each base-``arity`` digit of a leaf's index is the number of full subtrees of that height that precede the
        leaf. A node is stored ``level`` positions after its last leaf.
        """
        arity = self.arity
        last_leaf = np.minimum((indexes + 1) * arity**level, self.leaves) - 1
        subtrees = (
            (last_leaf // arity**height % arity, height)
            for height in range(self.height + 1)
        )
        return level + sum(
            digit * ((arity ** (height + 1) - 1) // (arity - 1))
            for digit, height in subtrees
        )

    def append(
        self, levels: range, first_index: int, digests: Sequence[bytes]
    ) -> Iterator[tuple[int, int, int, bytes]]:
        """Yield ``(position, level, index, digest)`` for the nodes built from an aligned block, in post-order.

        ``digests`` holds the block's nodes at level ``levels.start``, starting at ``first_index``. These are emitted
        only if they are leaves. Their ancestors are emitted up to level ``levels.stop`` or the root.
        """
        widths = {level: self.width(level) for level in levels if level < self.height}
        pending_by_level = {level: [] for level in widths}
        positions = self.position(
            levels.start, np.arange(first_index, first_index + len(digests))
        ).tolist()
        for index, digest, position in zip(count(first_index), digests, positions):
            if levels.start == 0:
                yield position, 0, index, digest
            for level, siblings in pending_by_level.items():
                siblings.append(digest)
                if len(siblings) < self.arity and index < widths[level] - 1:
                    break
                position = position + 1
                index = index // self.arity
                digest = sha256(hexlify(b"".join(siblings))).digest()
                siblings.clear()
                yield position, level + 1, index, digest
