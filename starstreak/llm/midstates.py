"""In-memory Merkle subtrees for a single task, caching the hash midstate before each child.

Digests are lowercase hex strings, so each fills exactly one 64-byte SHA-256 block. The midstate
before a child therefore covers all its left siblings, which never need to be rehashed.
"""

from collections.abc import Iterable, Sequence
from hashlib import sha256
from itertools import batched


class InternalNode:
    """A node whose digest is the SHA-256 of its children's concatenated digests."""

    __slots__ = ("_children", "_states", "digest")

    def __init__(self, children: Sequence[bytes]):
        self._children = children
        self._states = []
        state = sha256()
        for child in children:
            self._states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def siblings(self, slot: int) -> list[bytes]:
        """Return all child digests except the one at `slot`, from left to right."""
        return [*self._children[:slot], *self._children[slot + 1 :]]

    def digest_with(self, slot: int, replacement: bytes) -> bytes:
        """Compute the digest this node would have with `replacement` as the child at `slot`."""
        state = self._states[slot].copy()
        state.update(replacement)
        for right_sibling in self._children[slot + 1 :]:
            state.update(right_sibling)
        return state.hexdigest().encode()


# A node's ancestors from the bottom up, each paired with the slot of its child on the path.
Path = list[tuple[InternalNode, int]]


class Subtree:
    """A subtree of `n_levels` built over consecutive nodes. Single children are hashed too."""

    def __init__(self, nodes: Sequence[bytes], arity: int, n_levels: int):
        self._arity, self._levels = arity, []
        for _ in range(n_levels):
            self._levels.append(
                [InternalNode(children) for children in batched(nodes, arity)]
            )
            nodes = [parent.digest for parent in self._levels[-1]]
        (self.digest,) = nodes

    def path(self, node_index: int) -> Path:
        """Return the path from the node at `node_index` to the subtree root."""
        path = []
        for level in self._levels:
            node_index, slot = divmod(node_index, self._arity)
            path.append((level[node_index], slot))
        return path


def proof_of(path: Path) -> list[tuple[int, list[bytes]]]:
    """Convert a path to an inclusion proof: the slot and sibling digests at each level."""
    return [(slot, parent.siblings(slot)) for parent, slot in path]


def proof_to_path(digest: bytes, proof: Iterable[tuple[int, Sequence[bytes]]]) -> Path:
    """Rebuild a node's path from its digest and proof. This is the inverse of `proof_of`."""
    path = []
    for slot, siblings in proof:
        parent = InternalNode([*siblings[:slot], digest, *siblings[slot:]])
        path.append((parent, slot))
        digest = parent.digest
    return path


def fold(path: Path, replacement: bytes) -> bytes:
    """Recompute the root digest of `path` with `replacement` as its starting node's digest."""
    for parent, slot in path:
        replacement = parent.digest_with(slot, replacement)
    return replacement
