"""A minimal AVL tree (Adelson-Velsky and Landis, 1962) for best-fit bin packing."""

from dataclasses import dataclass, field

Key = tuple[int, ...]

_LOWER, _HIGHER = 0, 1


@dataclass(slots=True)
class _Node:
    key: Key
    children: list["_Node | None"] = field(default_factory=lambda: [None, None])
    height: int = 1


class SearchTree:
    """An ordered collection of keys with O(log n) insertion and removal."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        """The number of nodes on the longest path from the root to a leaf."""
        return _height(self._root)

    def add(self, key: Key) -> None:
        """Insert a key."""
        self._root = _insert(self._root, key)

    def take_at_least(self, lower_bound: Key) -> Key | None:
        """Remove and return the smallest key >= ``lower_bound``, or None if no such key exists."""
        self._root, key = _pop_ceiling(self._root, lower_bound)
        return key


def _insert(node: _Node | None, key: Key) -> _Node:
    if node is None:
        return _Node(key)
    side = _HIGHER if key > node.key else _LOWER
    node.children[side] = _insert(node.children[side], key)
    return _rebalance(node)


def _pop_ceiling(
    node: _Node | None, lower_bound: Key
) -> tuple[_Node | None, Key | None]:
    if node is None:
        return None, None
    side = _HIGHER if node.key < lower_bound else _LOWER
    node.children[side], key = _pop_ceiling(node.children[side], lower_bound)
    if key is None and side == _LOWER:
        key = node.key
        if node.children[_HIGHER] is None:
            return node.children[_LOWER], key
        node.children[_HIGHER], node.key = _pop_ceiling(
            node.children[_HIGHER], lower_bound
        )
    return _rebalance(node), key


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _balance_factor(node: _Node, side: int) -> int:
    return _height(node.children[side]) - _height(node.children[1 - side])


def _update_height(node: _Node) -> _Node:
    node.height = 1 + max(map(_height, node.children))
    return node


def _rotate(node: _Node, side: int) -> _Node:
    """Rotate the subtree so the child on ``side`` becomes its root, and return that child."""
    child = node.children[side]
    node.children[side] = child.children[1 - side]
    child.children[1 - side] = _update_height(node)
    return _update_height(child)


def _rebalance(node: _Node) -> _Node:
    balance = _balance_factor(node, _HIGHER)
    if abs(balance) < 2:
        return _update_height(node)
    side = _HIGHER if balance > 0 else _LOWER
    if _balance_factor(node.children[side], side) < 0:
        node.children[side] = _rotate(node.children[side], 1 - side)
    return _rotate(node, side)
