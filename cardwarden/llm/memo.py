"""A cache whose hits cost no more than a dictionary lookup."""

from collections.abc import Callable, Hashable


class BoundedCache(dict):
    """A size-limited cache that computes missing values from their keys.

    When full, it evicts the most recently inserted half of its entries. Frequent keys tend to be
    inserted early, so most of them stay cached.
    """

    def __init__(
        self, compute: Callable, capacity: int = 600_000, max_key_length: int = 48
    ):
        super().__init__()
        self._compute = compute
        self._capacity = capacity
        self._longest_text = max_key_length

    def __missing__(self, key: Hashable):
        value = self._compute(key)
        if len(self) >= self._capacity:
            for _ in range(self._capacity // 2):
                self.popitem()
        if not isinstance(key, str) or len(key) <= self._longest_text:
            self[key] = value
        return value
