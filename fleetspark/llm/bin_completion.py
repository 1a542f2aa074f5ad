"""Bin completion: a branch-and-bound bin packing solver for a bounded number of items.

Based on Korf, "A New Algorithm for Optimal Bin Packing" (2002). Each bin is a list of item sizes.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

# Complete a trial solution with best fit each time the remaining item count shrinks by this factor.
TRIAL_SHARE = 0.7


def pack_sizes(sizes: Sequence[int], capacity: int, max_steps: int) -> list[list[int]]:
    """Return the best packing found within ``max_steps``.

    The result is never worse than best-fit decreasing, and is optimal if the search ends within
    budget. Each search level fills one bin containing the largest remaining item. A branch is
    pruned once it wastes too much space to beat the incumbent. The budget counts steps rather
    than time, so the result is deterministic.
    """
    remaining = _RemainingItems(sizes, max_steps)
    incumbent = best_fit_decreasing(sizes, capacity)
    lower_bound = bin_count_lower_bound(sizes, capacity)
    total = sum(sizes)
    bins: list[list[int]] = []
    branches: list[Iterator[list[int]]] = []
    waste, next_trial = 0, TRIAL_SHARE * len(sizes)
    while len(incumbent) > lower_bound and remaining.steps_left > 0:
        max_waste = (len(incumbent) - 1) * capacity - total - waste
        if len(branches) == len(bins):
            branches.append(remaining.fillings(capacity, max_waste))
        completion = next(branches[-1], None)
        if completion and capacity - sum(completion) <= max_waste:
            bins.append(completion)
            waste += capacity - sum(completion)
            if remaining.size <= next_trial:
                trial = bins + best_fit_decreasing(
                    list(remaining.counts.elements()), capacity
                )
                incumbent = min(incumbent, trial, key=len)
                next_trial = TRIAL_SHARE * remaining.size
        elif bins:
            branches.pop().close()
            waste -= capacity - sum(bins.pop())
        else:
            break
    return incumbent


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[list[int]]:
    """Assign each item, largest first, to the fullest bin that can hold it."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        best = bisect_left(open_bins, (size, 0))
        free_space, bin_id = (
            open_bins.pop(best) if best < len(open_bins) else (capacity, len(bins))
        )
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bins


def bin_count_lower_bound(sizes: Iterable[int], capacity: int) -> int:
    """Compute a lower bound on the bin count from the total size plus unavoidable waste.

    Waste is unavoidable when smaller items cannot fill the space left in a large item's bin.
    """
    sorted_sizes = sorted(sizes)
    waste = carry = small_idx = 0
    for large_size in reversed(
        sorted_sizes[bisect_right(sorted_sizes, capacity // 2) :]
    ):
        free_space = capacity - large_size
        while sorted_sizes[small_idx] <= free_space:
            carry += sorted_sizes[small_idx]
            small_idx += 1
        waste += max(free_space - carry, 0)
        carry = max(carry - free_space, 0)
    return -(-(sum(sorted_sizes) + waste) // capacity)


class _RemainingItems:
    """Multiset of unpacked item sizes.

    The items in a yielded bin completion stay removed until the generator resumes or is closed.
    """

    def __init__(self, sizes: Sequence[int], max_steps: int):
        self.counts = Counter(sizes)
        self.distinct = sorted(self.counts)
        self.size = len(sizes)
        self.steps_left = max_steps

    def fillings(self, capacity: int, max_waste: int) -> Iterator[list[int]]:
        """Yield undominated bin completions containing the largest item, fullest first."""
        if not self.size:
            return
        largest = self.distinct[-1]
        free_space = capacity - largest
        with self._without([largest]):
            for subset in self._subsets(free_space, max(free_space - max_waste, 0)):
                with self._without(subset):
                    if not self._is_dominated(subset, free_space - sum(subset)):
                        yield [largest, *subset]
                if self.steps_left <= 0:
                    return

    def _subsets(self, max_sum: int, min_sum: int) -> Iterator[list[int]]:
        """Yield all item subsets with sums from ``max_sum`` down to ``min_sum``.

        Ties prefer the subset with the larger minimum item, saving small items for later bins.
        Bit t of ``sums[n]`` is set if t is reachable using the n largest distinct sizes that fit,
        so infeasible branches are never explored.
        """
        sizes = self.distinct[: bisect_right(self.distinct, max_sum)][::-1]
        sums = [1]

        def subsets_ending_at(index: int, total: int) -> Iterator[list[int]]:
            size = sizes[index]
            for copies in range(1, min(self.counts[size], total // size) + 1):
                self.steps_left -= 1
                for rest in subsets_of_prefix(index, total - copies * size):
                    yield rest + [size] * copies

        def subsets_of_prefix(prefix_len: int, total: int) -> Iterator[list[int]]:
            if not total:
                yield []
            elif sums[prefix_len] >> total & 1:
                min_prefix_len = bisect_left(
                    sums, 1, key=lambda bitset: bitset >> total & 1
                )
                for index in range(min_prefix_len - 1, prefix_len):
                    yield from subsets_ending_at(index, total)

        # Build the subset-sum table lazily: large items fill most bins exactly well before the end.
        yield from subsets_of_prefix(0, max_sum)
        sum_mask = (2 << max_sum) - 1
        for index, size in enumerate(sizes):
            self.steps_left -= 1
            reachable = sums[-1]
            for _ in range(min(self.counts[size], max_sum // size)):
                reachable |= reachable << size
            sums.append(reachable & sum_mask)
            if reachable >> max_sum & 1:
                yield from subsets_ending_at(index, max_sum)
        for total in range(max_sum - 1, min_sum - 1, -1):
            self.steps_left -= 1
            yield from subsets_of_prefix(len(sizes), total)

    def _is_dominated(self, subset: list[int], waste: int) -> bool:
        """Check if an unpacked item can be added, or can replace items of no greater total size."""
        multi_item_sums: set[int] = set()
        for index, size in enumerate(subset):
            multi_item_sums |= {
                size + other for other in (*multi_item_sums, *subset[:index])
            }
        swap_ranges = [(total, total + waste) for total in multi_item_sums]
        swap_ranges += [(size + 1, size + waste) for size in (0, *subset)]
        self.steps_left -= len(swap_ranges)
        return any(
            bisect_left(self.distinct, low) < bisect_right(self.distinct, high)
            for low, high in swap_ranges
        )

    @contextmanager
    def _without(self, sizes: list[int]) -> Iterator[None]:
        self._change(sizes, -1)
        try:
            yield
        finally:
            self._change(sizes, 1)

    def _change(self, sizes: list[int], delta: int) -> None:
        self.size += delta * len(sizes)
        for size in sizes:
            if not self.counts[size]:
                insort(self.distinct, size)
            self.counts[size] += delta
            if not self.counts[size]:
                del self.distinct[bisect_left(self.distinct, size)]
