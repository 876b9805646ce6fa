"""Bin packing by bin completion (Korf, "A New Algorithm for Optimal Bin Packing", 2002).

The search fills one bin at a time, starting from the largest remaining item and trying only
undominated completions, fullest first. It prunes a branch once its wasted space rules out using
fewer bins than the incumbent. Incumbents come from best-fit decreasing, run on all items and
periodically on the remaining ones, so a search that stops early still returns a good solution.

Sets of sizes are bitsets: Python integers with one bit per size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

Bin = tuple[int, ...]

# How many times the remaining items are packed by best fit as the search descends.
_BEST_FIT_TRIALS = 8


def pack_best_fit(descending_sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each item to the fullest bin with enough free space."""
    bins: list[list[int]] = []
    bins_by_free_space = defaultdict(list)
    free_space_bitset = 0
    for size in descending_sizes:
        if feasible := free_space_bitset >> size:
            free_space = size + (feasible & -feasible).bit_length() - 1
            target_bin = bins_by_free_space[free_space].pop()
            free_space_bitset ^= (not bins_by_free_space[free_space]) << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_free_space[free_space - size].append(target_bin)
        free_space_bitset |= 1 << free_space - size
    return list(map(tuple, bins))


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, including unfillable space next to large items."""
    ascending = sorted(sizes)
    waste = carry = index = 0
    for large_size in reversed(ascending):
        free_space = capacity - large_size
        if free_space >= large_size:
            break
        while ascending[index] <= free_space:
            carry, index = carry + ascending[index], index + 1
        waste = waste + max(free_space - carry, 0)
        carry = max(carry - free_space, 0)
    return -(-(sum(sizes) + waste) // capacity)


def _iter_set_bits_descending(bitset: int) -> Iterator[int]:
    while bitset:
        yield (highest_bit := bitset.bit_length() - 1)
        bitset ^= 1 << highest_bit


def _bitmask_up_to(size: int) -> int:
    return (2 << size) - 1


class _UnpackedItems:
    """The items not yet assigned to a bin."""

    def __init__(self, sizes: Sequence[int], capacity: int):
        self.capacity = capacity
        self.counts = [0] * (capacity + 1)
        self.present = self._mirrored = 0
        self.change(sizes, 1)

    def change(self, sizes: Iterable[int], delta: int) -> None:
        for size in sizes:
            previous_count = self.counts[size]
            self.counts[size] += delta
            if not previous_count or not self.counts[size]:
                self.present ^= 1 << size
                self._mirrored ^= 1 << self.capacity - size

    def __iter__(self) -> Iterator[int]:
        return (
            size
            for size in _iter_set_bits_descending(self.present)
            for _ in range(self.counts[size])
        )

    def fillings(self, free_space: int) -> Iterator[Bin]:
        """Yield the completions that fit in ``free_space``, fullest first.

        One item that fits exactly dominates all others. Exact pairs come next, as they are cheap to
        find and usually sufficient. Frequent sizes go first so they are not all left until the end.
        """
        if self.counts[free_space]:
            yield (free_space,)
            return
        pair_bitset = (
            self.present
            & self._mirrored >> self.capacity - free_space
            & _bitmask_up_to(free_space // 2)
        )
        pairs = [
            (free_space - size, size) for size in _iter_set_bits_descending(pair_bitset)
        ]
        pairs.sort(key=lambda pair: -self.counts[pair[0]] - self.counts[pair[1]])
        yield from (
            pair for pair in pairs if pair[0] > pair[1] or self.counts[pair[0]] > 1
        )

        # reachable[n] holds the subset sums of the n smallest sizes, to prune infeasible branches.
        mask = _bitmask_up_to(free_space)
        sizes = list(_iter_set_bits_descending(self.present & mask))[::-1]
        reachable = [1]
        for size in sizes:
            sums = reachable[-1]
            for _ in range(self.counts[size]):
                if (new_sums := sums | sums << size & mask) == sums:
                    break
                sums = new_sums
            reachable.append(sums)

        def iter_subsets_with_sum(total: int, limit: int) -> Iterator[Bin]:
            if not total:
                yield ()
                return
            for index in reversed(range(limit)):
                if not reachable[index + 1] >> total & 1:
                    break
                size = sizes[index]
                for copies in range(min(self.counts[size], total // size), 0, -1):
                    for rest in iter_subsets_with_sum(total - copies * size, index):
                        yield (size,) * copies + rest

        for total in _iter_set_bits_descending(reachable[-1]):
            subsets = iter_subsets_with_sum(total, len(sizes))
            yield from (
                subset for subset in subsets if total < free_space or len(subset) != 2
            )

    def improves(self, completion: Bin, waste: int) -> bool:
        """Return whether ``completion`` is dominated: an unpacked item could replace part of it."""
        sums, multi_item_sums = 0, 0
        for size in completion:
            multi_item_sums |= sums << size
            sums |= (sums | 1) << size
        larger_sizes = (sums | 1) << 1 if waste else 0
        total_shift = 1
        while total_shift < waste:
            shift = min(total_shift, waste - total_shift)
            larger_sizes = larger_sizes | larger_sizes << shift
            total_shift = total_shift + shift
        return bool(self.present & (multi_item_sums | larger_sizes))


class _SearchState:
    """Backtracking state: closed bins, and each started bin's largest item and untried options."""

    def __init__(self, sizes: Sequence[int], capacity: int):
        self.stock = _UnpackedItems(sizes, capacity)
        self.capacity = capacity
        self.closed: list[Bin] = []
        self.wasted = 0
        self._begun: list[tuple[int, Iterator[Bin]]] = []

    def is_complete(self) -> bool:
        return not self.stock.present and len(self._begun) == len(self.closed)

    def step(self, allowed_waste: int) -> bool:
        """Try one completion for the next bin, or backtrack. Return False once the search ends."""
        unpacked = self.stock
        slack = allowed_waste - self.wasted
        if len(self._begun) == len(self.closed):
            if not unpacked.present:
                return self._reopen()
            largest = unpacked.present.bit_length() - 1
            unpacked.change([largest], -1)
            self._begun.append((largest, unpacked.fillings(self.capacity - largest)))

        largest, completions = self._begun[-1]
        completion = next(completions, None)
        # Completions are ordered by waste, so the first to exceed the slack prunes the rest.
        if (
            completion is None
            or (waste := self.capacity - largest - sum(completion)) > slack
        ):
            self._begun.pop()
            unpacked.change([largest], 1)
            return self._reopen()

        unpacked.change(completion, -1)
        if unpacked.improves(completion, waste):
            unpacked.change(completion, 1)
        else:
            self.closed.append((largest, *completion))
            self.wasted += waste
        return True

    def _reopen(self) -> bool:
        if not self.closed:
            return False
        reopened = self.closed.pop()
        self.stock.change(reopened[1:], 1)
        self.wasted -= self.capacity - sum(reopened)
        return True


def pack(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack sizes from 1 to ``capacity`` into bins, optimally if ``max_steps`` steps suffice."""
    state = _SearchState(sizes, capacity)
    total_size = sum(sizes)
    best = pack_best_fit(state.stock, capacity)
    lower_bound = bin_count_lower_bound(sizes, capacity)
    trial_interval = next_trial = len(best) // _BEST_FIT_TRIALS + 1
    for _ in range(max_steps):
        if len(best) == lower_bound or not state.step(
            (len(best) - 1) * capacity - total_size
        ):
            break
        if len(state.closed) == next_trial or state.is_complete():
            best = min(
                best, state.closed + pack_best_fit(state.stock, capacity), key=len
            )
            next_trial += trial_interval
    return best
