"""Assign blocks to the slots of a mixture. Any task can compute any shard independently from the seed."""

from dataclasses import dataclass

import numpy as np

from griya.llm.tasks import ColumnBatch
from griya.llm.texts import GOLDEN_RATIO_64, mix64, concat_ranges

# Maximum number of consecutive shards that sample from the same quota allocation.
RUN_SHARDS = 128


def allocate_capped_budget(
    budget: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate a budget by weight, redistributing any excess over a cap until no allocation exceeds its cap."""
    allocations = np.zeros(len(weights))
    uncapped = weights > 0
    while uncapped.any():
        allocations[uncapped] = (
            (budget - allocations[~uncapped].sum())
            * weights[uncapped]
            / weights[uncapped].sum()
        )
        over_cap = allocations > caps
        if not over_cap.any():
            break
        allocations[over_cap], uncapped[over_cap] = caps[over_cap], False
    return allocations


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of `range(size)` selected by its key.

    Uses a Feistel network over the next power of four, with cycle walking until the value is in range.
    """
    values = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(6):
            key = mix64(key + GOLDEN_RATIO_64)
            left, right = right, left ^ (mix64(right + key) & mask)
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


@dataclass(frozen=True)
class BlockSampler:
    """Samples exactly `wanted[s]` tokens from source s of `sizes[s]` tokens, one block per shard slot.

    Each epoch of a source uses its own permutation, so blocks are sampled without replacement within an epoch.
    A source's partial block comes last in each epoch, and its final sample is truncated to the remaining token budget.
    """

    sizes: np.ndarray
    wanted: np.ndarray
    block_tokens: int
    shard_blocks: int
    seed: int

    @property
    def blocks(self) -> np.ndarray:
        """The number of blocks per epoch for each source."""
        return -(-self.sizes // self.block_tokens)

    @property
    def quotas(self) -> np.ndarray:
        """The total number of blocks to sample from each source."""
        epochs, remainder = np.divmod(self.wanted, np.maximum(self.sizes, 1))
        return epochs * self.blocks - (-remainder // self.block_tokens)

    @property
    def shards(self) -> int:
        """The number of shards. Only the last may have empty slots."""
        return -(-int(self.quotas.sum()) // self.shard_blocks)

    def counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source block counts sampled by all earlier shards and by this shard.

        Each shard samples multinomial counts from the remaining quota of its run of shards, so totals are exact.
        A run's quota is found by proportional bisection, which avoids materializing a table of all shards.
        """
        low = 0
        high = self.shards
        offsets = np.zeros_like(self.sizes)
        remaining = self.quotas
        while high - low > RUN_SHARDS:
            middle = (low + high) // 2
            lower_quotas = _allocate_proportionally(
                (middle - low) * self.shard_blocks, remaining
            )
            if shard < middle:
                high, remaining = middle, lower_quotas
            else:
                low = middle
                offsets = offsets + lower_quotas
                remaining = remaining - lower_quotas
        rng = np.random.default_rng([self.seed, 0, low])
        counts = 0
        for _ in range(low, shard + 1):
            offsets = offsets + counts
            remaining = remaining - counts
            counts = _sample_capped_multinomial(
                rng, min(self.shard_blocks, remaining.sum()), remaining
            )
        return offsets, counts

    def slots(self, shard: int) -> ColumnBatch:
        """Return the `source_no`, `epoch`, `block` and number of sampled `tokens` for each slot of a shard."""
        offsets, counts = self.counts(shard)
        source = np.repeat(np.arange(len(counts)), counts)
        epoch, index_in_epoch = np.divmod(
            concat_ranges(offsets, counts), self.blocks[source]
        )
        size = self.sizes[source]
        keys = mix64(
            mix64(source.astype(np.uint64) * GOLDEN_RATIO_64 + np.uint64(self.seed))
            + epoch.astype(np.uint64)
        )
        block = index_in_epoch.copy()
        is_full = index_in_epoch < size // self.block_tokens
        block[is_full] = permute(
            index_in_epoch[is_full], size[is_full] // self.block_tokens, keys[is_full]
        )
        remaining_tokens = (
            np.minimum(self.wanted[source] - epoch * size, size)
            - index_in_epoch * self.block_tokens
        )
        return {
            "shard": np.full(len(source), shard),
            "slot": np.random.default_rng([self.seed, 1, shard]).permutation(
                len(source)
            ),
            "source_no": source,
            "epoch": epoch,
            "block": block,
            "tokens": np.minimum(remaining_tokens, self.block_tokens),
        }


def _allocate_proportionally(num_slots: int, available: np.ndarray) -> np.ndarray:
    """Return integer counts that sum to `num_slots`, each within one of its exact proportional share."""
    cumulative = np.cumsum(available).astype(object) * num_slots // int(available.sum())
    return np.diff(cumulative.astype(np.int64), prepend=0)


def _sample_capped_multinomial(
    rng: np.random.Generator, num_slots: int, available: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts proportional to and capped at `available`, resampling any excess."""
    counts = np.zeros_like(available)
    while shortfall := num_slots - counts.sum():
        remaining = available - counts
        counts += np.minimum(
            rng.multinomial(shortfall, remaining / remaining.sum()), remaining
        )
    return counts
