"""Shingling, bottom-k sketches, and similarity search over a few hundred shingle sets within one task.

A sketch is the k smallest hashes of a set. The k smallest hashes of two merged sketches are a uniform sample of
the sets' union, and the fraction present in both sets estimates the Jaccard similarity (Broder, "On the
resemblance and containment of documents", 1997).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import ceil, comb

import numpy as np
from xxhash import xxh3_64_intdigest

# An odd multiplier: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their `shingle_words`-word shingles is at least `percent` percent.

    Sketches only select candidate pairs for exact verification. The false negative probability is at most
    `miss_chance` for a pair exactly at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    sketch_size: int = 64
    miss_chance: float = 1e-7

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle has at least one word, and the threshold lies between 1 and 100 percent"
            )
        if self.least_overlaps[-1] < 1:
            raise ValueError(
                "The sketch is too small for this threshold and chance of a miss"
            )

    def holds(self, intersection_size, size_sum):
        """Return whether two sets meet the Jaccard threshold. Accepts scalars, arrays or columns."""
        return 100 * intersection_size >= self.percent * (size_sum - intersection_size)

    @cached_property
    def least_overlaps(self) -> list[int]:
        """The minimum number of union sketch values that a set must share with a candidate, indexed by set size.

        The overlap is hypergeometric, and each entry is its `miss_chance` quantile. The last covers all larger sets.
        """

        def overlap_quantile(union_size: int) -> int:
            n_common = ceil(union_size * self.percent / 100)
            draws = min(self.sketch_size, union_size)
            cumulative_counts = accumulate(
                comb(n_common, hits) * comb(union_size - n_common, draws - hits)
                for hits in range(draws + 1)
            )
            total_count = comb(union_size, draws)
            return next(
                hits
                for hits, count in enumerate(cumulative_counts)
                if count / total_count > self.miss_chance
            )

        sizes = range(8 * self.sketch_size)
        quantiles = [
            overlap_quantile(union_size)
            for union_size in range(len(sizes) * 100 // self.percent + 1)
        ]
        return [
            *(min(quantiles[size : size * 100 // self.percent + 1]) for size in sizes),
            overlap_quantile(10**9),
        ]

    def shingles(self, text: bytes) -> np.ndarray:
        """Return a text's distinct 64-bit shingle hashes in ascending order, so the first k form its sketch."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        hashes = word_hashes[: max(1, len(word_hashes) - self.shingle_words + 1)].copy()
        for shift in range(1, min(self.shingle_words, len(word_hashes))):
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> 32
            hashes += word_hashes[shift : shift + len(hashes)]
        hashes = np.sort(hashes.view(np.int64))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def find_spanning_edges(
    shingle_sets: Sequence[np.ndarray],
    components: Sequence[int],
    config: SimilarityConfig,
) -> Iterator[tuple[int, int]]:
    """Yield verified similarity edges, as index pairs, that merge the given connected components.

    Sets in the same component are never compared, so a cluster of near-duplicates needs a linear number of checks.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    labels = np.array(components)
    k = config.sketch_size
    min_overlaps = np.take(config.least_overlaps, sizes, mode="clip")
    # Dense ranks preserve the hash order and can be used as array indices.
    _, ranks, doc_freqs = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    shingle_sets, padding = np.split(ranks, sizes.cumsum()[:-1]), len(doc_freqs)
    shared_counts = np.array(
        [np.count_nonzero(doc_freqs[shingles] > 1) for shingles in shingle_sets]
    )
    is_pending = config.holds(shared_counts, sizes + shared_counts)

    sketches, postings = np.full((len(shingle_sets), k), padding), defaultdict(list)
    for index in np.flatnonzero(is_pending):
        sketches[index, : sizes[index]] = shingle_sets[index][:k]
        for rank in shingle_sets[index][:k].tolist():
            postings[rank].append(index)
    postings = {rank: np.array(indices) for rank, indices in postings.items()}

    for query in sorted(
        np.flatnonzero(is_pending),
        key=lambda index: sizes[index] - shared_counts[index],
    ):
        is_pending[query] = False
        is_eligible = is_pending & (labels != labels[query])
        is_eligible &= config.holds(
            np.minimum(shared_counts, shared_counts[query]), sizes + sizes[query]
        )
        if not is_eligible.any():
            continue
        overlaps = np.bincount(
            np.concatenate(
                [postings[rank] for rank in shingle_sets[query][:k].tolist()]
            ),
            minlength=len(shingle_sets),
        )
        thresholds = np.maximum(min_overlaps, min_overlaps[query])
        candidates = np.flatnonzero(is_eligible & (overlaps >= thresholds))
        in_query = np.zeros(padding, bool)
        in_query[shingle_sets[query]] = True
        for candidate in candidates[
            _count_sketch_overlap(sketches[query], sketches[candidates], padding)
            >= thresholds[candidates]
        ]:
            if labels[candidate] == labels[query]:
                continue
            if config.holds(
                np.count_nonzero(in_query[shingle_sets[candidate]]),
                sizes[query] + sizes[candidate],
            ):
                labels[labels == labels[candidate]] = labels[query]
                yield query, candidate


def _count_sketch_overlap(
    sketch: np.ndarray, candidates: np.ndarray, padding: int
) -> np.ndarray:
    """For each candidate sketch, count how many of the k smallest values of its union with `sketch` are in both."""
    merged = np.sort(
        np.hstack([candidates, np.broadcast_to(sketch, candidates.shape)]), axis=1
    )
    in_both = (merged[:, 1:] == merged[:, :-1]) & (merged[:, 1:] != padding)
    union_rank = np.arange(1, merged.shape[1]) - in_both.cumsum(axis=1)
    return np.count_nonzero(in_both & (union_rank < len(sketch)), axis=1)
