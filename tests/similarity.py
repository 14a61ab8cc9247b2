"""Validate nearest-neighbour results against a brute-force all-pairs comparison."""

import heapq
from collections import defaultdict


def jaccard(left, right):
    return len(left & right) / len(left | right) if left else 0


def neighbour_recall(sets, suggestions, k=5, among=None):
    """Validate the suggestions and return their total similarity relative to the exact top k."""
    by_job = defaultdict(list)
    for job_id, other, rank, similarity in suggestions:
        assert job_id != other
        assert similarity == jaccard(sets[job_id], sets[other]) > 0
        by_job[job_id].append((rank, similarity, other))
    for neighbours in by_job.values():
        ranks, similarities, neighbour_ids = zip(*sorted(neighbours))
        assert ranks == tuple(range(1, len(set(neighbour_ids)) + 1)) and len(ranks) <= k
        assert list(similarities) == sorted(similarities, reverse=True)
    exact_total = sum(
        sum(
            heapq.nlargest(
                k, (jaccard(items, sets[other]) for other in sets if other != job_id)
            )
        )
        for job_id, items in sets.items()
        if job_id in (among or sets)
    )
    return (
        sum(row[-1] for row in suggestions if row[0] in (among or sets)) / exact_total
    )
