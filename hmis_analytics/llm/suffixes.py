"""Suffix arrays and common prefixes of one shard's symbols, in numpy."""

from __future__ import annotations

import numpy as np


def suffix_array(keys: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of all suffixes, and the rank of each.

    ``keys[i]`` orders suffixes by their first ``span`` symbols. As Larsson
    and Sadakane do, each pass sorts only the groups that are still tied, by
    the rank of the suffix that starts where the known prefix ends, and so
    doubles the known prefix. Ranks are the last place of a group, so that
    they stay valid while other groups are split.
    """
    n = len(keys)
    order = np.argsort(keys)
    found = keys[order]
    last = np.append(np.flatnonzero(found[1:] != found[:-1]), n - 1) if n else np.zeros(0, "i8")
    group = np.repeat(last, np.diff(last, prepend=-1))
    rank = np.empty(n, "i8")
    rank[order] = group
    tied = np.flatnonzero(np.repeat(np.diff(last, prepend=-1) > 1, np.diff(last, prepend=-1)))
    while len(tied):
        suffix = order[tied]
        beyond = suffix + span
        next_rank = np.where(beyond < n, rank[np.minimum(beyond, n - 1)], -1)
        own = rank[suffix]
        by = np.argsort(own * (n + 1) + next_rank + 1)
        suffix, own, next_rank = suffix[by], own[by], next_rank[by]
        order[tied] = suffix
        ends = np.append((own[1:] != own[:-1]) | (next_rank[1:] != next_rank[:-1]), True)
        at = np.flatnonzero(ends)
        sizes = np.diff(at, prepend=-1)
        rank[suffix] = np.repeat(tied[at], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        span *= 2
    return order, rank


def byte_words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts as they do; zeros follow the end."""
    padded = np.append(text, np.zeros(7, "u1")).astype("u8")
    word = padded[: len(text)].copy()
    for k in range(1, 8):
        word = (word << np.uint64(8)) | padded[k : k + len(text)]
    return word


def common_prefixes(words: np.ndarray, order: np.ndarray, most: int, lanes: int = 4096) -> np.ndarray:
    """Common prefix, up to ``most`` bytes, of each suffix in ``order`` with the one before it.

    ``words`` are the text's ``byte_words``; ``order`` sorts the whole
    suffixes. Kasai's rule: going through the text, the common prefix shrinks
    by at most one per step, so comparing resumes where it stopped. Stretches
    of the text are worked on side by side, one in each lane.
    """
    n = len(words)
    before = np.full(n, -1, "i8")
    before[order[1:]] = order[:-1]
    padded = np.append(words, np.zeros(most + 8, "u8"))
    length = -(-n // lanes) if n else 0
    places = np.arange(0, n, max(length, 1))
    common = np.zeros(n, "i4")
    held = np.zeros(len(places), "i8")
    for step in range(length):
        at = places + step
        live = at < n
        at, held, places = at[live], held[live], places[live]
        other = before[at]
        held = np.where(other < 0, 0, np.maximum(held - 1, 0))
        going = np.flatnonzero((other >= 0) & (held < most))
        while len(going):
            differ = padded[at[going] + held[going]] ^ padded[other[going] + held[going]]
            same = sum(((differ >> np.uint64(bits)) == 0).astype("i8") for bits in range(0, 64, 8))
            held[going] += same
            going = going[(same == 8) & (held[going] < most)]
        # Past the end of the text there is nothing in common.
        held = np.minimum(held, np.minimum(most, n - np.maximum(at, other)))
        common[at] = held
    return common[order]
