"""Front coding and LCP-aware loser tree merging for sorted runs of fixed-width byte strings.

A string's LCP is the length of its longest common prefix with the preceding string. See Bingmann, Sanders and
Schimek, "Communication-Efficient String Sorting" (2020).
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import zstandard

STRINGS_PER_PAGE = 512

Run = Iterator[tuple[bytes, int]]


def as_matrix(strings: np.ndarray) -> np.ndarray:
    return strings.view(np.uint8).reshape(len(strings), strings.itemsize)


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    matrix = as_matrix(strings)
    mismatches = np.ones((len(strings), strings.itemsize + 1), bool)
    np.not_equal(matrix[1:], matrix[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def front_code(strings: np.ndarray, lcps: np.ndarray) -> list[bytes]:
    """Encode a run as compressed pages, omitting the prefix each string shares with its predecessor."""
    lcps = np.concatenate([[0], lcps[1:]]).astype("<u2")
    columns = np.arange(strings.itemsize, dtype=np.uint16)
    compressor = zstandard.ZstdCompressor(1)
    pages = []
    for start in range(0, len(strings), STRINGS_PER_PAGE):
        page_lcps = lcps[start : start + STRINGS_PER_PAGE]
        tails = as_matrix(strings[start : start + STRINGS_PER_PAGE])[
            columns >= page_lcps[:, None]
        ]
        pages.append(
            compressor.compress(
                len(page_lcps).to_bytes(2) + page_lcps.tobytes() + tails.tobytes()
            )
        )
    return pages


def read_run(pages: Iterable[bytes], width: int) -> Run:
    """Yield (string, LCP) pairs from a front-coded run, decompressing one page at a time."""
    string = b""
    for page in map(zstandard.decompress, pages):
        count = int.from_bytes(page[:2])
        start = 2 + 2 * count
        for lcp in np.frombuffer(page, "<u2", count, 2).tolist():
            stop = start + width - lcp
            string = string[:lcp] + page[start:stop]
            start = stop
            yield string, lcp


def merge_runs(runs: Sequence[Run], width: int) -> Run:
    """K-way merge sorted runs with a loser tree (a tournament tree whose nodes store the loser of each comparison).

    Each loser is stored with its LCP against the string that beat it. On the path from the previous winner's leaf
    to the root, all these LCPs are relative to that winner, as is the LCP of the next string in its run. The string
    with the larger LCP therefore sorts first, without reading either string. A byte comparison is only needed when
    the LCPs are equal, and it skips the shared prefix.
    """
    if not runs:
        return
    sentinel = (b"", -1)
    heads, lcps = map(list, zip(*(next(run, sentinel) for run in runs)))

    def compare_heads(left: int, right: int) -> tuple[int, int]:
        lcp = lcps[left]
        if lcp != lcps[right] or lcp < 0:
            return (left, right) if lcp > lcps[right] else (right, left)
        left_tail = int.from_bytes(heads[left][lcp:])
        right_tail = int.from_bytes(heads[right][lcp:])
        winner, loser = (left, right) if left_tail <= right_tail else (right, left)
        lcps[loser] = width - ((left_tail ^ right_tail).bit_length() + 7) // 8
        return winner, loser

    n_leaves = len(runs)
    winners = [0] * n_leaves + list(range(n_leaves))
    losers = [0] * n_leaves
    for node in range(n_leaves - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )
    winner = winners[1]
    while lcps[winner] >= 0:
        yield heads[winner], lcps[winner]
        heads[winner], lcps[winner] = next(runs[winner], sentinel)
        node = (n_leaves + winner) >> 1
        while node:
            if lcps[winner] <= lcps[losers[node]]:
                winner, losers[node] = compare_heads(winner, losers[node])
            node >>= 1
