"""Brute-force reference implementations of the operators. Documents are (doc_id, text) tuples."""

import re
from fractions import Fraction
from itertools import combinations


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingles(text: str | None, shingle_size: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return frozenset(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def jaccard_pairs(
    docs: list[tuple], shingle_size: int, threshold: float
) -> dict[tuple[int, int], float]:
    shingle_sets = sorted(
        (doc_id, shingles(text, shingle_size)) for doc_id, text in docs
    )
    exact_threshold = Fraction(str(threshold))
    similarities = {}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        if (
            left
            and right
            and min(len(left), len(right)) >= threshold * max(len(left), len(right)) - 1
        ):
            overlap = len(left & right)
            if overlap >= exact_threshold * (len(left) + len(right) - overlap):
                similarities[left_id, right_id] = overlap / (
                    len(left) + len(right) - overlap
                )
    return similarities


def jaccard_components(
    docs: list[tuple], shingle_size: int, threshold: float
) -> list[tuple]:
    roots = {doc_id: doc_id for doc_id, _ in docs}
    for pair in jaccard_pairs(docs, shingle_size, threshold):
        min_root, max_root = sorted(roots[node] for node in pair)
        if min_root != max_root:
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingles(text, shingle_size)), roots[doc_id])
        for doc_id, text in docs
    ]


def remove_repeated_spans(docs: list[tuple], window: int) -> list[tuple]:
    """Return (doc_id, kept_bytes, removed_spans) for each document."""
    seen, result = set(), []
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        kept_bytes = b"".join(
            data[run.start() : run.end()] for run in re.finditer(b"\0+", removal_mask)
        )
        result.append(
            (
                doc_id,
                kept_bytes,
                [run.span() for run in re.finditer(b"\1+", removal_mask)],
            )
        )
    return result
