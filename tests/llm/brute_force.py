"""Brute-force reference implementations that compute the operators' expected results."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def get_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def find_repeated_positions(
    words: list[str], ngram_size: int, ngram_counts: Counter
) -> set[int]:
    """Return the word positions covered by any n-gram that occurs more than once."""
    starts = (
        start
        for start, ngram in enumerate(get_ngrams(words, ngram_size))
        if ngram_counts[ngram] > 1
    )
    return {start + i for start in starts for i in range(ngram_size)}


def summarize_spans(spans: list[tuple[str, int, int]], kinds: list[str]) -> tuple:
    """Return the span count for each kind, followed by a SHA-256 digest of all spans."""
    counts = Counter(kind for kind, _, _ in spans)
    return *(counts[kind] for kind in kinds), sha256(
        ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    )


def weighted_jaccard(left: dict, right: dict) -> float:
    intersection = sum(
        min(weight, right.get(element, 0)) for element, weight in left.items()
    )
    return intersection / (sum(left.values()) + sum(right.values()) - intersection)


def near_duplicate_classes(
    rows: list[tuple[int | None, str]], threshold: float = 0.8
) -> list[tuple]:
    """Return each row's ID, cluster ID and cluster size by comparing all pairs of texts that share a shingle."""
    shingles, inverted_index = {}, defaultdict(list)
    for text in {text for _, text in rows}:
        words = WORD.findall(text.lower())
        shingles[text] = Counter(get_ngrams(words, min(len(words), 5)) if words else [])
        for shingle in shingles[text]:
            inverted_index[shingle].append(text)
    idf = {
        shingle: 1 + math.log(1 + math.log(len(shingles) / len(texts)))
        for shingle, texts in inverted_index.items()
    }
    vectors = {
        text: {shingle: n * idf[shingle] for shingle, n in counts.items()}
        for text, counts in shingles.items()
    }

    clusters = {text: {text} for text in shingles}
    for left, right in {
        pair
        for texts in set(map(tuple, inverted_index.values()))
        for pair in combinations(texts, 2)
    }:
        if weighted_jaccard(vectors[left], vectors[right]) >= threshold:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    ids = {
        text: [doc_id for doc_id, other in rows if other in members]
        for text, members in clusters.items()
    }
    return [
        (doc_id, min(set(ids[text]) - {None}, default=None), len(ids[text]))
        for doc_id, text in rows
    ]
