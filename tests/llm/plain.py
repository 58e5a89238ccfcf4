"""Brute-force reference implementations of the text operators, used to compute expected results."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

Corpus = list[tuple[int, "str | None"]]


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(tokens, width: int) -> list:
    tokens = tokens if isinstance(tokens, bytes) else tuple(tokens)
    return [tokens[start : start + width] for start in range(len(tokens) - width + 1)]


def compute_quality_metrics(text: str | None) -> tuple:
    """Count words, word characters, symbols, repeated lines and repeated words, and flag base rule failures."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(tokens, 8))
    repeated = {
        start + n
        for start, window in enumerate(windows(tokens, 8))
        if counts[window] > 1
        for n in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(tokens) < 20 or 100 * len(repeated) > 30 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    patterns = [
        (
            "assign",
            r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        ("access", r"AKIA[A-Z0-9]+", 0, 16),
        ("hex", r"[0-9a-f]+", 0, 32),
    ]
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in patterns
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def remove_duplicate_byte_spans(corpus: Corpus, width: int) -> dict[int, tuple]:
    """Map each document id to its byte count, removed byte count, removed span count and remaining bytes."""
    seen, result = set(), {}
    for doc_id, text in sorted(dict(corpus).items()):
        content = (text or "").encode()
        removal_mask = bytearray(len(content))
        for start, window in enumerate(windows(content, width)):
            if window in seen:
                removal_mask[start : start + width] = b"x" * width
            seen.add(window)
        remaining = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        result[doc_id] = (
            len(content),
            len(content) - len(remaining),
            len(re.findall(b"x+", removal_mask)),
            remaining,
        )
    return result


def remove_duplicate_word_spans(corpus: Corpus, width: int) -> dict[int, tuple]:
    """Map each document id to its word count, removed word count and remaining words joined by spaces."""
    seen, result = set(), {}
    for doc_id, text in sorted(dict(corpus).items()):
        tokens = words(text)
        doc_windows = windows(tokens, width)
        removed = {
            start + n
            for start, window in enumerate(doc_windows)
            if window in seen
            for n in range(width)
        }
        seen.update(doc_windows)
        result[doc_id] = (
            len(tokens),
            len(removed),
            " ".join(word for n, word in enumerate(tokens) if n not in removed),
        )
    return result


def find_near_duplicate_groups(corpus: Corpus, width: int) -> dict[int, tuple]:
    """Map each document id to its shingle count, its connected component's minimum id, and whether the ids match."""
    shingles = {}
    for doc_id, text in corpus:
        tokens = words(lower(text))
        shingles[doc_id] = {
            hash(shingle)
            for shingle in windows(tokens, min(width, len(tokens)))
            if shingle
        }
    parents = {doc_id: doc_id for doc_id in shingles}

    def find_root(doc_id: int) -> int:
        while parents[doc_id] != doc_id:
            doc_id = parents[doc_id]
        return doc_id

    for left_id, right_id in combinations(
        sorted(shingles, key=lambda doc_id: len(shingles[doc_id])), 2
    ):
        small = shingles[left_id]
        large = shingles[right_id]
        if (
            small
            and 5 * len(small) >= 4 * len(large)
            and 9 * len(small & large) >= 4 * (len(small) + len(large))
        ):
            min_root, max_root = sorted([find_root(left_id), find_root(right_id)])
            parents[max_root] = min_root
    return {
        doc_id: (len(shingles[doc_id]), find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id in shingles
    }


def compute_contamination(
    corpus: Corpus, benchmark: Corpus, width: int
) -> dict[int, tuple]:
    """Map each document id to its word count, contaminated word count and sorted ids of matching benchmark items."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    index = defaultdict(set)
    for item_id, text in benchmark:
        tokens = tokenize(text)
        for window in filter(None, windows(tokens, min(width, len(tokens)))):
            index[window].add(item_id)
    result, widths = {}, set(map(len, index))
    for doc_id, text in corpus:
        tokens = tokenize(text)
        matches = [
            (start, window)
            for n in widths
            for start, window in enumerate(windows(tokens, n))
            if window in index
        ]
        matched_positions = {
            start + n for start, window in matches for n in range(len(window))
        }
        item_ids = {
            str(item_id)
            for _, window in matches
            for item_id in index[window]
            if item_id is not None
        }
        result[doc_id] = len(tokens), len(matched_positions), sorted(item_ids)
    return result
