"""Credential detection that uses owner and repository counts to distinguish leaked secrets from examples.

An example key from documentation appears under many owners, whereas a leaked key appears under one, however often
that owner repeats it. Each candidate is therefore hashed, and its distinct repositories and owners are counted
across the corpus. No candidate is persisted or shuffled in plaintext to compute these counts.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    size,
    sort_array,
    struct,
    when,
)

from spinmart.llm.documents import (
    DOCUMENT_KEY,
    left_join_as_struct,
    select_with_document_key,
    temp_column_name,
    checkpoint_to_storage,
    with_text_columns,
)
from spinmart.llm.texts import Texts
from spinmart.operators.joins import skew_join


class Detector(NamedTuple):
    """A regex whose ``secret`` group (or whole match, if it has none) must have at least ``min_length`` characters."""

    pattern: str
    min_length: int
    base: bool = False
    """Base findings are always reported and span the whole match. Others must be live and span only the secret."""


# Credential formats. Each pattern behaves the same in Python and RE2.
DETECTORS = {
    "assign": Detector(
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<secret>[A-Za-z0-9+/_.=-]+)""",
        8,
        True,
    ),
    "access": Detector(r"AKIA[A-Z0-9]{12,}", 16, True),
    "hex": Detector(r"[0-9a-f]{32,}", 32, True),
    "service": Detector(
        r"\b(?:gh[oprsu]_|glpat-|xox[abprs]-|[rs]k_live_|sk-|AIza|hf_|npm_)[A-Za-z0-9_-]{20,}",
        20,
    ),
    "bearer": Detector(r"(?i:\bbearer)\x20+(?P<secret>[A-Za-z0-9+/_.~=-]+)", 20),
    "jwt": Detector(r"(?:^|[^\w-])(?P<secret>eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+)", 40),
    "url": Detector(r"://[^\s/:@]+:(?P<secret>[^\s/@]+)@", 8),
    "private_key": Detector(
        r"PRIVATE KEY-----\s*(?P<secret>[A-Za-z0-9+/=]+(?:\r?\n[A-Za-z0-9+/=]+)*)", 40
    ),
}

_COMPILED_PATTERNS = {
    kind: re.compile(detector.pattern, re.ASCII) for kind, detector in DETECTORS.items()
}
_ANY_SECRET_PATTERN = "|".join(
    detector.pattern.replace("?P<secret>", "?:") for detector in DETECTORS.values()
)

# Substrings that mark a value as a placeholder.
_PLACEHOLDER = re.compile(
    "example|sample|dummy|changeme|placeholder|password|your|xxxx|12345678",
    re.IGNORECASE,
)
_MIN_BITS_PER_CHARACTER = 2.7

_CANDIDATES_TYPE = (
    "array<struct<start: int, priority: int, end: int, kind: string, digest: binary, plausible: boolean, "
    "span_start: int>>"
)


def _is_plausible_secret(kind: str, secret: str) -> bool:
    """Reject placeholders and low-entropy keys. Assignments skip the entropy check, as human passwords may be weak."""
    entropy = -sum(
        n / len(secret) * math.log2(n / len(secret)) for n in Counter(secret).values()
    )
    return (
        kind == "assign" or entropy >= _MIN_BITS_PER_CHARACTER
    ) and not _PLACEHOLDER.search(secret)


def _iter_candidates(text: str) -> Iterator[tuple]:
    for priority, (kind, pattern) in enumerate(_COMPILED_PATTERNS.items()):
        for match in pattern.finditer(text):
            start, end = match.span(match.lastgroup or 0)
            if end - start >= DETECTORS[kind].min_length:
                secret = text[start:end]
                span_start = match.start() if DETECTORS[kind].base else start
                digest = hashlib.sha256(secret.encode()).digest()
                yield start, priority, end, kind, digest, _is_plausible_secret(
                    kind, secret
                ), span_start


def _find_batch_candidates(texts: Texts) -> list[list]:
    """Prefilter the batch in a single RE2 pass, then extract candidates from the few texts that match."""
    strings = texts.to_strings()
    candidates = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(pc.match_substring_regex(strings, _ANY_SECRET_PATTERN)):
        candidates[row] = list(_iter_candidates(strings[row].as_py()))
    return [candidates]


def find_candidates(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """Return a row per candidate with its document key, ``repository``, ``owner``, offsets, ``kind`` and ``digest``."""
    ownership_columns = col(repository).alias("repository"), col(owner).alias("owner")
    scanned = with_text_columns(
        select_with_document_key(docs, *ownership_columns, "text"),
        _find_batch_candidates,
        f"candidates {_CANDIDATES_TYPE}",
    )
    return scanned.select(*DOCUMENT_KEY, "repository", "owner", inline("candidates"))


def count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per ``digest``. Each step partially aggregates before its shuffle."""
    by_owner = (
        candidates.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
    )
    return by_owner.groupBy("digest").agg(
        F.sum("count").alias("n_repositories"), count("*").alias("n_owners")
    )


def scan_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
) -> DataFrame:
    """Add ``secrets``: each finding's ``kind``, ``start``, ``end``, ``verdict``, ``n_repositories`` and ``n_owners``.

    Offsets are in code points, and findings are sorted by start offset, then by ``DETECTORS`` order. The verdict is
    ``example`` for a widely copied value, ``placeholder`` for a dummy value such as ``changeme`` or all zeros, and
    ``live`` otherwise. Null and empty texts have no findings. All null owners count as one, so that they never make
    a secret look public, and duplicate rows count once. See the package docstring for other edge cases.

    Offsets in ``secrets`` cover only the value to redact. ``secret_spans`` holds the reported ``kind``, ``start`` and
    ``end`` of the same findings, where an assignment starts at its key name, and is sorted by that start offset.
    """
    candidates = checkpoint_to_storage(find_candidates(docs, repository, owner))
    with_counts = skew_join(
        candidates,
        checkpoint_to_storage(count_repositories_and_owners(candidates)),
        ["digest"],
    )
    is_example = (col("n_owners") >= min_example_owners) & (
        col("n_repositories") >= min_example_repositories
    )
    verdict = (
        when(is_example, "example")
        .when(col("plausible"), "live")
        .otherwise("placeholder")
    )
    is_base = col("kind").isin(
        [kind for kind, detector in DETECTORS.items() if detector.base]
    )
    reported = with_counts.withColumn("verdict", verdict).filter(
        is_base | (col("verdict") == "live")
    )

    def collect_sorted_findings(start_column: str, *extra_columns: str) -> Column:
        finding = struct(
            "kind", col(start_column).alias("start"), "end", *extra_columns
        ).alias("finding")
        return sort_array(collect_set(struct(start_column, "priority", finding)))[
            "finding"
        ]

    aggregations = {
        "secrets": collect_sorted_findings(
            "start", "verdict", "n_repositories", "n_owners"
        )
    }
    aggregations["secret_spans"] = collect_sorted_findings("span_start")
    by_document = reported.groupBy(*DOCUMENT_KEY).agg(
        *[expr.alias(column) for column, expr in aggregations.items()]
    )
    temp_column = temp_column_name()
    joined = left_join_as_struct(
        docs, checkpoint_to_storage(by_document), temp_column, sparse=True
    )
    return joined.withColumns(
        {
            column: coalesce(joined[temp_column][column], array())
            for column in aggregations
        }
    ).drop(temp_column)


def _mask_findings(text: str, findings: list[dict], mask: str) -> str:
    parts, cursor = [], 0
    for finding in findings:
        if finding["start"] >= cursor:
            parts += [text[cursor : finding["start"]], mask]
        cursor = max(cursor, finding["end"])
    return "".join(parts) + text[cursor:]


def redact_secrets(scanned: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
    """Replace every live finding with ``mask``. Overlapping findings share one mask, and null texts stay null."""

    def redact_batch(texts: Texts, findings: pa.Array) -> list[list]:
        rows = zip(texts.to_strings().to_pylist(), findings.to_pylist())
        return [
            [
                _mask_findings(text, doc_findings, mask) if doc_findings else None
                for text, doc_findings in rows
            ]
        ]

    live_findings = F.filter("secrets", lambda finding: finding["verdict"] == "live")
    temp_column = temp_column_name()
    redaction_input = scanned.withColumn(
        temp_column, when(size(live_findings) > 0, col("text"))
    )
    redacted = with_text_columns(
        redaction_input,
        redact_batch,
        f"{temp_column} string",
        live_findings,
        text=temp_column,
    )
    return redacted.withColumn("text", coalesce(temp_column, "text")).drop(temp_column)
