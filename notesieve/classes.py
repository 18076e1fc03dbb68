"""Usage class labels for mention classification."""

from __future__ import annotations

import re
from collections.abc import Iterable

ACTIVE_USER = "Active-User"
USAGE_UNKNOWN = "Usage-Unknown"
NON_USER = "Non-User"
IRRELEVANT = "Irrelevant"
FORMER_USER = "Former-User"

# Defines the order of logits and probability columns, and the tie-breaking order.
CLASSES = (ACTIVE_USER, USAGE_UNKNOWN, NON_USER, IRRELEVANT, FORMER_USER)


def class_column(prefix: str, label: str) -> str:
    """Return the name of a per-class column, such as ``prob_active_user``."""
    return prefix + "_" + re.sub(r"\W+", "_", label.lower())


def normalize_labels(labels: Iterable[str]) -> tuple[str, ...]:
    """Normalize usage class labels to their casing in :data:`CLASSES`. Raise ``ValueError`` on duplicates."""
    canonical_labels = {label.lower(): label for label in CLASSES}
    normalized = tuple(canonical_labels.get(label.lower(), label) for label in labels)
    if len(set(normalized)) < len(normalized):
        raise ValueError(f"the labels {', '.join(normalized)} are not all different")
    return normalized
