"""Helpers for the tests of the training-data operators."""

from __future__ import annotations

import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def rng() -> random.Random:
    return random.Random(5)


def unite(nodes, linked) -> dict:
    """Smallest node reachable from each node over the given links, by brute force."""
    lowest = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest
