"""Fixture that lowers size limits so that small tables exercise the large-data code paths."""

import pytest

from reviewloom.llm import decontamination, extraction, mixing, rows, simhash
from reviewloom.llm.kernels import hamming
from reviewloom.operators import graph


@pytest.fixture(params=["usual limits", "tight limits"])
def any_limits(request, monkeypatch):
    limits = {
        decontamination: {"BLOCK_BYTES": 10_000},
        extraction: {"MAX_BROADCAST_WRAPPERS": 2},
        graph: {"MAX_RESIDUAL_EDGES": 2},
        hamming: {"LEAF_POINTS": 8, "TILE_CELLS": 50},
        mixing: {"BUCKET_BITS": 4},
        rows: {"MAX_BROADCAST_KEYS": 0, "MAX_BROADCAST_GROUPS": 4},
        simhash: {"MIN_SHARD_POINTS": 16, "MAX_SHARD_POINTS": 64},
    }
    if request.param == "tight limits":
        for module, overrides in limits.items():
            for name, value in overrides.items():
                monkeypatch.setattr(module, name, value)
