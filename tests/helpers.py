"""Comparison helpers for tests: keyed rows with a relative tolerance on doubles."""

from __future__ import annotations

import math
import os

REL = 1e-9


def data_dir(scale: str) -> str:
    """A folder of test tables: ``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def close(a, b, rel: float = REL) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, (tuple, list)) and isinstance(b, (tuple, list)):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_keyed_close(got: dict, want: dict) -> None:
    assert set(got) == set(want), (
        f"keys differ: only got {sorted(set(got) - set(want))[:5]}, "
        f"only want {sorted(set(want) - set(got))[:5]}"
    )
    bad = [k for k in want if not close(got[k], want[k])]
    assert not bad, f"{len(bad)} values differ, e.g. {bad[0]}: {got[bad[0]]} != {want[bad[0]]}"


def keyed(rows, key_cols, value_cols):
    out = {}
    for r in rows:
        key = tuple(r[c] for c in key_cols)
        assert key not in out, f"duplicate key {key}"
        vals = tuple(r[c] for c in value_cols)
        out[key if len(key) > 1 else key[0]] = vals if len(vals) > 1 else vals[0]
    return out
