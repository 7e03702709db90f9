"""Hashes of substrings: equal for equal bytes, different for different ones."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from tallyline.llm.texts import SLICE_BYTES, give_back_memory, slices


def _hash(text: str) -> int:
    (part,) = slices(pa.array([text]))
    return int(part.hashes(np.array([0]), np.array([len(part.data)]))[0])


def test_texts_that_cancel_out_under_powers_of_two():
    """Made-up texts: an alternating pattern and its mirror, whose difference any odd base makes a multiple of 2**64."""
    for letters in ("ab", "xy", ("word ", "text ")):
        for n in (2**10, 2**12):
            ones = [i.bit_count() % 2 for i in range(n)]
            assert _hash("".join(letters[x] for x in ones)) != _hash("".join(letters[1 - x] for x in ones))


def test_equal_bytes_are_equal_anywhere():
    rng = np.random.default_rng(5)
    text = bytes(rng.integers(97, 100, 3000, np.uint8)).decode()
    # the last text is longer than a usual slice
    parts = list(slices(pa.array([text, None, "é" + text, "z" * SLICE_BYTES + text])))
    start = rng.integers(0, 2900, 500)
    end = start + rng.integers(0, 100, 500)
    first = parts[0].hashes(start, end)
    assert np.array_equal(first, parts[0].hashes(start + 3002, end + 3002))
    assert np.array_equal(first, parts[-1].hashes(start + SLICE_BYTES, end + SLICE_BYTES))
    by_text: dict[str, set[int]] = {}
    for a, b, h in zip(start.tolist(), end.tolist(), first.tolist(), strict=True):
        by_text.setdefault(text[a:b], set()).add(h)
    assert all(len(x) == 1 for x in by_text.values())
    assert len(set(first.tolist())) == len(by_text)


def _resident() -> int:
    """Bytes of memory that this process holds."""
    with open("/proc/self/statm", encoding="ascii") as file:
        return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")


def test_freed_memory_goes_back():
    blocks = [bytes(1000) for _ in range(100_000)]
    before, last = _resident(), blocks[-1]
    del blocks
    give_back_memory()
    assert last and _resident() < before - 50_000_000
