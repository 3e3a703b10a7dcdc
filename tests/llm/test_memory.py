"""Freed memory leaves the process."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest

from ledgerline.llm.memory import tidy


def resident() -> int:
    with open("/proc/self/statm") as sizes:
        return int(sizes.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")


@pytest.mark.skipif(not os.path.exists("/proc/self/statm"), reason="needs Linux")
def test_a_task_gives_back_what_it_freed():
    def task(batches):
        held = [os.urandom(1000) for _ in range(200_000)]
        del held[::2]
        yield from batches

    batch = pa.record_batch({"x": [1]})
    before = resident()
    assert list(tidy(task)(iter([batch]))) == [batch]
    assert resident() - before < 50_000_000
