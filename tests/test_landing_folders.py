"""Landing folders that mix layouts, and restarts of stopped runs.  All records and replies are invented."""

from __future__ import annotations

import json
import threading

import pytest
from chainsmith.schemas import BLOCK_FIELDS, LOGS, QTY, TEXT, TX_LIST, TEXT_LIST, TIME
from chainsmith.session import side_by_side

VALUES = {QTY: 7, TEXT: "0xab", TIME: "2024-05-06T07:08:09Z", TEXT_LIST: [], TX_LIST: ["0x1", "0x2"], LOGS: []}
WIRE = {QTY: "0x7", TEXT: "0xab", TIME: "0x6638814a", TEXT_LIST: [], TX_LIST: []}


def block(number: int) -> dict:
    return {f.column: VALUES[f.kind] for f in BLOCK_FIELDS} | {"number": number, "hash": f"0x{number:x}"}


def write(folder, **files: str) -> None:
    folder.mkdir(parents=True)
    for name, text in files.items():
        (folder / f"{name}.json").write_text(text)


def test_jobs_run_side_by_side_and_a_failure_is_raised(spark):
    meeting = threading.Barrier(2, timeout=60)

    def job(name: str) -> int:
        meeting.wait()  # only passed when both run at once
        return spark.range(len(name)).count()

    assert side_by_side(spark, job, ["ab", "abc"]) == {"ab": 2, "abc": 3}
    with pytest.raises(KeyError):
        side_by_side(spark, {}.__getitem__, ["ab"])
