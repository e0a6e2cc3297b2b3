"""Hex quantity, status and block-time decoding against known vectors and a small Python model."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chainsmith.functions import hexcodec as hx

QUANTITY_VECTORS = [
    ("0x7fffffffffffffff", 2**63 - 1), ("0x8000000000000000", 2**63), ("0x00", 0), ("9", 9), ("0xg", 0),
    ("0xFF", 255), ("0x+f", 15), ("+f", 15), ("0x" + "0" * 63 + "1", 1),
    ("0XFF", 0), ("0x", 0), ("", 0), ("+0xf", 0), ("-1", 0), ("0x0x1", 0), ("0x12zz", 0), (" 0x1", 0), ("0x1\n", 0),
    ("0x8AC7230489E80000", 10000000000000000000), ("0xffffffffffffffff", 18446744073709551615),
    ("0x10000000000000000", 0), ("0x33B2E3C9FD0803CE8000000", 0),
    (None, None),
]


def model(text):
    """The decoding rule stated in Python: optional lower-case 0x, optional +, hex digits, below 2^64."""
    if text is None:
        return None
    m = re.fullmatch(r"(?:0x)?\+?([0-9a-fA-F]+)", text)
    if not m or text.endswith("\n"):
        return 0
    value = int(m.group(1), 16)
    return value if value < 2**64 else 0


def test_quantity_vectors(spark):
    df = spark.createDataFrame([(t,) for t, _ in QUANTITY_VECTORS], "t string")
    got = [r[0] for r in df.select(hx.decode_quantity("t")).collect()]
    assert got == [None if v is None else Decimal(v) for _, v in QUANTITY_VECTORS]


def test_status_vectors(spark):
    """True exactly for texts that decode to 1, null for null."""
    expected = {None: None, "+1": True, "0x" + "0" * 30 + "1": True, "0x2": False, "0x0": False, "0x10000000000000001": False, "1 ": False}
    df = spark.createDataFrame([(t,) for t in expected], "t string")
    assert [r[0] for r in df.select(hx.decode_status("t")).collect()] == list(expected.values())


def test_block_time_vectors(spark):
    df = spark.createDataFrame([("0x5E0BE100",), ("0xffffffff",), ("invalid",), ("0x100000000",), ("0x60000000",)], "t string")
    got = [r[0].replace(tzinfo=dt.timezone.utc) for r in df.select(hx.decode_block_time("t")).collect()]
    utc = dt.timezone.utc
    assert got == [
        dt.datetime(2020, 1, 1, tzinfo=utc),
        dt.datetime(2106, 2, 7, 6, 28, 15, tzinfo=utc),
        dt.datetime(1970, 1, 1, tzinfo=utc),
        dt.datetime(1970, 1, 1, tzinfo=utc),
        dt.datetime(2021, 1, 14, 8, 25, 36, tzinfo=utc),
    ]


def test_outcome_and_exact_digits(spark):
    df = spark.createDataFrame([("0x1",), ("0x10000000000000000",), ("zz",), (None,), ("0x" + "f" * 40,)], "t string")
    rows = df.select(hx.quantity_outcome("t"), hx.exact_decimal_text("t")).collect()
    assert [r[0] for r in rows] == ["ok", "overflow", "invalid", "missing", "overflow"]
    assert [r[1] for r in rows] == ["1", str(2**64), None, None, str(int("f" * 40, 16))]


hex_text = st.one_of(
    st.text(alphabet="0123456789abcdefABCDEFx+- \n", max_size=24),
    st.builds(lambda p, s, d: p + s + d, st.sampled_from(["", "0x", "0X"]), st.sampled_from(["", "+"]),
              st.text(alphabet="0123456789abcdefABCDEF", min_size=0, max_size=20)),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(hex_text, min_size=1, max_size=40))
def test_matches_python_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(hx.decode_quantity("t")).collect()]
    assert got == [Decimal(model(t)) for t in texts]
