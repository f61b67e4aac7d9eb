"""Test that packed rows round-trip losslessly and stay compact even when each task sends few rows to a block."""

import base64
import random
from datetime import date
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest

from starmatch.plans.bundles import pack, unpack

EDGE_CASE_VALUES = {
    pa.int64(): [-(2**63), 2**63 - 1, 0, -1, None],
    pa.int32(): [0, 5, 2**31 - 1, -7, -1],
    pa.int8(): [None] * 5,
    pa.float64(): [float("nan"), -0.0, float("inf"), None, 5e-324],
    pa.bool_(): [False, False, True, True, None],
    pa.string(): ["", None, "é\0", "b", ""],
    pa.list_(pa.float64()): [[], None, [1.5, None], [2.0], []],
    pa.list_(pa.list_(pa.string())): [[["a"], None], [[]], None, [], [["", "b"]]],
    pa.binary(): [b"\xff", b"", None, b"a", b"b"],
    pa.date32(): [date(2020, 1, 1), None, date(1, 1, 1), date(1970, 1, 1), None],
    pa.decimal128(5, 2): [Decimal("1.25"), None, Decimal("-3.00"), None, None],
}


@pytest.mark.parametrize(
    "start, length", [(0, 0), (0, 1), (1, 1), (0, 5), (2, 3), (3, 990)]
)
def test_slices_of_edge_case_values_round_trip(start, length):
    batch = pa.record_batch(
        {
            str(data_type): pa.array(values * 200, data_type)
            for data_type, values in EDGE_CASE_VALUES.items()
        }
    )
    batch = batch.slice(start, length)
    unpacked = unpack(pack(batch), batch.schema)
    unpacked.validate(full=True)
    assert unpacked.schema == batch.schema and repr(unpacked.to_pylist()) == repr(
        batch.to_pylist()
    )


def test_small_batch_packs_close_to_entropy_bound():
    rng = random.Random(3)
    num_rows = 1_000
    id_bytes = 15
    batch = pa.record_batch(
        {
            "user_id": [
                base64.b64encode(rng.randbytes(id_bytes)).decode()
                for _ in range(num_rows)
            ],
            "business_no": np.cumsum([rng.randrange(16) for _ in range(num_rows)])
            + (7 << 33),
            "rating_id": [rng.randrange(2**24) for _ in range(num_rows)],
            "stars": [float(rng.randint(2, 5)) for _ in range(num_rows)],
        }
    )
    assert unpack(pack(batch), batch.schema) == batch
    assert len(pack(batch)) / num_rows < 1.05 * (id_bytes + 0.5 + 3 + 0.25)
