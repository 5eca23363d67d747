"""Check the latest extraction covering each timestamp against a brute-force scan of all windows."""

import random
from datetime import timedelta

from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import create_df
from tideload.functions.times import EPOCH
from tideload.operators.lateness import last_read_intervals

EXTRACTION_COLUMNS = dict.fromkeys(
    ["extract_from", "extract_to", "run_timestamp"], "timestamp_ntz"
)


@given(seed=st.integers(), bits=st.sampled_from([12, 6, 40, 55]))
def test_last_read_intervals_match_brute_force_for_any_window_length(spark, seed, bits):
    rng = random.Random(seed)

    def generate_window() -> tuple:
        start = (
            rng.randrange(-(2**bits), 2**bits)
            >> rng.choice([0, 5])
            << rng.choice([0, 0, 5])
        )
        length = rng.choice(
            [-1, 0, 1, 31, 32, 1024, rng.randrange(2 ** rng.randrange(bits))]
        )
        start = max(-(2**bits), min(start, 2**bits))
        micros = (start, start + length, rng.randrange(1000))
        return tuple(EPOCH + timedelta(microseconds=value) for value in micros)

    windows = [generate_window() for _ in range(150)]
    expected = {
        bound: max(
            (run_ts for low, high, run_ts in windows if low <= bound < high),
            default=None,
        )
        for start, end, _ in windows
        if start < end
        for bound in (start, end)
    }
    assert (
        dict(
            last_read_intervals(create_df(spark, EXTRACTION_COLUMNS, windows)).collect()
        )
        == expected
    )
