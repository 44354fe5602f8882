"""Row hashes for comparing versions of a flight without shuffling all 33 value columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightmart.schema import FLIGHT_TYPES, FLIGHT_VALUE_COLUMNS

FINGERPRINT_COLUMNS = ("fingerprint_high", "fingerprint_low")


def fingerprint(columns: Sequence[str] = FLIGHT_VALUE_COLUMNS) -> dict[str, Column]:
    """Return a 128-bit hash of flight columns (by default, all non-key ones) as the two ``FINGERPRINT_COLUMNS``.

    NaN is treated as null. Even among a trillion distinct records, the probability of any collision is about 1e-15.
    """
    # Spark's hash functions skip nulls, so (1, null) and (null, 1) would collide without a sentinel. Numeric columns
    # are hashed as an array because that compiles to a loop; inlining them is much slower on the JVM.
    string_cols = [name for name in columns if FLIGHT_TYPES[name] == "string"]
    numeric_exprs = [
        f"coalesce(double({name}), double('NaN'))"
        for name in columns
        if name not in string_cols
    ]
    hash_args = ", ".join(
        [
            f"array({', '.join(numeric_exprs)})",
            *(f"isnull({name}), {name}" for name in string_cols),
        ]
    )
    return {
        hash_col: F.expr(f"xxhash64({seed}, {hash_args})")
        for seed, hash_col in enumerate(FINGERPRINT_COLUMNS)
    }
