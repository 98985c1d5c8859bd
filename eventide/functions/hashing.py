"""Java ``String.hashCode`` over a string column.

Sampling and filtering by this hash keep the same messages a JVM producer or
consumer would pick, which Spark's own ``hash`` (Murmur3) would not.

Spark SQL has no access to a string's UTF-16 code units, and folding them
with higher-order lambdas costs one interpreted call per character. The hash
is therefore an Arrow-batched pandas UDF that works on a whole batch with
numpy: ``h = sum(unit_i * 31^(n-1-i)) mod 2^32``, read as a signed int.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_MOD = np.uint64(1 << 32)
_POWERS = np.ones(1, dtype=np.uint64)


def _powers_of_31(n: int) -> np.ndarray:
    """31^k mod 2^32 for k < n (grown on demand, kept per worker)."""
    global _POWERS
    if len(_POWERS) < n:
        grown = np.empty(max(n, 2 * len(_POWERS)), dtype=np.uint64)
        grown[: len(_POWERS)] = _POWERS
        for k in range(len(_POWERS), len(grown)):
            grown[k] = (grown[k - 1] * np.uint64(31)) % _MOD
        _POWERS = grown
    return _POWERS[:n]


def java_hashes(values: pd.Series) -> pd.Series:
    """Java string hashes of a batch of strings (null stays null)."""
    present = values.notna().to_numpy()
    encoded = [v.encode("utf-16-be", "surrogatepass") if ok else b""
               for v, ok in zip(values.tolist(), present)]
    lengths = np.fromiter((len(b) // 2 for b in encoded), dtype=np.int64, count=len(encoded))
    out = np.zeros(len(encoded), dtype=np.int64)
    nonempty = np.flatnonzero(lengths)
    if len(nonempty):
        units = np.frombuffer(b"".join(encoded), dtype=">u2").astype(np.uint64)
        ends = np.cumsum(lengths)
        # Exponent of each unit: distance to the end of its own string.
        owner_end = np.repeat(ends, lengths)
        exponents = owner_end - 1 - np.arange(len(units))
        terms = (units * _powers_of_31(int(lengths.max()))[exponents]) % _MOD
        sums = np.add.reduceat(terms, (ends - lengths)[nonempty]) % _MOD
        out[nonempty] = sums.astype(np.int64)
    signed = np.where(out >= 1 << 31, out - (1 << 32), out)
    return pd.Series(signed, dtype="Int64").where(present, None)


def java_string_hash(text: Column) -> Column:
    """Signed 32-bit Java ``String.hashCode`` of ``text``; empty is 0, null stays null."""
    return F.pandas_udf(java_hashes, "bigint")(text).cast("int")
