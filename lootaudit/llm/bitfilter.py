"""A filter of bounded size that drops rows early, before a join would shuffle them.

The filter is a bitmap of hash slots, sixteen or more for each key up to ``MOST_BITS``
(64 MB).  A key takes two of them.  It never drops a row whose key was added.  With more keys than that it fills up
slowly and lets more of the other rows through, and the join that follows does the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_BITS, MOST_BITS = 1 << 20, 1 << 29
_PER_ROW = 32_768


class BitFilter:
    """Slots of the keys in one column of a table, which should be stored."""

    def __init__(self, keys: DataFrame, key: Column, hashed: bool = False):
        """``hashed`` says that the keys are hashes already and need no other one."""
        self._size = min(max(1 << (16 * keys.count()).bit_length(), LEAST_BITS), MOST_BITS)
        # Bitmap functions number slots from 1.
        value = key if hashed else slot_of(key)
        slots = F.array(*[F.pmod(value, F.lit(size)) + 1 for size in (self._size, self._size - 1)])
        # At most MOST_BITS / _PER_ROW rows of 4 KB each reach the driver.
        rows = (
            keys.select(F.explode(slots).alias("s"))
            .groupBy(F.bitmap_bucket_number("s").alias("n"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("s")).alias("bits"))
            .collect()
        )
        bits = np.zeros((self._size // _PER_ROW, _PER_ROW // 8), np.uint8)
        for r in rows:
            bits[r["n"] - 1] = np.frombuffer(r["bits"], np.uint8)
        # Few keys leave most of it empty, so it travels compressed.
        self._packed = keys.sparkSession.sparkContext.broadcast(pa.compress(bits.tobytes(), "zstd", asbytes=True))
        self._bits: np.ndarray | None = None

    def holds(self, hashes: pa.Array | np.ndarray) -> np.ndarray:
        """For each value of :func:`slot_of`, or key that is a hash: may it be in the table?"""
        if self._bits is None:
            self._bits = np.frombuffer(pa.decompress(self._packed.value, self._size // 8, "zstd"), np.uint8)
        values = np.asarray(hashes).astype(np.int64)
        return self._set(values % self._size) & self._set(values % (self._size - 1))

    def _set(self, at: np.ndarray) -> np.ndarray:
        return (self._bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1

    def keep(self, rows: DataFrame, key: Column, held: bool = True) -> DataFrame:
        """The rows whose key may be in the table, or with ``held=False`` all the others."""
        names = rows.columns

        def kept(batches):
            for batch in batches:
                found = self.holds(batch.column(batch.num_columns - 1)) == held
                yield batch.select(names).filter(pa.array(found))

        return rows.select("*", slot_of(key).alias("_slot")).mapInArrow(kept, rows.schema)


def slot_of(key: Column) -> Column:
    """The hash that decides a key's slot."""
    return F.xxhash64(key)
