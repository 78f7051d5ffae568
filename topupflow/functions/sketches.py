"""Bounded-size sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2 ** 14 registers: 16 KB per sketch and a standard error of 0.8%.
_SKETCH_BITS = 14


def order_sketch() -> Column:
    """Aggregate request IDs into a HyperLogLog sketch. IDs are hashed first because the sketch skips empty strings."""
    return F.hll_sketch_agg(F.xxhash64("request_id"), _SKETCH_BITS)
