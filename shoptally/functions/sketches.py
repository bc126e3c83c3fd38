"""HyperLogLog sketches for approximate distinct user counts."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg

# 2^15 registers: at most 32 KB per sketch, with a standard error of 0.6%.
LOG_REGISTERS = 15


def user_sketch() -> Column:
    """Aggregate ``user_id`` into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg("user_id", LOG_REGISTERS)
