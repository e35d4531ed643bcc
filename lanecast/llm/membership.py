"""A bounded-size Bloom filter that avoids shuffling texts with no possible match in a join.

Each key sets a few bits of a single 64-bit word (Putze, Sanders and Singler, 2007), so one aggregation builds it.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanecast.llm.texts import apply_arrow_udf

_KEYS_PER_WORD, _BITS_PER_KEY = 4, 4


def may_be_among(
    df: DataFrame, keys_df: DataFrame, column: str, max_bytes: int = 32 << 20
) -> Column:
    """Return true for every row whose `column` value (null included) is in `keys_df`, with under 1% false positives.

    Args:
        max_bytes: Maximum size of the broadcast filter. Below two bytes per key, the false positive rate rises.
    """
    num_words = min(keys_df.count() // _KEYS_PER_WORD + 1, max_bytes // 8)
    word_index = F.pmod(F.xxhash64(column), F.lit(num_words)).cast("int").alias("word")
    bit_positions = (
        F.pmod(F.xxhash64(F.lit(seed), column), F.lit(64)).cast("int")
        for seed in range(_BITS_PER_KEY)
    )
    bitmask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (
            F.call_function("shiftleft", F.expr("1L"), position)
            for position in bit_positions
        ),
    )

    nonzero_words = (
        keys_df.groupBy(word_index).agg(F.bit_or(bitmask).alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(num_words, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_filter = df.sparkSession.sparkContext.broadcast(bloom_filter)

    def probe_filter(word_indices: pa.Array, bitmasks: pa.Array) -> pa.Array:
        return pa.array(
            bitmasks.to_numpy() & ~broadcast_filter.value[word_indices.to_numpy()] == 0
        )

    return apply_arrow_udf(df, probe_filter, "boolean", word_index, bitmask)
