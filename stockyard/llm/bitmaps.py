"""Bloom-style join pre-filter: a bounded-size broadcast bitmap keeps rows that cannot match out of the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of rows in a bitmap, each holding 64 bits.
_BITMAP_ROWS = 2**19


def split_by_bitmap(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` is definitely not in `lookup_df` and rows that may match. Neither is shuffled.

    Each lookup key sets one bit. With tens of millions of keys the bitmap saturates, so more false positives end up
    in the second DataFrame.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_ROWS)).alias("cell")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bitmap_df = lookup_df.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bits"))
    joined_df = df.select("*", word_index).join(F.broadcast(bitmap_df), "cell", "left")
    is_absent = F.coalesce("bits", F.lit(0)).bitwiseAND(bit_mask) == 0
    return joined_df.filter(is_absent).select(df.columns), joined_df.filter(
        ~is_absent
    ).select(df.columns)
