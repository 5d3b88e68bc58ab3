"""Blocked Bloom filters as small tables of bitmaps.

A filter is a table with one bitmap of ``BLOCK_BITS`` bits for each block. A key
has one block and two bits in it. At most ``MAX_BLOCKS`` blocks of 4 KB are made,
so a filter can always be broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 32_768     # bits of one value of bitmap_construct_agg
BITS_PER_KEY = 32
MAX_BLOCKS = 16_384


def block_count(n_keys: int) -> int:
    """Blocks for ``n_keys`` keys: a power of two, and ``MAX_BLOCKS`` at most."""
    blocks = 1
    while blocks < MAX_BLOCKS and blocks * BLOCK_BITS < n_keys * BITS_PER_KEY:
        blocks *= 2
    return blocks


def _place(key: str, blocks: int) -> tuple[Column, Column, Column]:
    value = F.xxhash64(key)
    return (F.shiftrightunsigned(value, 40) % blocks, value.bitwiseAND(BLOCK_BITS - 1),
            F.shiftrightunsigned(value, 15).bitwiseAND(BLOCK_BITS - 1))


def build_filter(keys: DataFrame, key: str, blocks: int, least: int = 1) -> DataFrame:
    """The filter of the bits that at least ``least`` rows of ``keys`` set."""
    block, first, second = _place(key, blocks)
    bits = keys.select(block.alias("_block"), F.explode(F.array_distinct(F.array(first, second))).alias("_bit"))
    return (bits.groupBy("_block", "_bit").count().where(F.col("count") >= least)
            .groupBy("_block").agg(F.bitmap_construct_agg("_bit").alias("_bits")))


def add_hits(rows: DataFrame, key: str, blocks: int, bloom: DataFrame, name: str) -> DataFrame:
    """Add ``name``: false only if ``key`` is certainly not in the filter."""
    block, first, second = _place(key, blocks)

    def is_set(bit: Column) -> Column:
        byte = F.substring("_bits", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))
        return F.pmod(F.floor(F.conv(F.hex(byte), 16, 10).cast("int") / F.pow(F.lit(2), bit % 8)), F.lit(2)) == 1

    return (rows.withColumn("_block", block).join(F.broadcast(bloom), "_block", "left")
            .withColumn(name, F.coalesce(is_set(first) & is_set(second), F.lit(False))).drop("_block", "_bits"))
