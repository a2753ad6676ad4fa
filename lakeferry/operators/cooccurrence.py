"""Exact co-occurrence counts for pairs of items in baskets.

Items below the minimum support are pruned first, and the rest get integer IDs. Each basket's IDs are
collected in chunks of bounded size, which spreads a large basket across many tasks. Most pairs are
infrequent, so they are not shuffled as individual rows: each item's lists of more frequent co-occurring
items are shuffled to one task and counted there. Very frequent items would be hot keys in that shuffle,
so their pairs use map-side partial aggregation instead.

A pair that occurs in k baskets must occur at least once outside any k - 1 chosen baskets. The largest
baskets can therefore skip quadratic pair generation: each is encoded as one bit in its items' IDs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from lakeferry.operators.reuse import materialize
from lakeferry.operators.running import with_row_number
from lakeferry.session import register_module_by_value, get_shuffle_partitions
from lakeferry.storage.files import ensure_min_partitions

register_module_by_value(__name__)

_LARGE_BASKET_BITS = 4
_LARGE_BASKET_MASK = 2**_LARGE_BASKET_BITS - 1

_LISTS_PER_TASK = 500_000
_PAIR_SCHEMA = "a bigint, b bigint, shared bigint"


class CooccurrenceCounts(NamedTuple):
    """Result of `count_cooccurrences`.

    `pairs` has one row per frequent pair, with IDs a > b and the co-occurrence count `shared`.
    `items` has the `item`, `id` and `baskets` count of every item that meets the support threshold.
    `members` has the distinct (basket, item) rows.
    """

    pairs: DataFrame
    items: DataFrame
    members: DataFrame
    basket_count: int
    threshold: int


def count_cooccurrences(
    lines: DataFrame,
    at_least: int,
    min_percent: int = 0,
    chunk_items: int = 512,
    busy_baskets: int = 100_000,
) -> CooccurrenceCounts:
    """Count the item pairs that occur in a minimum of `at_least` baskets and `min_percent` percent of all baskets.

    The `basket` and `item` columns of `lines` must be non-null.
    """
    basket_items = materialize(lines.select("basket", "item").distinct())
    basket_sizes = materialize(basket_items.groupBy("basket").count())
    basket_count = basket_sizes.count()
    at_least = max(at_least, ceil(basket_count * min_percent / 100))
    largest_baskets = basket_sizes.orderBy(desc("count"), "basket").take(
        min(at_least - 1, _LARGE_BASKET_BITS)
    )
    basket_bit = coalesce(
        *(
            when(col("basket") == row.basket, 1 << n)
            for n, row in enumerate(largest_baskets)
        ),
        lit(0),
    )

    item_counts = basket_items.groupBy("item").agg(
        count("*").alias("baskets"), F.sum(basket_bit).alias("bits")
    )
    items = materialize(
        _rank_by_frequency(item_counts.filter(col("baskets") >= at_least))
    )
    chunk_counts = basket_sizes.filter(col("count") > chunk_items).selectExpr(
        "basket", f"ceil(count / {chunk_items}) AS chunks"
    )
    chunks = materialize(
        basket_items.filter(basket_bit == 0)
        .join(items, "item")
        .join(chunk_counts, "basket", "left")
        .groupBy("basket", pmod(xxhash64("id"), col("chunks")).alias("chunk"))
        .agg(sort_array(collect_list("id")).alias("ids"))
    )
    support = expr(f"count(*) + bit_count(a & b & {_LARGE_BASKET_MASK}) AS shared")
    hot_id = when(col("baskets") > busy_baskets, col("id"))
    max_hot_id, list_count = items.agg(F.max(hot_id), F.sum("baskets")).first()
    partner_lists = _build_partner_lists(chunks)
    is_hot = col("a") <= (max_hot_id or 0)
    hot_pairs = (
        partner_lists.filter(is_hot)
        .selectExpr("a", "explode(others) AS b")
        .groupBy("a", "b")
        .agg(support)
    )
    regular_lists = ensure_min_partitions(
        partner_lists.filter(~is_hot).repartition("a"),
        (list_count or 0) / _LISTS_PER_TASK,
        "a",
    )
    pairs = regular_lists.sortWithinPartitions("a").mapInArrow(
        partial(_count_pairs, at_least=at_least), _PAIR_SCHEMA
    )
    return CooccurrenceCounts(
        pairs.union(hot_pairs.filter(col("shared") >= at_least)),
        items,
        basket_items,
        basket_count,
        at_least,
    )


def _rank_by_frequency(items: DataFrame) -> DataFrame:
    """Assign IDs by descending frequency, with the large-basket bitmask in the low bits."""
    block = expr("struct(-baskets AS rarity, pmod(xxhash64(item), 64) AS tie_block)")
    ranked = with_row_number(items, "rank", [], block, ["item"])
    return ranked.selectExpr(
        "item", "baskets", f"shiftleft(rank, {_LARGE_BASKET_BITS}) + bits AS id"
    )


def _build_partner_lists(chunks: DataFrame) -> DataFrame:
    """Pair each ID `a` with lists of the lower IDs in its basket (`others`). Unsplit baskets have a null `chunk`."""
    exploded = chunks.filter("chunk IS NULL").selectExpr(
        "ids", "posexplode(ids) AS (position, a)"
    )
    unsplit_lists = exploded.filter("position > 0").selectExpr(
        "a", "slice(ids, 1, position) AS others"
    )
    split_chunks = chunks.filter("chunk IS NOT NULL")
    chunk_pairs = split_chunks.join(
        split_chunks.toDF("basket", "other_chunk", "others"), "basket"
    )
    repartitioned = chunk_pairs.repartition(
        get_shuffle_partitions(chunks.sparkSession), "basket", "chunk", "other_chunk"
    )
    split_lists = repartitioned.selectExpr("explode(ids) AS a", "others")
    return unsplit_lists.union(
        split_lists.selectExpr("a", "filter(others, b -> b < a) AS others")
    )


def _count_pairs(
    batches: Iterable[pa.RecordBatch], at_least: int
) -> Iterator[pa.RecordBatch]:
    """Yield frequent pairs from lists sorted by `a`. Only the last item's counts are buffered between batches."""
    pending = np.empty((3, 0), np.int64)
    for batch in filter(len, batches):
        a_ids, inverse = np.unique(batch["a"].to_numpy(), return_inverse=True)
        b_lists, max_a = batch["others"], a_ids[-1]
        pair_keys = (
            np.repeat(inverse * max_a, b_lists.value_lengths().to_numpy())
            + b_lists.flatten().to_numpy()
        )
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        pairs = np.stack([a_ids[pair_keys // max_a], pair_keys % max_a, counts])
        if pending.size:
            continuation, pairs = np.hsplit(
                pairs, [pairs[0].searchsorted(pending[0, 0], "right")]
            )
            a, b, counts = np.hstack([pending, continuation])
            b, inverse = np.unique(b, return_inverse=True)
            pairs = np.hstack(
                [[a[: len(b)], b, np.bincount(inverse, counts).astype(np.int64)], pairs]
            )
        complete, pending = np.hsplit(pairs, [pairs[0].searchsorted(max_a)])
        yield _filter_by_min_support(complete, at_least)
    yield _filter_by_min_support(pending, at_least)


def _filter_by_min_support(pairs: np.ndarray, at_least: int) -> pa.RecordBatch:
    a, b, counts = pairs
    bit_counts = np.array([bits.bit_count() for bits in range(_LARGE_BASKET_MASK + 1)])
    support = counts + bit_counts[a & b & _LARGE_BASKET_MASK]
    return pa.record_batch({"a": a, "b": b, "shared": support}).filter(
        support >= at_least
    )
