"""Scalable Bloom filters stored as column values, one filter per row.

A filter is an array of layers, and an item is reported present if any layer matches it. When the
last layer is full, a larger one with a smaller share of the error budget is appended, so the
overall false positive rate stays below its target as the filter grows (Almeida et al., "Scalable
Bloom Filters", 2007).

Within a layer, an item sets four bits in each of two 64-bit words. This needs two hashes instead
of eight, with little space overhead (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient
Bloom Filters", 2007). Item hashes are salted with the row's key, so that filters with the same
members do not share the same false positives.
"""

import math
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from keelstream.functions.arrays import let
from keelstream.schemas import INT, LONG, build_schema

ERROR_RATE = 0.01
# Each layer stores its remaining item capacity (``room``) and its bit array (``words``).
FILTER_TYPE = ArrayType(build_schema(room=INT, words=ArrayType(LONG)))

_WORD_BITS = 64
_BIT_INDEX_BITS = 6
_BITS_PER_MASK = 4
_LAYER_HEADER_BYTES = 8
# The word count at least doubles with each layer, and arrays hold fewer than 2^31 elements.
_MAX_LAYERS = 31


def build(key: Column, items: Column, error_rate: float = ERROR_RATE) -> Column:
    """Build a Bloom filter from an array of distinct, non-null items."""
    load_factor = F.lit(_layer_load_factors(error_rate)[0])
    return let(
        _hash_items(key, items),
        lambda digests: F.array(_build_layer(digests, load_factor, F.lit(1))),
    )


def might_contain(layers: Column, key: Column, item: Column) -> Column:
    """Test whether the filter might contain the item, with no false negatives.

    Returns false if the filter or the item is null.
    """
    is_match = let(
        F.xxhash64(key, item), lambda digest: _might_contain_hash(layers, digest)
    )
    return layers.isNotNull() & item.isNotNull() & is_match


def add(
    layers: Column, key: Column, items: Column, error_rate: float = ERROR_RATE
) -> Column:
    """Add an array of distinct, non-null items to a filter, appending a layer if needed."""
    last_layer = F.element_at(layers, -1)
    word_count = F.size(last_layer["words"])
    next_load_factor = F.get(F.lit(_layer_load_factors(error_rate)), F.size(layers))

    def insert_digests(digests: Column) -> Column:
        updated_layer = F.struct(
            (last_layer["room"] - F.size(digests)).alias("room"),
            F.zip_with(
                last_layer["words"], _build_bit_array(digests, word_count), _bitwise_or
            ).alias("words"),
        )
        return F.when(
            F.size(digests) <= last_layer["room"],
            F.array_append(F.slice(layers, 1, F.size(layers) - 1), updated_layer),
        ).otherwise(
            F.array_append(
                layers, _build_layer(digests, next_load_factor, 2 * word_count)
            )
        )

    new_digests = F.filter(
        _hash_items(key, items), lambda digest: ~_might_contain_hash(layers, digest)
    )
    return let(new_digests, insert_digests)


def size_in_bytes(layers: Column) -> Column:
    """Return the total size in bytes of a filter's bit arrays and layer headers."""
    return F.aggregate(
        layers,
        F.lit(0).cast("long"),
        lambda acc, layer: acc + _LAYER_HEADER_BYTES + 8 * F.size(layer["words"]),
    )


def optimal_num_bits(item_count: Column, error_rate: float = ERROR_RATE) -> Column:
    """Return the minimum number of bits a standard Bloom filter needs for ``item_count`` items."""
    return F.ceil(item_count * math.log(1 / error_rate) / math.log(2) ** 2)


@cache
def _layer_load_factors(error_rate: float) -> list[float]:
    """Compute the maximum load factor (items per word) of each layer.

    Successive layers get 1/2, 1/6, 1/12, ... of the error budget.
    """
    load_factors = []
    load_factor = _WORD_BITS / _BITS_PER_MASK
    for layer in range(1, _MAX_LAYERS + 1):
        while _false_positive_rate(load_factor) > error_rate / (layer * (layer + 1)):
            load_factor *= 0.995
        load_factors.append(load_factor)
    return load_factors


def _false_positive_rate(load_factor: float) -> float:
    """Estimate the false positive rate of a layer with ``load_factor`` items per word."""
    mean_masks = 2 * load_factor
    mask_match_prob = sum(
        (math.exp(-mean_masks) * mean_masks**mask_count / math.factorial(mask_count))
        * (1 - (1 - 1 / _WORD_BITS) ** (mask_count * _BITS_PER_MASK)) ** _BITS_PER_MASK
        for mask_count in range(100)
    )
    return mask_match_prob**2


def _hash_items(key: Column, items: Column) -> Column:
    return F.transform(items, lambda item: F.xxhash64(key, item))


def _rehash(digest: Column) -> Column:
    return F.xxhash64(digest)


def _bit_mask(digest: Column) -> Column:
    """Derive the bit mask to set from the low-order bits of a digest."""
    one = F.lit(1).cast("long")
    bit_indexes = (
        F.shiftright(digest, i * _BIT_INDEX_BITS).bitwiseAND(_WORD_BITS - 1).cast("int")
        for i in range(_BITS_PER_MASK)
    )
    return reduce(
        _bitwise_or, (F.call_function("shiftleft", one, index) for index in bit_indexes)
    )


def _word_index(digest: Column, word_count: Column) -> Column:
    """Derive the index of the target word from the high-order bits of a digest."""
    return (
        F.shiftrightunsigned(digest, _BITS_PER_MASK * _BIT_INDEX_BITS) % word_count
    ).cast("int")


def _might_contain_hash(layers: Column, digest: Column) -> Column:
    def has_mask(words: Column, digest: Column) -> Column:
        unset_bits = F.bitwise_not(F.get(words, _word_index(digest, F.size(words))))
        return _bit_mask(digest).bitwiseAND(unset_bits) == 0

    digests = F.array(digest, _rehash(digest))
    return F.exists(
        layers, lambda layer: F.forall(digests, lambda x: has_mask(layer["words"], x))
    )


def _build_layer(digests: Column, load_factor: Column, min_words: Column) -> Column:
    word_count = F.greatest(
        F.ceil(F.size(digests) / load_factor).cast("int"), min_words
    )
    return F.struct(
        (F.floor(word_count * load_factor) - F.size(digests)).cast("int").alias("room"),
        _build_bit_array(digests, word_count).alias("words"),
    )


def _build_bit_array(digests: Column, word_count: Column) -> Column:
    """Build the bit array for the digests, with a fast path for the common single-word case."""
    return let(
        F.concat(digests, F.transform(digests, _rehash)),
        lambda all_digests: F.when(
            word_count == 1, F.array(_merge_masks(F.transform(all_digests, _bit_mask)))
        ).otherwise(_build_multiword_bit_array(all_digests, word_count)),
    )


def _build_multiword_bit_array(digests: Column, word_count: Column) -> Column:
    """Build a multiword bit array, grouping the masks by word index with a single sort.

    Each word gets a sentinel entry with a null mask, which sorts before that word's masks. A word
    is then the bitwise OR of the masks between two consecutive sentinels.
    """

    def make_entry(word_index: Column, mask: Column) -> Column:
        return F.struct(word_index.alias("word"), mask.alias("mask"))

    def pack_words(masks: Column) -> Column:
        def merge_range(start: Column, end: Column) -> Column:
            return _merge_masks(F.slice(masks, start + 2, end - start - 1))

        def build_words(bounds: Column) -> Column:
            return F.zip_with(
                F.slice(bounds, 1, word_count),
                F.slice(bounds, 2, word_count),
                merge_range,
            )

        sentinel_positions = F.transform(
            masks, lambda mask, i: F.when(mask.isNull(), i)
        )
        return let(F.array_compact(sentinel_positions), build_words)

    null_mask = F.lit(None).cast("long")
    sentinels = F.transform(
        F.sequence(F.lit(0), word_count), lambda i: make_entry(i, null_mask)
    )
    entries = F.transform(
        digests,
        lambda digest: make_entry(_word_index(digest, word_count), _bit_mask(digest)),
    )
    return let(F.sort_array(F.concat(sentinels, entries))["mask"], pack_words)


def _merge_masks(masks: Column) -> Column:
    return F.aggregate(masks, F.lit(0).cast("long"), _bitwise_or)


def _bitwise_or(left: Column, right: Column) -> Column:
    return left.bitwiseOR(right)
