"""License detection by MinHash LSH and exact containment, using only built-in Spark expressions.

Each text is split into overlapping windows of word shingles, whose MinHash bands are joined against
those of the template windows. On a collision, the surrounding passage is verified against the
template shingle by shingle. Windows and bands exist only within the scan stage; only the shingle
hashes of candidate passages are shuffled.

LSH parameters are derived, not tuned. For each template, ``ScanConfig.similarity`` is the Jaccard
similarity J that a matching passage reaches in at least one window. The template gets r rows and b
bands such that 1 - (1 - J^r)^b is at least the target collision probability.
"""

import json
import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelstream.functions.arrays import let, evaluate_once
from keelstream.llm.joins import quoted
from keelstream.llm.license_templates import standard_templates

# Limits the size of the broadcast index. A larger catalogue is processed in several batches.
INDEX_SHINGLES = 20_000

_WORD = r"[\p{L}\p{N}]+"


@dataclass(frozen=True)
class ScanConfig:
    """License scan settings. ``window`` and ``stride`` are measured in shingles."""

    min_containment: float = 0.8
    collision_probability: float = 0.999
    shingle_words: int = 3
    window: int = 8
    stride: int = 4
    max_rows: int = 3

    def __post_init__(self) -> None:
        if not (0 < self.min_containment <= 1 and 0 < self.collision_probability < 1):
            raise ValueError(
                "containment and collision probability must lie between 0 and 1"
            )
        if not 1 <= self.stride <= self.window:
            raise ValueError("stride must be between 1 and the window")

    def similarity(self, num_shingles: int) -> float:
        """Return the Jaccard similarity of a match's best window, assuming only substitutions."""
        overlap = min(
            num_shingles,
            self.window,
            math.ceil((num_shingles + self.window - self.stride) / 2),
        )
        max_missing = num_shingles - math.ceil(self.min_containment * num_shingles)
        shared = max(
            overlap - max_missing, math.floor(self.min_containment * overlap), 1
        )
        return shared / (self.window + min(num_shingles, self.window) - shared)

    def bands(self, num_shingles: int, rows_per_band: int) -> int:
        """Return the number of bands a template needs to reach the target collision probability."""
        miss_prob = 1 - self.similarity(num_shingles) ** rows_per_band
        return (
            math.ceil(math.log(1 - self.collision_probability, miss_prob))
            if miss_prob
            else 1
        )

    def banding(self, sizes: Sequence[int]) -> list[tuple[int, int]]:
        """Return (rows, bands) per template, maximizing rows without computing extra bands."""
        max_bands = max(self.bands(size, 1) for size in [1, *sizes])
        row_options = range(1, self.max_rows + 1)
        rows = [
            max(r for r in row_options if self.bands(size, r) <= max_bands)
            for size in sizes
        ]
        return [(r, self.bands(size, r)) for r, size in zip(rows, sizes)]


def shingle_hashes(text: Column, length: int) -> Column:
    """Return the 64-bit hash of each ``length``-word shingle, or null if there are none.

    Case and punctuation are ignored.
    """

    def hash_shingles(words: Column) -> Column:
        starts = F.when(
            F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length)
        )
        return F.transform(
            starts, lambda i: F.xxhash64(*(words[i + k] for k in range(length)))
        )

    return let(F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0), hash_shingles)


def _explode_lsh_bands(
    df: DataFrame, config: ScanConfig, stride: int, num_bands: int
) -> DataFrame:
    """Explode ``df``, which must have a ``shingles`` column, into one row per window and band.

    Adds ``at`` (the window's start), ``band``, and the band's MinHash values ``minimum_0`` etc.
    Only the first value is a join key, so Spark computes the others only when that one collides.
    """
    last_start = F.greatest(F.size("shingles") + (stride - config.window - 1), F.lit(0))
    starts = F.when(
        F.col("shingles").isNotNull(), F.sequence(F.lit(0), last_start, F.lit(stride))
    )
    # Pad a partial window with its first shingle.
    shingles = [
        F.coalesce(F.get("window", k), F.get("window", 0)) for k in range(config.window)
    ]

    def minhash(row: int) -> Column:
        hashes = [
            F.xxhash64(shingle.bitwiseXOR(F.col(f"seed_{row}"))) for shingle in shingles
        ]
        return F.least(*hashes) if len(hashes) > 1 else hashes[0]

    return (
        df.withColumn("at", F.explode(starts))
        .withColumn(
            "window", evaluate_once(F.slice("shingles", F.col("at") + 1, config.window))
        )
        .withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(num_bands - 1))))
        .withColumns(
            {f"seed_{r}": F.xxhash64("band", F.lit(r)) for r in range(config.max_rows)}
        )
        .select(
            *df.columns,
            "at",
            "band",
            *(minhash(row).alias(f"minimum_{row}") for row in range(config.max_rows)),
        )
    )


def _build_catalogue(
    spark: SparkSession, templates: list[tuple[str, str, int]], config: ScanConfig
) -> tuple[DataFrame, int]:
    """Return the templates as a DataFrame, and the maximum number of bands any of them needs."""
    banding = config.banding([size for _, _, size in templates])
    entries = [
        {
            "template": idx,
            "license": name,
            "text": text,
            "span": span,
            "rows": r,
            "bands": b,
        }
        for idx, ((name, text, span), (r, b)) in enumerate(zip(templates, banding))
    ]
    schema = "template int, license string, text string, span int, rows int, bands int"
    entry_array = F.from_json(F.lit(json.dumps(entries)), f"array<struct<{schema}>>")
    df = spark.range(1, numPartitions=1).select(F.inline(entry_array))
    shingled = df.withColumn(
        "shingles", shingle_hashes(F.col("text"), config.shingle_words)
    )
    return shingled.drop("text"), max(num_bands for _, num_bands in banding)


def _retrieve_candidates(
    texts: DataFrame, catalogue: DataFrame, config: ScanConfig, num_bands: int
) -> DataFrame:
    """Return the shingles around each colliding window as (doc_id, template, origin, passage)."""
    extra_rows = range(1, config.max_rows)
    rows = F.col("rows")
    extra_minhashes = (
        F.when(rows > r, F.col(f"minimum_{r}")).alias(f"wanted_{r}") for r in extra_rows
    )
    index = (
        _explode_lsh_bands(catalogue, config, 1, num_bands)
        .filter(F.col("band") < F.col("bands"))
        .select("minimum_0", "template", "span", *extra_minhashes)
        .distinct()
    )
    hits = _explode_lsh_bands(texts, config, config.stride, num_bands).join(
        F.broadcast(index), "minimum_0"
    )
    for row in extra_rows:
        expected = F.col(f"wanted_{row}")
        hits = hits.filter(expected.isNull() | (expected == F.col(f"minimum_{row}")))

    # Align passages to a grid so that a match's many collisions deduplicate to a few passages.
    cell_size = F.col("span") + config.window
    origin = F.greatest(F.col("at") - F.col("at") % cell_size - cell_size, F.lit(0))
    passage = F.slice("shingles", origin + 1, 3 * cell_size).alias("passage")
    return hits.select("doc_id", "template", origin.alias("origin"), passage).distinct()


def _verify_candidates(
    passages: DataFrame, catalogue: DataFrame, config: ScanConfig
) -> DataFrame:
    """Return (doc_id, license, match) for the passages that meet the containment threshold."""
    templates = catalogue.select(
        "template", "license", F.array_distinct("shingles").alias("wanted")
    )
    candidates = passages.join(F.broadcast(templates), "template").withColumn(
        "shared", F.array_intersect("passage", "wanted")
    )
    containment = F.size("shared") / F.size("wanted")

    first, last = (
        F.array_position("passage", F.element_at("shared", end)) for end in (1, -1)
    )
    # The match extends past its last distinct shingle if the template ends with a repeated one.
    tail = F.slice("passage", last.cast("int") + 1, F.size("passage"))
    first_unmatched = F.get(F.array_except(tail, "wanted"), 0)
    extension = F.coalesce(F.array_position(tail, first_unmatched) - 1, F.size(tail))
    match = F.struct(
        containment.alias("containment"),
        F.size("shared").cast("long").alias("shared_shingles"),
        (1 - first - F.col("origin")).alias("earliness"),
        (F.col("origin") + last + extension + (config.shingle_words - 1)).alias(
            "end_word"
        ),
    )
    return candidates.filter(containment >= config.min_containment).select(
        "doc_id", "license", match.alias("match")
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Keep the best match per document and license, unless a better match overlaps most of it."""
    best = matches.groupBy("doc_id", "license").agg(F.max("match").alias("match"))
    entry = F.struct(
        "license",
        "match.containment",
        "match.shared_shingles",
        (-F.col("match.earliness")).alias("start_word"),
        "match.end_word",
    )

    def score(match: Column) -> Column:
        return F.array(match["containment"], match["shared_shingles"])

    def is_best_for_span(match: Column) -> Column:
        def supersedes(other: Column) -> Column:
            start = F.greatest(match["start_word"], other["start_word"])
            overlap = F.least(match["end_word"], other["end_word"]) - start
            return (2 * overlap > match["end_word"] - match["start_word"]) & (
                score(other) > score(match)
            )

        return ~F.exists("entries", supersedes)

    grouped = best.groupBy("doc_id").agg(F.collect_list(entry).alias("entries"))
    return grouped.select("doc_id", F.inline(F.filter("entries", is_best_for_span)))


def find_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    config: ScanConfig = ScanConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    index_shingles: int = INDEX_SHINGLES,
) -> DataFrame:
    """Match (license, text) ``templates`` and return one row per document and detected license.

    The columns are doc_id, license, containment (the fraction of the template's shingles found in
    the passage), shared_shingles, start_word and end_word (exclusive). If several licenses match
    the same span, such as two versions of a license, only the best is returned, including ties.

    Null, empty and too-short texts match nothing, and long texts are scanned in full. Rows with the
    same id, including null, are reported as one document. Other columns are ignored, and empty
    input produces no rows.
    """
    batches: list[list[tuple[str, str, int]]] = []
    remaining = 0
    for name, text in standard_templates() if templates is None else templates:
        size = len(re.findall(r"[^\W_]+", text)) - config.shingle_words + 1
        if not 1 <= size <= index_shingles:
            raise ValueError(
                f"a template of {name} must have 1 to {index_shingles} shingles"
            )
        if size > remaining:
            batches.append([])
            remaining = index_shingles
        batches[-1].append((name, text, size))
        remaining -= size
    if not batches:
        raise ValueError("there must be at least one template")

    texts = docs.select(
        quoted(id_column).alias("doc_id"),
        shingle_hashes(quoted(text_column).cast("string"), config.shingle_words).alias(
            "shingles"
        ),
    )
    matches = []
    for batch in batches:
        catalogue, num_bands = _build_catalogue(docs.sparkSession, batch, config)
        matches.append(
            _verify_candidates(
                _retrieve_candidates(texts, catalogue, config, num_bands),
                catalogue,
                config,
            )
        )
    return _select_best_matches(reduce(DataFrame.union, matches))
