"""Language identification: predict the language whose PPM model encodes a text in the fewest bits.

Spark counts byte n-grams per language, and each language's counts are built into a context tree
(see ``ppm``). The read-only trees then score every byte of every text without a shuffle.

Null texts and texts without letters are labelled ``und`` with score 0, as are all texts if no
training row had both a label and a text. Ties are broken alphabetically. Long texts are scored in
full, in bounded memory. Training texts are deduplicated, and empty input produces no rows.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelstream.llm import ppm
from keelstream.llm.batches import flatten
from keelstream.llm.joins import quoted
from keelstream.llm.workspace import prepare_workers, release_memory

UNDETERMINED = "und"

_MAX_LANGUAGES = 2000
_PORTION_BYTES = 1 << 20


def _iter_ngram_chunks(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[int, pa.Array]]:
    for start in range(0, len(data), _PORTION_BYTES):
        end = min(start + _PORTION_BYTES, len(data))
        yield start, pa.array(ppm.extract_ngrams(data, offsets, start, end, order))


def _count_ngrams(order: int, batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        language_ids = batch["language"].to_numpy()
        for language_id in np.unique(language_ids):
            texts = batch["text"].filter(language_ids == language_id)
            for _, ngrams in _iter_ngram_chunks(*flatten(texts), order):
                unique_ngrams, counts = ngrams.value_counts().flatten()
                language = np.full(len(unique_ngrams), language_id, np.int32)
                yield pa.record_batch(
                    {"language": language, "gram": unique_ngrams, "count": counts}
                )
    release_memory()


def code_lengths(
    texts: pa.Array, trees: list[ppm.ContextTree], order: int
) -> np.ndarray:
    """Return the code length in bits of each text (rows) under each context tree (columns)."""
    data, offsets = flatten(texts)
    bits = np.zeros((len(texts), len(trees)))
    for start, ngrams in _iter_ngram_chunks(data, offsets, order):
        bounds = np.clip(offsets - start, 0, len(ngrams))
        rows = np.flatnonzero(np.diff(bounds))
        encoded = ngrams.dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy()
        sort_order = np.argsort(unique_ngrams)
        lengths = np.empty(len(unique_ngrams))
        for column, tree in enumerate(trees):
            lengths[sort_order] = tree.code_lengths(unique_ngrams[sort_order])
            bits[rows, column] += np.add.reduceat(lengths[indices], bounds[rows])
    return bits


def _build_predictions(
    texts: pa.Array, languages: list[str], bits: np.ndarray
) -> pa.StructArray:
    byte_lengths = np.diff(flatten(texts)[1])
    scorable = (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    scorable = scorable & bool(languages)
    best_idx = np.full(len(texts), len(languages))
    score = np.zeros(len(texts))
    bits_per_byte = np.zeros(len(texts))
    if scorable.any():
        best_idx[scorable] = bits[scorable].argmin(axis=1)
        best_bits = bits[scorable].min(axis=1)
        all_bits = np.column_stack((bits[scorable], 8.0 * byte_lengths[scorable]))
        min_bits = all_bits.min(axis=1)
        score[scorable] = np.exp2(min_bits - best_bits) / np.exp2(
            min_bits[:, None] - all_bits
        ).sum(axis=1)
        bits_per_byte[scorable] = best_bits / byte_lengths[scorable]
    labels = pa.array([*languages, UNDETERMINED]).take(best_idx)
    fields = [labels, pa.array(score), pa.array(bits_per_byte, mask=~scorable)]
    return pa.StructArray.from_arrays(fields, ["language", "score", "bits_per_byte"])


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one context tree per language, in the order of ``languages``."""

    languages: list[str]
    trees: Broadcast
    order: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_column: str = "text",
        label_column: str = "lang",
        order: int = 4,
        documents_per_language: int = 10_000,
        max_grams: int = 2_000_000,
    ) -> "LanguageModel":
        """Train a model on the labelled rows.

        Each language is trained on up to about ``documents_per_language`` full texts, sampled by
        hash. It keeps its most frequent n-grams, up to an equal share of ``max_grams``, which
        bounds the data that is collected and broadcast.
        """
        if not 0 <= order <= ppm.MAX_ORDER:
            raise ValueError(f"order must be between 0 and {ppm.MAX_ORDER}")
        spark = docs.sparkSession
        prepare_workers(spark)
        labelled = docs.select(
            quoted(label_column).cast("string").alias("label"),
            quoted(text_column).cast("string").alias("text"),
        ).filter(F.col("label").isNotNull())
        label_counts = sorted(
            labelled.groupBy("label").count().limit(_MAX_LANGUAGES + 1).collect()
        )
        if len(label_counts) > _MAX_LANGUAGES:
            raise ValueError(
                f"{label_column} has more than {_MAX_LANGUAGES} distinct values"
            )

        languages, trees = [], []
        if label_counts:
            sample = _sample_by_language(labelled, label_counts, documents_per_language)
            table = _top_ngrams(sample, order, max_grams // len(label_counts)).toArrow()
            language_ids, ngrams, counts = (
                column.to_numpy() for column in table.columns
            )
            for language_id in np.unique(language_ids):
                mask = language_ids == language_id
                languages.append(label_counts[language_id]["label"])
                trees.append(ppm.ContextTree(ngrams[mask], counts[mask], order))
        return cls(languages, spark.sparkContext.broadcast(trees), order)

    def predict(self, text: Column) -> Column:
        """Return the prediction as a struct of ``language``, ``score`` and ``bits_per_byte``.

        The score is the language's posterior probability among the trained languages and a baseline
        of eight bits per byte, so it is near zero for a text that no model compresses.
        """
        languages = self.languages
        trees = self.trees
        order = self.order

        @F.arrow_udf("language string, score double, bits_per_byte double")
        def language(texts: pa.Array) -> pa.Array:
            bits = code_lengths(texts, trees.value, order)
            release_memory()
            return _build_predictions(texts, languages, bits)

        return language(text.cast("string"))


def _sample_by_language(
    labelled: DataFrame, label_counts: list, documents_per_language: int
) -> DataFrame:
    """Sample distinct (language, text) rows by hash; language is an index into ``label_counts``."""
    labels = F.lit([label for label, _ in label_counts])
    language_id = (F.array_position(labels, F.col("label")) - 1).cast("int")
    fraction = F.get(
        F.lit([documents_per_language / count for _, count in label_counts]),
        language_id,
    )
    sample = labelled.filter(F.xxhash64("text") / 2.0**64 + 0.5 <= fraction)
    return sample.select(language_id.alias("language"), "text").distinct()


def _top_ngrams(sample: DataFrame, order: int, max_per_language: int) -> DataFrame:
    """Return the top (language, gram, count) rows, ranked within hash buckets to avoid skew."""
    num_buckets = max(1, max_per_language // 1024)
    counts = (
        sample.mapInArrow(
            partial(_count_ngrams, order), "language int, gram long, count long"
        )
        .groupBy("language", "gram")
        .agg(F.sum("count").alias("count"))
    )
    by_count = Window.partitionBy(
        "language", F.pmod(F.xxhash64("gram"), F.lit(num_buckets))
    ).orderBy(F.desc("count"), "gram")
    ranked = counts.withColumn("rank", F.row_number().over(by_count))
    return ranked.filter(F.col("rank") <= max_per_language // num_buckets).drop("rank")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` with at least ``min_score``, with all columns."""
    prediction = model.predict(quoted(text_column))
    allowed = list(model.languages if languages is None else languages)
    return docs.filter(
        prediction["language"].isin(allowed) & (prediction["score"] >= min_score)
    )
