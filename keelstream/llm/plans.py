"""Predefined jobs that run the corpus operators over a directory of Parquet tables.

Each applies one operator to a whole table and reduces its output to columns that are easy to
compare between runs, such as digests in place of payloads and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelstream.llm import (
    embedding_dedup,
    exact_dedup,
    licenses,
    mixing,
    packing,
    pii,
    simhash,
    token_files,
    warc,
)
from keelstream.llm.language_id import LanguageModel
from keelstream.llm.pii_labelers import KINDS
from keelstream.llm.tokens import Vocabulary, tokenizer_file
from keelstream.session import estimate_size_bytes, new_run_folder
from keelstream.sources.tables import table_path

END_ID = 1
SEQUENCE_TOKENS = 2048
MIXING_TEMPERATURE = 2.0

_LEAST_TASK_BYTES = 1 << 20
_ROW_GROUP_BYTES = 128 << 20


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a single small file that would otherwise use one task."""
    docs = _table(spark, data_dir, "documents")
    size_bytes = estimate_size_bytes(docs)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _LEAST_TASK_BYTES
    )
    if (
        num_partitions < 2
        or size_bytes > _ROW_GROUP_BYTES
        or len(docs.inputFiles()) > 1
    ):
        return docs
    return docs.repartition(num_partitions, "doc_id").sortWithinPartitions("doc_id")


def warc_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as deduplicated WARC files, read them back and resolve revisit records."""
    output_dir = new_run_folder(spark, "web-archives")
    warc.write_archives(_table(spark, data_dir, "pages"), output_dir)
    return warc.resolve_revisits(warc.read_archives(output_dir, payloads=False)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of its base spans."""

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    base_spans = F.filter("spans", lambda span: span["base"])
    return pii.find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            count_spans(kind.name).alias(f"n_{kind.name}")
            for kind in KINDS
            if kind.base
        ),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard licenses found in each document, with their positions."""
    return licenses.find_licenses(read_documents(spark, data_dir))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files, and read back each document's offset and checksum."""
    vocabulary = Vocabulary.load(spark, tokenizer_file("word_bpe_49k.json"), END_ID)
    output_dir = new_run_folder(spark, "token-files")
    token_files.write_token_files(
        read_documents(spark, data_dir), vocabulary, output_dir
    )
    return token_files.read_token_files(output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def tempered_mixture(docs: DataFrame) -> DataFrame:
    """Resample each source in proportion to the square root of its size, keeping the total size."""
    return mixing.replicate(
        docs, mixing.repetition_rates(docs, temperature=MIXING_TEMPERATURE)
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shuffled mixture with each row's repetition rate, copy number and shuffle key."""
    mixed = tempered_mixture(read_documents(spark, data_dir))
    doc_columns = ["row.doc_id", "row.text", "row.lang", "row.source", "row.n_chars"]
    return mixed.select(*doc_columns, "rate", "copy", "copies", "shuffle_key")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    prediction = LanguageModel.fit(docs.filter(~held_out)).predict(F.col("text"))
    return docs.select(
        "doc_id",
        held_out.alias("held_out"),
        prediction["language"].alias("lang_pred"),
        prediction["score"].alias("score"),
        prediction["bits_per_byte"].alias("bits_per_byte"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label and pick one to keep per group."""
    vectors = _table(spark, data_dir, "embeddings")
    return embedding_dedup.similar_vector_groups(
        vectors, threshold=0.93, scope_column="label"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document kept for that group."""
    return exact_dedup.duplicate_groups(read_documents(spark, data_dir))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences, returning each piece's token ids and checksum."""
    vocabulary = Vocabulary.load(
        docs.sparkSession, tokenizer_file("byte_bpe_50k.json"), END_ID
    )
    return packing.explode_pieces(
        packing.pack_sequences(docs, vocabulary, SEQUENCE_TOKENS)
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece within the packed training sequences."""
    return pack_documents(read_documents(spark, data_dir)).drop("token_ids")
