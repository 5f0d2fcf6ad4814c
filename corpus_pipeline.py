"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve the input schema,
including extra columns of any name. No stage truncates long texts, and an empty input produces an
empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession

from keelstream.llm import exact_dedup, language_id, plans, simhash
from keelstream.llm.workspace import Workspace


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or match none of the languages learned from the labels.

    Null and empty texts are dropped, as are texts where two languages tie. Rows with a null label
    or id are classified by their text as usual, and duplicate rows are all kept or all dropped.
    """
    return language_id.filter_by_language(docs, language_id.LanguageModel.fit(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest id.

    Null, empty and blank texts form one group. Null ids sort last in a tie, and duplicate rows are
    reduced to one.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by SimHash fingerprint and keep the smallest id in each cluster.

    Null, empty and blank texts form one cluster. Null ids sort last, and duplicate rows are reduced
    to one.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample small sources, downsample large ones, and shuffle. Copies keep the original id.

    A null source is treated as its own source. Null ids and null or empty texts are sampled as
    usual, and duplicate rows each get the same number of copies.
    """
    return plans.tempered_mixture(docs).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return one row per segment, with its token ids.

    Duplicates are packed too. A null or empty text yields only the end-of-text token, and null ids
    are preserved.
    """
    return plans.pack_documents(docs)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    workspace = Workspace(spark, "corpus-pipeline")
    docs = plans.read_documents(spark, sf_dir)
    for stage_index, (name, stage) in enumerate(STAGES):
        input_df = docs
        docs = workspace.save(name, stage(spark, docs, sf_dir))
        if stage_index:
            workspace.release(input_df)
    return docs
