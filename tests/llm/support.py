"""Small synthetic corpora and helpers for testing the corpus operators."""

import random
from contextlib import contextmanager

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keelstream.llm.joins import BROADCAST_ROWS_SETTING
from keelstream.llm.tokens import tokenizer_file
from tests.support import make_df

SYLLABLES = {
    "aa": ["th", "er", "on", "ing", "an", "st", "wh"],
    "bb": ["sch", "ei", "ung", "ü", "keit", "pf", "zu"],
    "cc": ["que", "ción", "ñ", "os", "ll", "ado", "rr"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "123 456",
    "😀 é́ 語  \x00 <|endoftext|> it's  ",
]

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row rank digest node key size copies copy spans shingles count a.b _salt".split()
)


def generate_text(seed, num_words, language="aa"):
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_documents_df(spark, rows, schema="doc_id long, text string"):
    """Build a multi-partition DataFrame with extra columns to expose column name collisions."""
    extra_cols = [F.lit(name).alias(name) for name in INTERNAL_COLUMN_NAMES]
    return make_df(spark, schema, list(rows)).select("*", *extra_cols).coalesce(3)


def token_ids(tokenizer_name):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@contextmanager
def nothing_fits_a_broadcast(spark):
    settings = {
        BROADCAST_ROWS_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)
