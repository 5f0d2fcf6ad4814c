"""Test the corpus pipeline stages, both end to end and in isolation."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import make_documents_df, generate_text, token_ids
from tests.support import collect_tuples

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

DUPLICATE_ROW = (5, generate_text(5, 80), "aa", "s")
BLANK_TEXT_ROWS = [
    (None,) * 4,
    (2, None, "aa", "s"),
    (3, "", None, "s"),
    (4, " ", "aa", None),
]
TEXT_ROWS = [
    DUPLICATE_ROW,
    DUPLICATE_ROW,
    (None, DUPLICATE_ROW[1], None, None),
    (7, generate_text(7, 30_000), "aa", None),
]


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, folder):
    clean_rows = [
        (
            n,
            generate_text(n, 3000 if n else 40_000, language),
            language,
            "hot" if n % 5 else None,
        )
        for n, language in enumerate(["aa", "bb", "cc"] * 10)
    ]
    clean_rows.append((None, generate_text(99, 50), None, None))
    rejected_rows = [
        (40, None, "aa", "s"),
        (41, "", None, "s"),
        (42, "совсем другой язык", None, "s"),
    ]
    exact_duplicates = [
        clean_rows[1],
        (50, clean_rows[2][1].replace(" ", "", 3), "cc", "s"),
    ]
    near_duplicates = [
        (60, clean_rows[3][1] + " th", "aa", "s"),
        (61, clean_rows[0][1].capitalize(), "aa", "s"),
    ]
    docs_df = make_documents_df(
        spark,
        clean_rows + rejected_rows + exact_duplicates + near_duplicates,
        DOCUMENT_SCHEMA,
    )

    input_dtypes, stage_outputs = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = (folder / name).write(stage(spark, docs_df, folder.path))
        assert docs_df.dtypes == input_dtypes
        stage_outputs.append(
            Counter(collect_tuples(docs_df.select("doc_id", "text", "lang", "source")))
        )
    assert stage_outputs[:3] == [
        Counter(clean_rows + exact_duplicates + near_duplicates),
        Counter(clean_rows + near_duplicates),
        Counter(clean_rows),
    ]
    assert set(stage_outputs[3]) < set(clean_rows)
    assert max(stage_outputs[3].values()) > 1

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder.path)
    encode = token_ids("byte_bpe_50k.json")
    token_counts = {
        row[0]: copies * len(encode(row[1])) for row, copies in stage_outputs[3].items()
    }
    assert (
        dict(collect_tuples(packed_df.groupBy("doc_id").sum("length"))) == token_counts
    )


def run_stage_on_edge_cases(spark, stage_name):
    docs_df = make_documents_df(spark, BLANK_TEXT_ROWS + TEXT_ROWS, DOCUMENT_SCHEMA)
    return dict(corpus_pipeline.STAGES)[stage_name](spark, docs_df, "")


@pytest.mark.parametrize(
    ("name", "staying"),
    [
        ("language_id", [5, 5, None, 7]),
        ("exact_dedup", [4, 5, 7]),
        ("simhash_near_dedup", [2, 5, 7]),
    ],
)
def test_filter_stage_handles_edge_case_rows_in_isolation(spark, name, staying):
    retained_df = run_stage_on_edge_cases(spark, name).select("doc_id")
    assert Counter(doc_id for (doc_id,) in collect_tuples(retained_df)) == Counter(
        staying
    )


def test_mixing_handles_edge_case_rows_in_isolation(spark):
    row_counts = Counter(
        row[:4] for row in collect_tuples(run_stage_on_edge_cases(spark, "mix_sources"))
    )
    assert row_counts and set(row_counts) <= {*BLANK_TEXT_ROWS, *TEXT_ROWS}
    assert row_counts[DUPLICATE_ROW] % 2 == 0


def test_packing_handles_edge_case_rows_in_isolation(spark):
    encode = token_ids("byte_bpe_50k.json")
    token_counts = Counter()
    for doc_id, text, _, _ in BLANK_TEXT_ROWS + TEXT_ROWS:
        token_counts[doc_id] += len(encode(text))
    assert (
        dict(
            collect_tuples(
                run_stage_on_edge_cases(spark, "packing")
                .groupBy("doc_id")
                .sum("length")
            )
        )
        == token_counts
    )


def test_empty_corpus_produces_empty_output(spark, folder):
    make_documents_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, folder.path).isEmpty()
