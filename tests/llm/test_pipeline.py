from collections import Counter

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from mentionmill.llm.__main__ import main
from mentionmill.llm.corpus import tokenizer_file
from mentionmill.llm.edit_fingerprints import fingerprint
from mentionmill.llm.licenses import license_matches
from mentionmill.llm.queries import BYTE_RANKS, WORD_TOKENIZER
from mentionmill.llm.token_counts import token_count
from tests.llm.corpora import (
    make_document_table,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, rows

PASSAGE = generate_text(1000, 60)
CLEAN_DOCS = [(n, generate_text(n, 150), "aa", "abc"[n % 3]) for n in range(30)]
DIRTY_DOCS = [
    (40, None, "aa", "a"),
    (41, "12 345 !!!", None, None),
    (42, CLEAN_DOCS[0][1], "aa", "b"),
    (43, CLEAN_DOCS[1][1].upper(), "aa", "b"),
    CLEAN_DOCS[2],
    (44, f"{generate_text(44, 90)} {PASSAGE}", None, "a"),
    (45, f"{PASSAGE} {generate_text(45, 90)}", "aa", "a"),
]


def run_stages(spark, df, output_dir):
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, df, str(output_dir)).write.parquet(f"{output_dir}/{name}")
        df = spark.read.parquet(f"{output_dir}/{name}")
        yield df


def test_each_stage_and_end_to_end_run_produce_expected_output(spark, tmp_path):
    docs_df = make_documents_df(spark, CLEAN_DOCS + DIRTY_DOCS)
    *stage_dfs, tokens_df = run_stages(spark, docs_df, tmp_path)
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    identified, deduplicated, trimmed, mixed = (
        rows(df, "doc_id", "text", "lang", "source") for df in stage_dfs
    )
    assert_same_rows(identified, CLEAN_DOCS + DIRTY_DOCS[2:])
    assert_same_rows(deduplicated, CLEAN_DOCS + DIRTY_DOCS[-2:])
    assert_same_rows(
        trimmed, [*CLEAN_DOCS, DIRTY_DOCS[-2], (45, generate_text(45, 90), "aa", "a")]
    )

    total = sum(len(split_words(text)) for _, text, *_ in trimmed)
    words_by_source = Counter(
        source for _, text, _, source in mixed for _ in split_words(text)
    )
    assert words_by_source == pytest.approx(
        {"a": total * 5 / 8, "b": total * 2 / 8, "c": total / 8}, rel=0.01
    )

    tokenizer = Tokenizer.from_file(str(tokenizer_file(WORD_TOKENIZER)))
    encoded = [
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text, *_ in mixed
    ]
    expected = [
        (doc_id, len(ids), ids, tokenizer.decode(ids)) for doc_id, ids in encoded
    ]
    assert_same_rows(rows(tokens_df), expected)
    pq.write_table(
        make_document_table(CLEAN_DOCS + DIRTY_DOCS), tmp_path / "documents.parquet"
    )
    assert_same_rows(rows(corpus_pipeline.run(spark, str(tmp_path))), expected)


@pytest.mark.parametrize(
    "values, counts", [([], [0] * 5), ([(None, None)] * 2, [0, 1, 2, 0, 2])]
)
def test_stages_handle_empty_input_and_null_rows(spark, values, counts):
    assert [
        len(rows(stage(spark, make_documents_df(spark, values), "")))
        for _, stage in corpus_pipeline.STAGES
    ] == counts


def test_cli_runs_query(spark, tmp_path):
    pq.write_table(
        make_document_table([(1, "Released under the MIT License.")]),
        tmp_path / "documents.parquet",
    )
    main(["document_licenses", str(tmp_path), str(tmp_path / "output")])
    assert rows(
        spark.read.parquet(str(tmp_path / "output")), "doc_id", "license_id"
    ) == [(1, "MIT")]


def test_operators_handle_invalid_utf8_and_extra_nested_columns(
    spark, without_broadcasts
):
    malformed_df = spark.range(3).selectExpr(
        "int(id) AS doc_id",
        "string(X'6F6E6520FFC32074776FE282') AS text",
        "'aa' AS lang",
        "'a' AS source",
        "map('key', array(id)) AS key",
    )
    stage_dfs = [
        stage(spark, malformed_df, "").select("doc_id")
        for _, stage in corpus_pipeline.STAGES
    ]
    assert [len(rows(df)) for df in stage_dfs] == [3, 1, 3, 3, 3]
    ranks_path = tokenizer_file(BYTE_RANKS)
    assert (
        len(
            rows(
                malformed_df.select(
                    fingerprint("text"),
                    license_matches("text"),
                    token_count("text", ranks_path),
                )
            )
        )
        == 3
    )
