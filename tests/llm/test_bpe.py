import json
import random
import struct
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from mentionmill.llm import bpe, queries
from mentionmill.llm.corpus import tokenizer_file
from mentionmill.operators.partitioning import BROADCAST_LIMIT_SETTING
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_documents,
)
from tests.support import assert_same_rows, rows

BYTE_TOKENIZER = "byte_bpe_50k.json"
# Fragments that produce error-prone pre-tokenization boundaries when concatenated.
EDGE_CASE_FRAGMENTS = [
    *"aZéßÿ×ªİΣ中7²'.,<=>|-@[ \n\t\x0b\x1c\x85\u00a0\u2028\u0301\u0338\u200b\x00😀",
    *(
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|EndOfText|>",
        "word",
        "\u1100\u1161",
    ),
]


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.WordBpe(tokenizer_file(queries.WORD_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(tokenizer_file(queries.WORD_TOKENIZER)))


def reference_round_trip(hf_tokenizer, records):
    for doc_id, text, *_ in records:
        ids = hf_tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, struct.pack(f"<{len(ids)}I", *ids), hf_tokenizer.decode(
            ids, skip_special_tokens=False
        )


def test_sample_checksums_match_reference(spark, small_export, library):
    expected = [
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, ids, text in reference_round_trip(
            library, read_documents(small_export)
        )
    ]
    assert_same_rows(rows(queries.bpe_round_trip(spark, small_export)), expected)


@pytest.mark.parametrize("broadcast_limit", [-1, 40_000, 2**25])
def test_edge_cases_match_reference_at_any_broadcast_limit(
    spark, without_broadcasts, tokenizer, library, broadcast_limit
):
    spark.conf.set(BROADCAST_LIMIT_SETTING, broadcast_limit)
    rng = random.Random(4)
    fuzzed_texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 30)))
        for _ in range(1500)
    ]
    texts = [*EDGE_CASE_TEXTS, *fuzzed_texts, generate_text(1, 230_000), "x" * 30_000]
    records = [
        *enumerate(texts),
        (3, "one"),
        (3, "another text"),
        (None, "no id"),
        (None, None),
    ]
    decoded_df = bpe.decode(
        bpe.encode(make_documents_df(spark, records), tokenizer), tokenizer
    )
    assert_same_rows(
        rows(decoded_df, "doc_id", "packed_ids", "decoded"),
        reference_round_trip(library, records),
    )


def test_word_table_has_one_row_per_distinct_word(spark, tokenizer):
    word_table = bpe.build_word_table(
        make_documents_df(spark, [(1, "to be, or not"), (2, "to be.")]), tokenizer
    )
    assert sorted(rows(word_table, "word", "uses")) == [
        (",", 1),
        (".", 1),
        ("be", 2),
        ("not", 1),
        ("or", 1),
        ("to", 2),
    ]


def test_decoding_skips_unknown_ids_and_keeps_other_columns(spark, tokenizer):
    records = [("a", [0, 10**6, None, 49407]), ("b", None), (None, []), ("d", [-1])]
    decoded_df = bpe.decode(
        spark.createDataFrame(records, "head string, ids array<int>"), tokenizer
    )
    assert_same_rows(
        rows(decoded_df), [("a", "! <|endoftext|>"), ("b", ""), (None, ""), ("d", "")]
    )


def test_byte_level_bpe_matches_reference_and_round_trips(spark, without_broadcasts):
    spark.conf.set(BROADCAST_LIMIT_SETTING, 40_000)
    path = tokenizer_file(BYTE_TOKENIZER)
    rng = random.Random(5)
    fuzzed_texts = [
        "".join(
            rng.choices(
                [*EDGE_CASE_FRAGMENTS, *"    \n\n\r\u180e\u3000"], k=rng.randint(1, 30)
            )
        )
        for _ in range(3000)
    ]
    records = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *fuzzed_texts, generate_text(1, 50_000), " " * 5000]
        ),
        (3, "one"),
        (None, "no id"),
    ]
    tokenizer = bpe.WordBpe(path)
    actual = rows(
        bpe.decode(bpe.encode(make_documents_df(spark, records), tokenizer), tokenizer)
    )
    assert_same_rows(
        actual, reference_round_trip(Tokenizer.from_file(str(path)), records)
    )
    assert_same_rows(
        [(doc_id, text) for doc_id, _, text in actual],
        [(doc_id, text or "") for doc_id, text in records],
    )


def test_decoding_partial_utf8_sequences_matches_reference(spark):
    path = tokenizer_file(BYTE_TOKENIZER)
    rng = random.Random(6)
    records = [(n, rng.choices(range(256), k=n % 9)) for n in range(500)]
    hf_tokenizer = Tokenizer.from_file(str(path))
    decoded_df = bpe.decode(
        spark.createDataFrame(records, "n int, ids array<int>"), bpe.WordBpe(path)
    )
    assert_same_rows(
        rows(decoded_df), [(n, hf_tokenizer.decode(ids)) for n, ids in records]
    )


@pytest.mark.parametrize("change", [{"add_prefix_space": True}, {"use_regex": False}])
def test_rejects_tokenizer_that_cannot_encode_words_independently(tmp_path, change):
    spec = json.loads(tokenizer_file(BYTE_TOKENIZER).read_bytes())
    spec["pre_tokenizer"] |= change
    (tmp_path / "changed.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="word by word"):
        bpe.WordBpe(tmp_path / "changed.json")


def test_supports_token_ids_wider_than_16_bits(spark, without_broadcasts, tmp_path):
    spec = json.loads(tokenizer_file(queries.WORD_TOKENIZER).read_bytes())
    spec["model"]["vocab"] |= {"one</w>": 2**16 - 1, "two</w>": 70_000}
    (tmp_path / "wide.json").write_text(json.dumps(spec))
    wide_tokenizer = bpe.WordBpe(tmp_path / "wide.json")
    records = list(enumerate(EDGE_CASE_TEXTS))
    actual = rows(
        bpe.decode(
            bpe.encode(make_documents_df(spark, records), wide_tokenizer),
            wide_tokenizer,
        )
    )
    assert_same_rows(
        actual,
        reference_round_trip(Tokenizer.from_file(str(tmp_path / "wide.json")), records),
    )
