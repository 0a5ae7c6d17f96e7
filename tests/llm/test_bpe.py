import hashlib
import json
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from tests.llm.corpora import (
    CLASHING_COLUMNS,
    documents,
    edge_case_rows,
    generate_text,
    read_stored_records,
)
from tests.support import assert_same_rows, rows
from tillwise.llm import bpe, tokenizing
from tillwise.llm.queries import bpe_round_trip

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85  　.,!'<|>*12aAsΣİé̸́😀",
    "'ll",
    "the",
    "<|endoftext|>",
    "aaaaa",
]


@cache
def coders(tokenizer_file):
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    return (
        Tokenizer.from_str(tokenizer_json),
        bpe.Encoder(tokenizer_json),
        bpe.Decoder(tokenizer_json),
    )


def reference_token_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def encoder_token_ids(encoder, texts):
    return tokenizing.unpack_ids(
        encoder.encode(pa.array([text.encode() for text in texts], pa.binary()))
    ).to_pylist()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
@example(texts=["\n\n", "0", "\n\n<|endoftext|>"])
def test_encoding_arbitrary_text_matches_reference(tokenizer_file, texts):
    reference, encoder, _ = coders(tokenizer_file)
    assert encoder_token_ids(encoder, texts) == reference_token_ids(reference, texts)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(49_000, 51_000), max_size=8),
        min_size=1,
        max_size=3,
    )
)
def test_decoding_arbitrary_ids_matches_reference(tokenizer_file, sequences):
    reference, _, decoder = coders(tokenizer_file)
    decoded = decoder.decode(pa.array(sequences, pa.list_(pa.int32()))).to_pylist()
    assert decoded == reference.decode_batch(sequences, skip_special_tokens=False)


def test_encoding_safe_letter_words_matches_reference(tokenizer_file):
    reference, encoder, _ = coders(tokenizer_file)
    rng = random.Random(1)
    random_words = [
        "".join(rng.choices(bpe.SAFE_LETTERS, k=rng.randint(2, 6)))
        for _ in range(2_000)
    ]
    texts = [
        rng.choice("   \n\t\r\v\f") + word
        for word in [*bpe.SAFE_LETTERS, *random_words, "ΟΔΟΣ", "İSTANBUL"]
    ]
    assert encoder_token_ids(encoder, texts) == reference_token_ids(reference, texts)


def test_plain_words_bypass_normalizer_and_pre_tokenizer(tokenizer_file, monkeypatch):
    reference, encoder, _ = coders(tokenizer_file)
    monkeypatch.setattr(encoder, "_words", None)
    texts = [" Unseen größere Слова"]
    assert encoder_token_ids(encoder, texts) == reference_token_ids(reference, texts)


@pytest.mark.parametrize(
    "normalizer, added", [(normalizers.Replace("bc", "a"), []), (None, ["bc"])]
)
def test_multi_character_normalizers_and_added_tokens_match_reference(
    normalizer, added
):
    reference = Tokenizer(
        models.BPE(
            {token: token_id for token_id, token in enumerate([*" abc", "aa"])},
            [("a", "a")],
        )
    )
    reference.normalizer = normalizer
    reference.add_special_tokens(added)
    assert encoder_token_ids(
        bpe.Encoder(reference.to_str()), [" abc", " acb"]
    ) == reference_token_ids(reference, [" abc", " acb"])


def test_very_long_words_and_full_cache_do_not_affect_encoding(
    tokenizer_file, monkeypatch
):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 50)
    reference, encoder, _ = coders(tokenizer_file)
    for text in [
        "a" * 100_001,
        "".join(generate_text(1, 1_000).split()),
        generate_text(2),
        generate_text(3),
        generate_text(2),
    ]:
        assert encoder_token_ids(encoder, [text]) == reference_token_ids(
            reference, [text]
        )


@pytest.mark.parametrize("splitter", [None, pre_tokenizers.Whitespace()])
def test_arbitrary_merge_order_matches_reference(splitter):
    rng = random.Random(1)
    for _ in range(20):
        tokens, merges = ["a", "b", " "], []
        while len(merges) < 12:
            if "".join(pair := tuple(rng.choices(tokens, k=2))) not in tokens:
                tokens.append("".join(pair))
                merges.insert(rng.randint(0, len(merges)), pair)
        reference = Tokenizer(
            models.BPE(
                {token: token_id for token_id, token in enumerate(tokens)}, merges
            )
        )
        reference.pre_tokenizer = splitter
        texts = ["".join(rng.choices("aab ?", k=30)) for _ in range(30)]
        assert encoder_token_ids(
            bpe.Encoder(reference.to_str()), texts
        ) == reference_token_ids(reference, texts)


def test_distant_merges_in_long_words_match_reference():
    rng = random.Random(2)
    for _ in range(60):
        tokens, merges = ["a", "b", "c"], []
        while len(merges) < 14:
            if (
                len(token := "".join(pair := tuple(rng.choices(tokens, k=2)))) <= 5
                and token not in tokens
            ):
                tokens.append(token)
                merges.append(pair)
        reference = Tokenizer(
            models.BPE(
                {token: token_id for token_id, token in enumerate(tokens)}, merges
            )
        )
        texts = [
            "".join(rng.choice(tokens) * rng.choice([1, 1, 2, 25]) for _ in range(size))
            for size in range(25)
        ]
        assert encoder_token_ids(
            bpe.Encoder(reference.to_str()), texts
        ) == reference_token_ids(reference, texts)


def test_long_word_needs_far_fewer_passes_than_distinct_merges(monkeypatch):
    passes = []
    original_method = bpe.MergeTable._due_places
    monkeypatch.setattr(
        bpe.MergeTable,
        "_due_places",
        lambda *args: passes.append(1) or original_method(*args),
    )
    pairs = np.random.default_rng(1).permutation(4_000).reshape(-1, 2)
    merge_table = bpe.MergeTable(
        np.column_stack([pairs[np.argsort(pairs[:, 0])], 4_000 + np.arange(2_000)])
    )
    symbols, _ = merge_table.merge(pairs.ravel(), np.zeros(4_000, np.int64))
    assert len(symbols) == 2_000 and len(passes) < 20


def test_edge_case_rows_round_trip_and_preserve_columns(spark, tokenizer_file):
    reference = coders(tokenizer_file)[0]
    result_df = bpe.decode(
        bpe.encode(documents(spark, edge_case_rows()), tokenizer_file), tokenizer_file
    )
    encoded = zip(
        edge_case_rows(),
        reference_token_ids(reference, [text for _, text in edge_case_rows()]),
    )
    expected = [
        (doc_id, ids, reference.decode(ids, skip_special_tokens=False))
        for (doc_id, _), ids in encoded
    ]
    assert result_df.columns == [
        "doc_id",
        "text",
        *CLASHING_COLUMNS,
        "token_ids",
        "decoded",
    ]
    assert_same_rows(rows(result_df, "doc_id", "token_ids", "decoded"), expected)


def test_corpus_digests_match_reference(spark, small_corpus, capsys):
    reference = Tokenizer.from_str(tokenizing.read_tokenizer(spark, None))
    doc_ids, texts = zip(*read_stored_records(small_corpus))

    def summarize_ids(ids):
        payloads = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    result_df = bpe_round_trip(spark, small_corpus)
    result_df.explain()
    assert capsys.readouterr().out.count("apply(") == 1
    assert_same_rows(
        rows(result_df),
        [
            (doc_id, *summarize_ids(ids))
            for doc_id, ids in zip(doc_ids, reference_token_ids(reference, texts))
        ],
    )


def test_empty_input_and_invalid_token_ids_decode_to_empty_output(spark):
    assert rows(bpe.decode(bpe.encode(documents(spark, [])))) == []
    sequences_df = spark.createDataFrame(
        [(None, 1), ([None, -1, 2**40, 0], 2)], "token_ids array<bigint>, decoded int"
    )
    assert rows(bpe.decode(sequences_df), "decoded") == [("",), ("!",)]


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    config = json.loads(Tokenizer(models.BPE()).to_str())
    config["model"]["byte_fallback"] = True
    (tmp_path / "odd.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.encode(documents(spark, []), tmp_path / "odd.json")
