"""Test that BPE encoding, with and without chunk reuse, exactly matches the reference tokenizer."""

import os
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetspark.llm import chunk_reuse
from fleetspark.llm.bpe import ID_TYPE, WHITESPACE_CHARS, ByteBpe
from fleetspark.llm.chunk_reuse import (
    find_chunk_boundaries,
    encode_documents,
    repair_joins,
)
from fleetspark.llm.texts import flatten_bytes
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text

FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"   \n\nas'é1.🛴あ",
    "the",
    "'ll",
    "<|endoftext|>",
    "<|end",
    "ing",
    "2024",
]
tricky_texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25
).map("".join)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(tricky_texts)
def test_encoding_matches_reference_tokenizer(bpe, tokenizer, text):
    assert bpe.encode(text).tolist() == reference_token_ids(tokenizer, text)


def test_unicode_splitting_matches_reference_tokenizer(bpe, tokenizer):
    characters = map(chr, chain(range(0xD800), range(0xE000, 0x34000)))
    text = "".join(f"a{character}'s 1{character}'s" for character in characters)
    assert bpe.encode(text).tolist() == reference_token_ids(tokenizer, text)


def test_encodes_very_long_whitespace_run(bpe, tokenizer):
    text = " " * 1_100_000 + "end"
    assert bpe.encode(text).tolist() == reference_token_ids(tokenizer, text)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(tricky_texts, max_size=5), max_size=3))
def test_repairs_tokens_at_arbitrary_chunk_boundaries(bpe, tokenizer, chunked_texts):
    chunks = [chunk for text in chunked_texts for chunk in text]
    texts = ["".join(text) for text in chunked_texts]
    ids = np.array(
        [
            token_id
            for chunk in chunks
            for token_id in reference_token_ids(tokenizer, chunk)
        ],
        ID_TYPE,
    )
    text_offsets, chunk_offsets = (
        np.cumsum([0, *(len(x.encode()) for x in xs)]) for xs in (texts, chunks)
    )
    expected = [
        token_id for text in texts for token_id in reference_token_ids(tokenizer, text)
    ]
    assert repair_joins(bpe, ids, text_offsets, chunk_offsets).tolist() == expected


def test_chunk_boundaries_do_not_depend_on_passage_offset():
    def split_into_chunks(*texts):
        data, offsets = flatten_bytes(pa.array(texts))
        return [
            data[start:end].tobytes()
            for start, end in pairwise(find_chunk_boundaries(data, offsets, 64))
        ]

    passage = generate_text(1, 600)
    standalone = split_into_chunks(passage)
    embedded = split_into_chunks(
        "", "other", f"{generate_text(2, 33)} {passage} end", ""
    )
    assert len(standalone) > 20 and set(standalone[2:-1]) <= set(embedded)


@pytest.fixture(scope="module")
def rows():
    passage = generate_text(1, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(seed, seed)} {passage}{generate_text(-seed, 30)}"
            for seed in range(2, 30)
        ),
        *[generate_text(99, 300)] * 20,
        *[
            "".join(passage.split()),
            "a<|endoftext|>  b" * 50,
            "漢字かな" * 300,
            "a" * 20_000,
        ]
        * 2,
        generate_text(3, 200_000),
    ]
    return [
        *enumerate(texts),
        (9, texts[9]),
        (9, passage),
        (None, passage),
        (None, None),
    ]


def test_document_encoding_matches_reference_and_round_trips(
    spark, bpe, tokenizer, rows
):
    encoded_df = encode_documents(make_documents(spark, rows), bpe, chunk_bytes=64)
    assert_same_rows(
        encoded_df.withColumn("text", bpe.decode("ids")),
        [
            (doc_id, reference_token_ids(tokenizer, text), text or "")
            for doc_id, text in rows
        ],
    )


def test_heavily_duplicated_chunk_is_encoded_correctly_in_every_document(
    spark, bpe, tokenizer
):
    rows = list(
        enumerate(["Subscribe to our newsletter."] * 400 + [generate_text(4, 50)])
    )
    encoded_df = encode_documents(make_documents(spark, rows), bpe)
    assert_same_rows(
        encoded_df,
        [(doc_id, reference_token_ids(tokenizer, text)) for doc_id, text in rows],
    )


def test_chunk_hash_collisions_do_not_affect_encoding(
    spark, bpe, tokenizer, rows, monkeypatch
):
    monkeypatch.setattr(chunk_reuse, "xxh3_64_intdigest", len)
    encoded_df = encode_documents(make_documents(spark, rows[:40]), bpe, chunk_bytes=64)
    assert_same_rows(
        encoded_df,
        [(doc_id, reference_token_ids(tokenizer, text)) for doc_id, text in rows[:40]],
    )


def test_shared_passage_is_encoded_once_per_corpus(spark, bpe, monkeypatch):
    encoded_char_count = spark.sparkContext.accumulator(0)

    class CountingBpe(ByteBpe):
        def encode(self, text):
            encoded_char_count.add(len(text))
            return ByteBpe.encode(self, text)

    passage = generate_text(1, 10_000)
    docs_df = make_documents(spark, [(n, f"{n} {passage} {n}") for n in range(30)])
    # Disable boundary repair so that words re-encoded at chunk boundaries are not counted.
    monkeypatch.setattr(chunk_reuse, "repair_joins", lambda _, ids, *offsets: ids)
    encode_documents(docs_df, CountingBpe(**vars(bpe)), chunk_bytes=64).collect()
    assert len(passage) < encoded_char_count.value < 1.5 * len(passage)


def test_decodes_arbitrary_token_ids(spark, bpe, tokenizer):
    id_lists = [list(range(50_257)), [], [50_256, 127, 64, 99_999], [8582, 249]]
    ids_df = spark.createDataFrame(
        list(zip([*id_lists, None, [None, -1, 64]])), "ids array<int>"
    )
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert_same_rows(ids_df.select(bpe.decode("ids")), zip([*expected, "", "a"]))


def test_empty_input(spark, bpe):
    assert encode_documents(make_documents(spark, []), bpe).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.load(spark, Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
