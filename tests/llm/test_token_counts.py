"""Test that token counts match those from encoding the full text with the tokenizer library."""

import os
from dataclasses import replace
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from oddslens.llm import token_counts as counting
from oddslens.llm.queries import token_counts
from oddslens.llm.tables import read_table
from oddslens.llm.token_counts import with_token_counts
from tests.comparing import to_sorted_rows
from tests.llm.corpus import documents, in_order, edge_case_rows

TEXT_FRAGMENTS = [
    *[" "] * 12,
    *"\n\t\r\x00\x1c\x85  　́﻿▁aZ7.'ΣéЖ語🙂",
    *"the 's 'll <s> </s> <|endoftext|> <|startoftext|>".split(),
]


@pytest.fixture(scope="module")
def folder():
    return Path(os.environ["TOKENIZER_DIR"])


def make_token_counter(path):
    if path.suffix == ".model":
        model = SentencePieceProcessor(model_file=str(path))
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_counts_match_tokenizer_library_on_edge_cases(spark, folder, name):
    rng = Random(0)
    count_tokens = make_token_counter(folder / name)
    rows = [
        (i, "".join(rng.choices(TEXT_FRAGMENTS, k=i % 40))) for i in range(3000)
    ] + edge_case_rows()
    actual_df = with_token_counts(documents(spark, rows), str(folder / name))
    expected = [(doc_id, count_tokens(text), "mine") for doc_id, text in rows]
    assert in_order(
        actual_df.select("doc_id", "n_tokens", "row").collect()
    ) == in_order(expected)


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_long_texts_without_spaces_are_counted_exactly_in_small_chunks(
    folder, name, monkeypatch
):
    monkeypatch.setattr(counting, "_PART_CHARS", 20)
    path = folder / name
    rng = Random(0)
    max_chunk_lengths = []
    alphabets = [
        ["word\n", "Two\t", "3.5\r\n"],
        "今天天气很好我们去公园，。",
        [p for p in TEXT_FRAGMENTS if p != " "],
    ]
    texts = ["".join(rng.choices(alphabet, k=20_000)) for alphabet in alphabets]
    encoder = counting._LOADERS[path.suffix](path.read_bytes())

    def lengths_spy(chunks):
        max_chunk_lengths.append(max(map(len, chunks), default=0))
        return encoder.lengths(chunks)

    actual = counting._count_by_pieces(
        replace(encoder, lengths=lengths_spy), pa.array(texts)
    )
    assert actual.tolist() == list(map(make_token_counter(path), texts))
    assert max(max_chunk_lengths) < 500


def test_preserves_multiword_tokens_and_disables_truncation_and_padding(
    spark, folder, tmp_path
):
    tokenizer = Tokenizer.from_file(str(folder / "byte_bpe_50k.json"))
    tokenizer.add_tokens(["rain or shine"])
    tokenizer.enable_truncation(2)
    tokenizer.enable_padding(length=9)
    tokenizer.save(path := str(tmp_path / "phrases.json"))
    docs = documents(spark, [(1, "rain or shine"), (2, "a b c d")])
    assert to_sorted_rows(with_token_counts(docs, path), "n_tokens") == [(1,), (4,)]


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="not ranks.txt"):
        with_token_counts(documents(spark, []), "ranks.txt")


def test_counts_match_tokenizer_library_on_sample_documents(spark, folder, tiny):
    count_tokens = make_token_counter(folder / "word_bpe_49k.json")
    docs = to_sorted_rows(read_table(spark, tiny, "documents"), "doc_id", "text")
    expected = [
        (i, len(text.encode()), count_tokens(text), count_tokens(text) > 2048)
        for i, text in docs
    ]
    assert to_sorted_rows(token_counts(spark, tiny)) == expected
