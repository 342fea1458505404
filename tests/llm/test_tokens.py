import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from rowferry.llm import tokens
from rowferry.llm.arrays import slice_by_bytes, get_bytes_and_offsets
from rowferry.llm.queries import compute_token_counts
from rowferry.llm.tokens import SplitRule, count_tokens
from tests.helpers import to_multiset, physical_plan, rows
from tests.llm.corpora import documents, make_edge_case_docs, read_stored_docs

FRAGMENTS = [*" " * 8, *"\n\n\t\r\x0b\x0c\u00a0\u0085\u2003\u3000\u2581\u0301\x00\x1c"]
FRAGMENTS += "a é Σ İ 7 . ! 日 😀 's 'll the".split()
FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "</s>", "<unk>"]


def make_reference_token_counter(name):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_chunked_token_counts_match_full_text_counts(monkeypatch, name):
    monkeypatch.setattr(tokens, "_BLOCK_BYTES", 3000)
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_PIECES", 1000)
    rng = random.Random(5)
    reference_count = make_reference_token_counter(name)
    docs = [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))))
        for doc_id in range(8000)
    ] + make_edge_case_docs()
    expected = [
        (doc_id, len((text or "").encode()), reference_count(text))
        for doc_id, text in docs
    ]
    assert to_multiset(
        count_tokens(documents(docs), name).drop("text").collect()
    ) == to_multiset(expected)


def test_tiktoken_counts_match_same_vocabulary_without_special_token():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    tokenizer.encode_special_tokens = True
    rng = random.Random(6)
    docs = [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))))
        for doc_id in range(4000)
    ] + make_edge_case_docs()
    expected = [
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for doc_id, text in docs
    ]
    assert to_multiset(
        rows(
            count_tokens(documents(docs), "byte_bpe_50k.tiktoken"), "doc_id", "n_tokens"
        )
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("name", "rule"),
    [
        ("word_bpe_49k.json", (False, 0)),
        ("byte_bpe_50k.json", (False, 0)),
        ("piece_bpe_32k.model", (True, 1)),
    ],
)
def test_selects_finest_compatible_split_rule_per_tokenizer(spark, name, rule):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    assert (
        tokens._TokenCounter(
            path.suffix, spark.sparkContext.broadcast(path.read_bytes())
        )._rule
        == rule
    )


def test_does_not_split_text_when_tokens_span_spaces(tmp_path):
    Tokenizer(models.WordLevel({"a b c": 0, "?": 1}, unk_token="?")).save(
        str(tmp_path / "phrases.json")
    )
    assert rows(
        count_tokens(documents([(1, "a b c")]), "phrases.json", folder=str(tmp_path)),
        "n_tokens",
    ) == [(1,)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_added_token_containing_space_counts_as_one_token(tmp_path, name):
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))
    tokenizer.add_tokens(["new york"])
    tokenizer.save(str(tmp_path / name))
    counts_df = count_tokens(
        documents([(1, "i like new york")]), name, folder=str(tmp_path)
    )
    assert rows(counts_df, "n_tokens") == [
        (len(tokenizer.encode("i like new york", add_special_tokens=False)),)
    ]


def test_batch_of_null_and_empty_texts_has_zero_tokens():
    assert rows(
        count_tokens(documents([(1, None), (2, "")], 1), "word_bpe_49k.json"),
        "n_tokens",
    ) == [(0,), (0,)]


@pytest.mark.parametrize(
    ("lone_space", "first"),
    [(True, ["ab", " cd  e\nx "]), (False, ["ab", " cd", "  e", "\nx "])],
)
def test_splits_only_at_start_of_interior_whitespace(lone_space, first):
    data, offsets = get_bytes_and_offsets(
        pa.array([b"ab cd  e\nx ", b"", "f\u00a0 g д h".encode()])
    )
    split_offsets = SplitRule(lone_space, 0).cuts(data, offsets)
    chunks = [
        bytes(data[start:stop]).decode()
        for start, stop in zip(split_offsets, split_offsets[1:])
    ]
    assert chunks == [*first, "f\u00a0 g", " д", " h"]


def test_batches_are_balanced_by_bytes_not_rows():
    texts = pa.array([b"x" * size for size in (99, 4, 4, 4, 30, 0, 5, 5)])[1:]
    assert list(slice_by_bytes(texts, 10)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
        slice(4, 7),
    ]


def test_token_count_report_matches_reference_without_shuffle(spark, small_tables):
    reference_count = make_reference_token_counter("word_bpe_49k.json")
    report_df = compute_token_counts(spark, small_tables)
    expected = [
        (
            doc_id,
            len(text.encode()),
            reference_count(text),
            reference_count(text) > 2048,
        )
        for doc_id, text in read_stored_docs(small_tables)
    ]
    assert to_multiset(report_df.collect()) == to_multiset(expected)
    assert "Exchange" not in physical_plan(report_df)
