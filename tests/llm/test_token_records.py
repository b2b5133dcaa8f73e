"""Test token record round trips, indexing and corruption detection."""

import io
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpora import (
    pack_token_ids,
    documents,
    make_edge_case_rows,
    random_text,
    read_rows,
)
from tests.rows import values
from tickerloom.llm import tokens
from tickerloom.llm.queries import token_record_digests
from tickerloom.llm.shards import shard_opener
from tickerloom.llm.token_records import (
    frame,
    read_frames,
    read_shuffled,
    read_token_records,
    write_token_records,
)
from tickerloom.llm.tokens import Vocabulary

# Texts where word-by-word tokenization could differ from tokenizing the full text.
EDGE_CASE_TEXTS = [
    "It's  a\tTEST, isn't it?\r\n'Tis 's 12345 x1y",
    "é ́e J̌ ΟΔΟΣ ΟΔΟΣ. İ ǅ ﬁ",
    "a\xa0b c\x1cd\x85e\x00f\x0bg 　 ​ ﻿",
    "x<|endoftext|>y <|startoftext|> <|ENDOFTEXT|>",
    "日本語 😀😀 한가 " + "z" * 3000,
]


def expected_records(rows, encode):
    rows = sorted((row for row in rows if row[0] is not None), key=lambda row: row[0])
    encoded = [encode(text) for _, text in rows]
    starts = accumulate(map(len, encoded), initial=0)
    return [
        (row[0], start, pack_token_ids(ids))
        for row, ids, start in zip(rows, encoded, starts, strict=False)
    ]


def test_records_round_trip_with_ordered_and_shuffled_reads(
    spark, tmp_path, vocabulary, encode
):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 150_000),
        *(random_text(n, n) for n in range(60)),
    ]
    rows = [
        *((37 * n % 101 - 50, text) for n, text in enumerate(texts)),
        *make_edge_case_rows(),
    ]
    path, expected = str(tmp_path / "a b%20#"), expected_records(rows, encode)

    index_df = write_token_records(documents(spark, rows), path, vocabulary, shards=4)
    assert index_df.select("shard").distinct().count() == 4
    # Readers must ignore orphaned shards left by failed tasks.
    (tmp_path / "a b%20#" / "shard-lost.rec").write_bytes(frame(1, b"\x01\x00", 2))
    assert sorted(values(read_token_records(spark, path))) == expected

    shuffled, same_seed, other_seed = (
        read_shuffled(spark, path, seed).collect() for seed in (1, 1, 2)
    )
    assert shuffled == same_seed != other_seed and shuffled != sorted(shuffled)
    assert sorted(shuffled) == [(doc_id, ids) for doc_id, _, ids in expected]


@pytest.mark.parametrize("shards", [1, 3])
def test_shard_reads_are_split_across_tasks(
    spark, tmp_path, vocabulary, encode, shards
):
    rows = [*((n, random_text(n, n)) for n in range(120)), *make_edge_case_rows()]
    path = str(tmp_path / "out")
    write_token_records(documents(spark, rows), path, vocabulary, shards)
    records_df = read_token_records(spark, path, span_bytes=300)
    assert sorted(values(records_df)) == expected_records(rows, encode)
    assert records_df.selectExpr("spark_partition_id()").distinct().count() > 1


@pytest.mark.parametrize("piece_bytes", [1, 50])
def test_long_texts_are_chunked_only_at_tokenizer_boundaries(
    spark, vocabulary, encode, monkeypatch, piece_bytes
):
    monkeypatch.setattr(tokens, "_PIECE_BYTES", piece_bytes)
    separators = (",", "./", "'s:", "1;", "<|endoftext|>")
    unspaced = [random_text(1, 60).replace(" ", separator) for separator in separators]
    texts = [*EDGE_CASE_TEXTS, *unspaced, "日本語。。本，\u0301" * 20, "", "short"]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    (encoded,) = tokens.make_batch_encoder(spark, vocabulary)([batch])
    actual = [np.frombuffer(ids, "<u2").tolist() for ids in encoded["ids"].to_pylist()]
    assert actual == list(map(encode, texts))


def test_encoding_is_correct_with_small_word_cache(
    spark, tmp_path, vocabulary, encode, monkeypatch
):
    monkeypatch.setattr(tokens, "_MAX_KNOWN_WORDS", 50)
    monkeypatch.setattr(tokens, "_BATCH_BYTES", 500)
    rows = [(n, random_text(n, 40, "abc")) for n in range(40)] + [
        (40, "a\x01 \x01 \x01b c")
    ]
    write_token_records(documents(spark, rows), str(tmp_path / "out"), vocabulary)
    records_df = read_token_records(spark, str(tmp_path / "out"))
    assert sorted(values(records_df)) == expected_records(rows, encode)


def test_whitespace_preserving_tokenizer_with_32_bit_ids(spark, tmp_path, vocabulary):
    bpe_vocabulary = Vocabulary(
        vocabulary.path.with_name("byte_bpe_50k.json"), end_id=70_000
    )
    tokenizer = Tokenizer.from_file(str(bpe_vocabulary.path))
    rows = list(enumerate(EDGE_CASE_TEXTS))
    write_token_records(documents(spark, rows), str(tmp_path / "out"), bpe_vocabulary)
    assert vocabulary.is_wordwise and not bpe_vocabulary.is_wordwise
    assert sorted(
        values(read_token_records(spark, str(tmp_path / "out")))
    ) == expected_records(
        rows,
        lambda text: [*tokenizer.encode(text, add_special_tokens=False).ids, 70_000],
    )


def test_checksum_detects_every_bit_flip_and_truncation():
    record = frame(-7, pack_token_ids([1, 70_000]), 4)
    assert [(n, list(ids)) for n, ids in read_frames(io.BytesIO(record))] == [
        (-7, [1, 70_000])
    ]
    record_bits = int.from_bytes(record)
    flipped = [
        (record_bits ^ 1 << bit).to_bytes(len(record)) for bit in range(8 * len(record))
    ]
    for corrupted in [*flipped, *(record[:n] for n in range(1, len(record)))]:
        with pytest.raises(ValueError, match="checksum"):
            list(read_frames(io.BytesIO(corrupted)))


def test_raises_on_missing_records_and_existing_output_dir(spark, tmp_path, vocabulary):
    docs_df = documents(spark, [(1, "a"), (2, "b")])
    path = tmp_path / "out"
    last_entry = (
        write_token_records(docs_df, str(path), vocabulary).filter("doc_id = 2").first()
    )
    shard = path / last_entry.shard
    shard.write_bytes(shard.read_bytes()[: last_entry.offset])
    with pytest.raises(PythonException, match="does not hold the records"):
        read_token_records(spark, str(path)).collect()
    with pytest.raises(FileExistsError):
        write_token_records(docs_df, str(path), vocabulary)


def test_shuffled_read_raises_on_doc_id_mismatch(spark, tmp_path, vocabulary):
    path = tmp_path / "out"
    entry = write_token_records(
        documents(spark, [(1, None)]), str(path), vocabulary
    ).first()
    # Overwrite the shard with a valid frame of the same length but a different doc_id.
    (path / entry.shard).write_bytes(frame(7, b"\x02\x00", 2))
    with pytest.raises(PythonException, match="does not hold the records"):
        read_shuffled(spark, str(path), seed=1).collect()


def test_shard_opener_closes_least_recently_used_files(tmp_path):
    for name in "abc":
        (tmp_path / name).write_text(name)
    with shard_opener(f"file:{tmp_path}", max_open=2) as open_shard:
        a, b, cached_a, c = map(open_shard, "abac")
        assert a is cached_a and [file.closed for file in (a, b, c)] == [
            False,
            True,
            False,
        ]
        assert open_shard("b").read() == b"b"
    assert a.closed and c.closed


def test_digests_match_reference_on_generated_corpus(spark, sample, encode):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample, "documents")]
    assert sorted(values(token_record_digests(spark, str(sample)))) == [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        for doc_id, start, ids in expected_records(rows, encode)
    ]
