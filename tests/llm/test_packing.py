"""Test best-fit packing against a reference implementation and round-trip the packed token IDs."""

import zlib
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    pack_token_ids,
    documents,
    make_edge_case_rows,
    random_text,
    read_rows,
)
from tests.rows import values
from tickerloom.llm.packing import best_fit_decreasing, pack_documents, unpack_sequences
from tickerloom.llm.queries import packed_documents


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.data(), st.integers(1, 70))
def test_best_fit_decreasing_matches_reference(data, window):
    lengths = data.draw(st.lists(st.integers(1, window), max_size=60))
    loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in loads if load + length <= window]
        if candidates:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    windows = best_fit_decreasing(lengths, window)
    assert sorted(sum(windows, [])) == list(range(len(lengths)))
    assert sorted(sum(lengths[n] for n in indices) for indices in windows) == sorted(
        loads
    )


def test_each_token_is_packed_exactly_once(spark, vocabulary, encode):
    texts = [
        random_text(0, 30_000),
        "a " * 47,
        "a " * 95,
        *(random_text(n, n % 30) for n in range(200)),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    options = dict(window=48, pad_id=9, pieces_per_pool=500)
    sequences_df = pack_documents(documents(spark, rows), vocabulary, **options)

    chunks = values(
        unpack_sequences(sequences_df), "doc_id", "start", "doc_tokens", "ids"
    )
    assert Counter(chunks) == Counter(
        (doc_id, start, len(ids), pack_token_ids(ids[start : start + 48]))
        for doc_id, ids in ((doc_id, encode(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 48)
    )
    actual = values(sequences_df)
    assert len({sequence_id for sequence_id, *_ in actual}) == len(actual)
    for _, n_tokens, _, parts in actual:
        assert [part.offset for part in parts] + [n_tokens] == [0] + [
            part.offset + part.length for part in parts
        ]
    assert actual == values(
        pack_documents(documents(spark, rows[::-1]), vocabulary, **options)
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(
    spark, vocabulary, encode
):
    rows = [(1, "a " * 7), (2, "b " * 6)]
    sequences_df = pack_documents(
        documents(spark, rows), vocabulary, window=12, pad_id=9
    )
    assert values(sequences_df, "n_tokens", "ids") == [
        (7, pack_token_ids(encode("b " * 6) + [9] * 5)),
        (8, pack_token_ids(encode("a " * 7))),
    ]


def test_generated_corpus_is_packed_with_little_padding(spark, sample, encode):
    ids_by_doc = {
        row["doc_id"]: encode(row["text"]) for row in read_rows(sample, "documents")
    }
    token_counts = defaultdict(int)
    for chunk in packed_documents(spark, str(sample)).orderBy("offset").collect():
        chunk_ids = ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        assert chunk.ids_crc32 == zlib.crc32(pack_token_ids(chunk_ids))
        assert chunk.offset == token_counts[chunk.sequence_id]
        token_counts[chunk.sequence_id] += chunk.length
    assert max(token_counts.values()) == 4096
    assert (
        sum(map(len, ids_by_doc.values()))
        == sum(token_counts.values())
        > 0.99 * 4096 * len(token_counts)
    )
