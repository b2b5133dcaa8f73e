"""Test that the corpus pipeline filters injected bad records and leaves clean ones unchanged."""

import re

import corpus_pipeline
from tests.llm.corpora import pack_token_ids, random_text, with_conflicting_columns
from tests.plans import get_query_plan, find_column_shuffles
from tests.rows import values
from tickerloom.execution import materialize

NOTICE = random_text(1, 60, "abcde")
QUESTION = random_text(2, 30, "abcde")
CLEAN_TEXTS = {n: random_text(100 + n, 150, "abcde") for n in range(20)}
TEXTS = {
    **{n: f"{NOTICE}\n{text}" if n < 6 else text for n, text in CLEAN_TEXTS.items()},
    **{30: None, 31: "", 32: "12 345", 33: random_text(3, 50, "жзиклм")},
    **{
        40: CLEAN_TEXTS[10],
        41: f"{CLEAN_TEXTS[11]} abc",
        42: f"{NOTICE}\n{CLEAN_TEXTS[12]}",
    },
    **{
        50: f"{random_text(4, 90, 'abcde')} {QUESTION}",
        60: f"{random_text(5, 40, 'abcde')}\n{NOTICE}",
    },
}
EXPECTED_TEXTS = CLEAN_TEXTS | {60: TEXTS[60]}


def corpus(make_corpus):
    rows = [
        (n, t, None if n in (7, 33) else "aa", None, len(t or ""))
        for n, t in TEXTS.items()
    ]
    return make_corpus(documents=rows, benchmark=[(1, QUESTION)])


def test_each_stage_removes_only_expected_documents(spark, make_corpus):
    corpus_dir, removed_ids = corpus(make_corpus), {}
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    edge_cases_df = docs_df.filter("doc_id = 15").union(
        docs_df.filter("doc_id = 16").replace(16, None, "doc_id")
    )
    docs_df = with_conflicting_columns(docs_df.union(edge_cases_df)).selectExpr(
        "*", "-1 AS score", "-2 AS n_lines"
    )
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, corpus_dir))
        removed_ids[name] = {
            n
            for (n,) in set(values(input_df, "doc_id")) - set(values(docs_df, "doc_id"))
        }
        assert docs_df.dtypes == input_dtypes
    assert removed_ids == {
        "language_id": {30, 31, 32, 33},
        "line_dedup": set(),
        "near_duplicates": {40, 41, 42},
        "decontamination": {50},
    }
    expected = [*EXPECTED_TEXTS.items(), (15, CLEAN_TEXTS[15]), (None, CLEAN_TEXTS[16])]
    assert values(
        docs_df, "doc_id", "text", "n_chars", "row", "score", "n_lines"
    ) == sorted(
        ((n, text, len(text), "extra", -1, -2) for n, text in expected), key=repr
    )
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, corpus_dir)
    assert values(packed_df, "doc_id") == values(docs_df, "doc_id")


def test_dedup_keeps_one_intact_document_per_near_duplicate_cluster(
    spark, make_corpus, encode
):
    body = "\n".join(random_text(200 + n, 30, "abcde") for n in range(6))
    texts = [
        *(f"abc {random_text(n, 3, 'abcde')}\n{body}" for n in range(8)),
        *[NOTICE + "\n \n"] * 6,
    ]
    texts.append(random_text(9, 300_000, "abcde"))
    corpus_dir = make_corpus(
        documents=[(n, text, "aa", None, 0) for n, text in enumerate(texts)]
    )
    token_counts_df = (
        corpus_pipeline.run(spark, corpus_dir).groupBy("doc_id").sum("length")
    )
    assert dict(values(token_counts_df)) == {
        n: len(encode(texts[n])) for n in (7, 13, 14)
    }


def test_only_candidate_texts_are_shuffled_once_per_stage(
    spark, make_corpus, no_broadcasts
):
    corpus_dir = corpus(make_corpus)
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet").filter(
        "doc_id NOT BETWEEN 30 AND 33"
    )
    for _, stage in corpus_pipeline.STAGES[1:4]:
        filtered_df = stage(spark, docs_df, corpus_dir)
        plan = get_query_plan(filtered_df)
        docs_df = materialize(filtered_df)
        (shuffle,) = find_column_shuffles("(?:text|column_1)", plan)
        assert re.search(
            r"(?i)condition ?: .*word_0#\d+L & ", plan
        ).start() < plan.index(shuffle)
    assert dict(values(docs_df, "doc_id", "text")) == EXPECTED_TEXTS


def test_run_packs_token_ids_of_retained_documents(spark, make_corpus, encode):
    packed_df = corpus_pipeline.run(spark, corpus(make_corpus))
    expected = {n: pack_token_ids(encode(text)) for n, text in EXPECTED_TEXTS.items()}
    assert dict(values(packed_df, "doc_id", "ids")) == expected


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(
    spark, make_corpus
):
    corpus_dir = make_corpus(
        documents=[dict(doc_id=n, text=TEXTS[n]) for n in range(30, 34)]
    )
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    assert values(
        corpus_pipeline.filter_known_languages(spark, docs_df, corpus_dir), "doc_id"
    ) == [(33,)]
