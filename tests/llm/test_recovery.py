"""Test recovery from simulated task failures during writes and runs interrupted between stages."""

from itertools import count

import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException

from tests.llm.corpora import pack_token_ids, documents, random_text
from tests.rows import frame, values
from tickerloom.llm import token_records, web_archives
from tickerloom.llm.stages import run_stages

ROWS = [(n, random_text(n, 30)) for n in range(40)]


def fail_first_attempt(write_fn):
    """Wrap `write_fn` so that each task's first attempt fails on its fifth record."""

    def wrapper(*args):
        context = TaskContext.get()
        n_written = next(
            vars(context).setdefault(f"written_{context.taskAttemptId()}", count())
        )
        if context.attemptNumber() == 0 and n_written == 4:
            raise OSError("The executor is gone")
        return write_fn(*args)

    return wrapper


def test_token_records_of_retried_tasks_are_read_once(
    spark, tmp_path, vocabulary, encode, monkeypatch
):
    monkeypatch.setattr(token_records, "frame", fail_first_attempt(token_records.frame))
    path = tmp_path / "out"
    expected = [(n, pack_token_ids(encode(text))) for n, text in ROWS]
    token_records.write_token_records(
        documents(spark, ROWS), str(path), vocabulary, shards=2
    )
    assert len(list(path.glob("*.rec"))) == 4
    ordered_df = token_records.read_token_records(spark, str(path))
    assert sorted(values(ordered_df, "doc_id", "ids")) == expected
    assert (
        sorted(values(token_records.read_shuffled(spark, str(path), seed=1)))
        == expected
    )


def test_packages_of_retried_tasks_are_read_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        web_archives, "format_record", fail_first_attempt(web_archives.format_record)
    )
    pages_df = frame(spark, ROWS, "page_id long, html string").selectExpr(
        "*", "'' AS url"
    )
    # Write one package per record so failed attempts leave both complete and partial packages.
    packages = web_archives.write_packages(
        pages_df.repartition(2), str(tmp_path / "out"), package_bytes=1
    )
    assert len(list((tmp_path / "out").glob("*.wacz"))) == len(ROWS) + 2 * 5
    records_df = web_archives.read_records(web_archives.read_indexes(packages))
    assert sorted(values(records_df, "page_id", "payload")) == [
        (n, t.encode()) for n, t in ROWS
    ]


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, make_corpus, tmp_path
):
    corpus_dir = make_corpus(documents=[dict(doc_id=n, text=t) for n, t in ROWS])
    applied_filters = []

    def run_pipeline(second_condition, corpus_dir=corpus_dir):
        def make_filter_stage(condition):
            return lambda _, docs_df, __: applied_filters.append(
                condition
            ) or docs_df.filter(condition)

        stages = [
            ("even", make_filter_stage("doc_id % 2 = 0")),
            ("small", make_filter_stage(second_condition)),
        ]
        return run_stages(
            spark,
            [*stages, ("none", make_filter_stage("false"))],
            corpus_dir,
            str(tmp_path),
        )

    with pytest.raises(SparkRuntimeException):
        run_pipeline("assert_true(doc_id < 5) IS NULL")
    applied_filters.clear()
    completed = run_pipeline("doc_id < 5")
    assert {stage.name: stage.rows for stage in completed} == {
        "even": 20,
        "small": 3,
        "none": 0,
    }
    assert values(spark.read.parquet(completed[1].path), "doc_id") == [(0,), (2,), (4,)]
    assert run_pipeline("doc_id < 5") == completed and applied_filters == [
        "doc_id < 5",
        "false",
    ]
    with pytest.raises(ValueError, match="holds even of"):
        run_pipeline("doc_id < 5", corpus_dir=make_corpus())
