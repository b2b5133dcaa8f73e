"""Run a resumable pipeline of corpus stages, checkpointing after each stage."""

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tickerloom.execution import scratch_scope
from tickerloom.llm.queries import read_documents
from tickerloom.store.files import Folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageResult(NamedTuple):
    """A completed stage's `name`, input folder (`source`), output `path` and row count (`rows`)."""

    name: str
    source: str
    path: str
    rows: int


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    corpus_path: str,
    output_path: str,
) -> list[StageResult]:
    """Run named stages in order on the documents in `corpus_path`, writing each to `output_path`.

    A stage is complete once its commit marker is written, after its Parquet output. Completed
    stages are skipped, even if the corpus has since changed. Each attempt writes to a new folder,
    so nothing is overwritten and output from interrupted attempts is never read. Scratch files are
    removed as soon as a stage finishes. An empty result counts as a completed stage with 0 rows.

    Raises:
        ValueError: If `output_path` contains results from a different corpus or stage sequence.
    """
    output_folder = Folder(spark, output_path).create()
    source = Folder(spark, corpus_path).uri
    results = []
    for stage_number, (name, stage) in enumerate(stages, 1):
        marker_name = f"stage-{stage_number}.json"
        if not output_folder.has(marker_name):
            input_df = (
                spark.read.parquet(source)
                if results
                else read_documents(spark, corpus_path)
            )
            path = f"{output_folder.uri}/{stage_number}-{name}-{uuid.uuid4().hex}"
            with scratch_scope():
                stage(spark, input_df, corpus_path).write.parquet(path)
            new_result = StageResult(
                name, source, path, spark.read.parquet(path).count()
            )
            output_folder.create_text(marker_name, json.dumps(new_result._asdict()))
        result = StageResult(**json.loads(output_folder.read_text(marker_name)))
        if (result.name, result.source) != (name, source):
            raise ValueError(
                f"{output_path} holds {result.name} of {result.source} as stage {stage_number}"
            )
        results.append(result)
        source = result.path
    return results
