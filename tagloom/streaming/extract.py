"""Run the extract as a streaming job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tagloom.operators.extract import extract
from tagloom.settings import Selection
from tagloom.streaming import runtime


def start_extract_stream(
    questions: DataFrame,
    selection: Selection,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Filter and clean incoming questions and append them to the Parquet table ``output``.

    The query is stateless and has no shuffle. The file sink's log makes batch replays idempotent.
    """
    writer = (
        extract(questions, selection)
        .writeStream.format("parquet")
        .option("path", output)
    )
    return runtime.start(questions.sparkSession, writer, checkpoint, interval)
