"""Score submitted files as they arrive."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.scoring import Scorer
from riskloom.schemas import BIGINT, DOUBLE, FILE_LINES, INT, STRING, schema
from riskloom.sources.submitted_files import (
    SCORING_LAYOUT,
    FileLayout,
    check_lines,
    build_hidden_file_rows,
    tag_text_blocks,
)
from riskloom.streaming.base import StreamJob

_SCORES_SCHEMA = schema(
    file_name=STRING, line_no=BIGINT, card_id=BIGINT, probability=DOUBLE, band=INT
)


def read_lines_stream(
    spark: SparkSession, path: str, max_files_per_batch: int = 1000
) -> DataFrame:
    """Stream the lines of CSV files arriving in a folder. A file never spans micro-batches."""
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_batch)
    return tag_text_blocks(reader.text(path, recursiveFileLookup=True), path)


class FileScoring(StreamJob):
    """Appends each file's scores to `scores` and its rejected lines to `quarantine`, exactly once.

    The input is `read_lines_stream`, or a stream of numbered lines that arrive as whole files.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        scorer: Scorer,
        layout: FileLayout = SCORING_LAYOUT,
    ) -> None:
        super().__init__(spark, output)
        self.scorer = scorer
        self.layout = layout
        self.scores = self.table("scores", _SCORES_SCHEMA)
        self.quarantine = self.table("quarantine", schema(FILE_LINES, reason=STRING))
        self.inbox = None

    def watch(self, input_dir: str, every: str | None = None) -> DataFrame:
        """Run the job on a folder, also quarantining the hidden files that Spark skips.

        Hidden files do not trigger a micro-batch, so they are detected on the next batch or start.
        """
        self.inbox = input_dir
        self._report_hidden_files()
        return self.run(read_lines_stream(self.spark, input_dir), every=every)

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        if self.inbox is not None:
            self._report_hidden_files()
        checked_lines = check_lines(batch_df, self.layout)
        self.quarantine.add(load_id, checked_lines.rejected)
        self.scores.add(load_id, self.scorer.score_lines(checked_lines.accepted))

    def result(self) -> DataFrame:
        return self.scores.read()

    def _report_hidden_files(self) -> None:
        hidden_df = build_hidden_file_rows(self.spark, self.inbox)
        quarantined_df = self.quarantine.read().filter("reason = 'hidden_file'")
        if not (
            new_hidden_df := hidden_df.join(quarantined_df, "file_name", "left_anti")
        ).isEmpty():
            rejected_df = check_lines(new_hidden_df, self.layout).rejected
            self.quarantine.add(f"hidden_{uuid.uuid4().hex}", rejected_df)
