"""Validation and scoring of flow files as they are dropped into a folder."""

from pyspark.sql import DataFrame, SparkSession

from flowsentry.models.bundle import ModelBundle
from flowsentry.operators.csv_files import CsvFiles
from flowsentry.operators.frames import extend, materialise, aggregate_by
from flowsentry.operators.raw_layout import RawLayout
from flowsentry.operators.uploads import Uploads
from flowsentry.plans.uploads import score_rows
from flowsentry.session import run_concurrently
from flowsentry.sources.csv_folder import CsvFolder, file_key, parse_upload_lines
from flowsentry.sources.tables import read_raw_layout, read_table
from flowsentry.sources.workspace import Workspace
from flowsentry.streaming.job import StreamJob


class UploadScoring(StreamJob):
    """Appends scores and validation results for each upload_lines micro-batch, which must contain whole files."""

    def __init__(self, workspace: Workspace, layout: RawLayout, bundle: ModelBundle):
        super().__init__(workspace)
        self._layout, self._bundle = layout, bundle
        self._scores = workspace.section("scores")
        self._validation = workspace.section("validation")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self._store(parse_upload_lines(batch), f"{batch_id:012d}")

    def _store(self, files: CsvFiles, stage_name: str) -> None:
        uploads = Uploads(files, self._layout)
        rows = materialise(uploads.checked_rows())
        run_concurrently(
            self.workspace.spark,
            [
                lambda: self._scores.stage(
                    stage_name, score_rows(rows, self._bundle).write.parquet
                ),
                lambda: self._validation.stage(
                    stage_name, uploads.validation(rows).write.parquet
                ),
            ],
        )

    def scores(self) -> DataFrame:
        """Return the scores of all files processed so far."""
        return self._scores.all_tables()

    def blocked(self) -> DataFrame:
        """Return the validation results of the files that could not be scored."""
        return self._validation.all_tables().filter("status <> 'ok'")

    def result(self) -> DataFrame:
        return aggregate_by(
            self.scores(),
            ["upload_id", "class_name"],
            n_flows="count(*)",
            mean_confidence="avg(confidence)",
            n_called_attack="count_if(verdict = 'Attack')",
            n_anomalous="count_if(anomalous)",
        )


class DropFolderScoring(UploadScoring):
    """Upload scoring for the ``CsvFolder.watch`` stream, where uploads are identified by file name."""

    def __init__(
        self,
        workspace: Workspace,
        layout: RawLayout,
        bundle: ModelBundle,
        folder: CsvFolder,
    ):
        super().__init__(workspace, layout, bundle)
        self._folder = folder

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self._store(self._folder.as_uploads(batch), f"{batch_id:012d}")

    def record_unscanned(self) -> None:
        """Record empty and hidden files as blocked, once each, since they produce no rows in the stream."""
        lines = self._folder.placeholders(
            CsvFolder(self._folder.spark, self._folder.root).unscanned()
        )
        finished_stages = [
            name
            for name in self._validation.started()
            if self._validation.finished(name)
        ]
        if finished_stages:
            lines = extend(lines, upload_id=file_key("path")).join(
                self.blocked(), "upload_id", "left_anti"
            )
        lines = materialise(lines.drop("upload_id"))
        if not finished_stages or not lines.isEmpty():
            self._store(
                self._folder.as_uploads(lines), f"unscanned-{len(finished_stages):012d}"
            )


def stream_score_uploads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
    model_dir: str | None = None,
    quoted: bool = False,
) -> DataFrame:
    """Validate and score each upload as it arrives, and count its flows by predicted class.

    With ``csv_dir``, score the files added to that folder since the last run. An ``out_dir`` is
    pinned to the models of its first run, so it never mixes scores from different model bundles.
    """
    model_dir = model_dir or data_dir
    arguments = {"csv_dir": csv_dir, "model_dir": model_dir, "quoted": quoted}
    workspace = Workspace.open(spark, "stream_score_uploads", out_dir, **arguments)
    layout = read_raw_layout(spark, model_dir)
    bundle = ModelBundle.load(spark, model_dir)
    if csv_dir is None:
        lines = read_table(spark, data_dir, "upload_lines")
        return UploadScoring(workspace, layout, bundle).replay(lines, ["upload_id"])
    folder = CsvFolder(spark, csv_dir, quoted)
    job = DropFolderScoring(workspace, layout, bundle, folder)
    job.catch_up(folder.watch())
    job.record_unscanned()
    return job.result()
