"""Checkpoints of pipeline stage results, used to resume an interrupted run.

Each attempt at a stage writes to its own Parquet folder, then commits by recording the folder name
in the marker file `<stage>.done`. Partial output from an interrupted attempt is never read.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from retail_mart.sources.files import Folder, literal_path

_CORPUS_MARKER_FILE = "corpus.txt"


class StageResults:
    """Checkpoint store at `path`, bound to the `corpus` folder it was first opened with."""

    def __init__(self, spark: SparkSession, path: str, corpus: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        corpus = Folder(spark, corpus).path
        if not self._folder.exists(_CORPUS_MARKER_FILE):
            self._folder.create_text(_CORPUS_MARKER_FILE, corpus)
        elif (stored := self._folder.read_text(_CORPUS_MARKER_FILE)) != corpus:
            raise ValueError(
                f"{self._folder.path} holds results for {stored}, not for {corpus}."
            )

    def has(self, stage: str) -> bool:
        return self._folder.exists(f"{stage}.done")

    def path(self, stage: str) -> str:
        attempt_dir = self._folder.read_text(f"{stage}.done")
        return f"{self._folder.path}/{attempt_dir}"

    def read(self, stage: str) -> DataFrame:
        return self._spark.read.parquet(literal_path(self.path(stage)))

    def write(self, stage: str, rows: DataFrame) -> None:
        attempt_dir = f"{stage}-{uuid4().hex}"
        rows.write.parquet(f"{self._folder.path}/{attempt_dir}")
        self._folder.create_text(f"{stage}.done", attempt_dir)
