"""Persistent tracking of the numbered steps that a job has completed."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from barkeep.storage import folders


@dataclass(frozen=True)
class ProgressTracker:
    """Writes one empty marker file per completed step, so that recording a step is atomic."""

    spark: SparkSession
    path: str

    def finished(self) -> set[int]:
        return {
            int(name)
            for name in folders.list_child_names(self.spark, self.path)
            if name.isdigit()
        }

    def record(self, step: int) -> None:
        marker_path = f"{self.path}/{step}"
        if not folders.exists(self.spark, marker_path):
            folders.write_new_text(self.spark, marker_path, "")
