"""An append-only log of a job's completed work, such as applied loads or saved models."""

import json

from pyspark.sql import SparkSession

from topupflow import storage


class Journal:
    """A directory of sequentially numbered JSON files, one per entry. Entries are written atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def _files(self) -> list[str]:
        return storage.glob(self._spark, f"{self._folder}/*.json")

    def append(self, **entry: object) -> None:
        storage.ManagedPath(
            self._spark, f"{self._folder}/{len(self._files()):08}.json"
        ).write_note(json.dumps(entry))

    def last(self) -> dict | None:
        files = self._files()
        return (
            json.loads(storage.read_metadata_file(self._spark, files[-1]))
            if files
            else None
        )
