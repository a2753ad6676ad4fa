"""A small, versioned JSON document with atomic commits."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from lakeferry.errors import StateError
from lakeferry.storage.files import Folder


def parse_document(text: str, source: str) -> dict:
    """Parse a JSON object. Raises StateError for any other input, including empty text."""
    try:
        document = json.loads(text)
    except ValueError as error:
        raise StateError(f"{source} is empty or corrupt: {error}") from error
    if not isinstance(document, dict):
        raise StateError(f"{source} is not a JSON object")
    return document


class Journal:
    """A commit log of numbered document versions, where the highest is current. Assumes a single writer."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def version(self) -> int:
        """Return the current version number, or 0 before the first commit."""
        name = self._folder.last_name("[0-9]*.json")
        return int(name.removesuffix(".json")) if name else 0

    def read(self, version: int | None = None) -> dict:
        version = self.version() if version is None else version
        if version == 0:
            return {}
        name = self._name(version)
        return parse_document(self._folder.read_text(name), self._folder / name)

    def commit(self, document: dict, after: int) -> None:
        """Commit version `after + 1`. Raises CommitError if that version already exists."""
        self._folder.write_text(self._name(after + 1), json.dumps(document))

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:012d}.json"
