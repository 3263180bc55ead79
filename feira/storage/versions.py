"""Replace datasets atomically, so an interrupted write leaves the previous version readable.

Spark's overwrite mode deletes before it writes and cannot read from the path it overwrites. Instead,
each write goes to a new folder and is committed by a small manifest that references that folder.
Nothing is deleted here; :meth:`VersionedFolder.superseded` lists what a retention policy may remove.
"""

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from feira.storage.files import HadoopFileSystem
from feira.storage.frames import Facts


@dataclass(frozen=True)
class Version:
    """A published snapshot of a dataset: its folders, relative to the root, and its metadata."""

    number: int
    folders: list[str]
    facts: Facts


def new_version_id() -> str:
    """Return a unique ID that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


class VersionedFolder:
    """A versioned dataset. If two writers start from the same version, the second to commit fails."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.files = HadoopFileSystem(spark, root)

    def current(self) -> Version | None:
        manifest_path = self.files.last_match(f"{self.root}/_published/*.json")
        return self._read(manifest_path) if manifest_path else None

    def numbered(self, number: int) -> Version:
        return self._read(self._record_path(number))

    def paths(self, version: Version) -> list[str]:
        return [f"{self.root}/{folder}" for folder in version.folders]

    def current_path(self) -> str | None:
        """Return the current version's path, if any. Only valid for datasets that are always replaced in full."""
        version = self.current()
        return self.paths(version)[0] if version else None

    def replace(self, write: Callable[[str], Facts]) -> Version:
        """Call ``write`` with a new folder path, then publish that folder with the metadata it returns."""
        previous = self.current()
        folder = f"version={new_version_id()}"
        return self.publish(previous, [folder], write(f"{self.root}/{folder}"))

    def publish(
        self, previous: Version | None, folders: list[str], metadata: Facts
    ) -> Version:
        version = Version(previous.number + 1 if previous else 1, folders, metadata)
        self.files.create(
            self._record_path(version.number), json.dumps(asdict(version), default=str)
        )
        return version

    def superseded(self) -> list[str]:
        """Return the folders of superseded versions and uncommitted writes."""
        version = self.current()
        active_paths = (
            {self.files.absolute(path) for path in self.paths(version)}
            if version
            else set()
        )
        all_paths = self.files.matches(f"{self.root}/version=*") + self.files.matches(
            f"{self.root}/*=*/version=*"
        )
        return [path for path in all_paths if path not in active_paths]

    def _record_path(self, number: int) -> str:
        return f"{self.root}/_published/{number:010d}.json"

    def _read(self, manifest_path: str) -> Version:
        return Version(**json.loads(self.files.read_text(manifest_path)))
