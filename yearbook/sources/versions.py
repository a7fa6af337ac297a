"""Atomic commits for Parquet folders using versioned manifests."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from yearbook.sources.folder import Folder

_VERSION_FILE_PATTERN = re.compile(r"\d{10}\.json")
_DATA_FOLDER_PATTERN = re.compile(r"v(?P<number>\d{10})-[0-9a-f]{12}")


@dataclass(frozen=True)
class VersionLog:
    """A log of numbered manifest files that list the data folders of each version.

    A writer writes new folders first and the manifest last, so readers never see uncommitted data
    and an interrupted writer leaves only unreferenced folders. Only one writer at a time is
    supported; a commit fails if another writer has already published that version number.
    """

    root: Folder

    @property
    def _pointers(self) -> Folder:
        return self.root / "_versions"

    def latest(self) -> int:
        """Return the latest version number, or 0 if there is none."""
        file_names = filter(_VERSION_FILE_PATTERN.fullmatch, self._pointers.names())
        return max((int(name.removesuffix(".json")) for name in file_names), default=0)

    def read(self, version_number: int) -> dict[str, Any]:
        return json.loads(self._pointers.read_text(f"{version_number:010d}.json"))

    def publish(self, version_number: int, manifest: dict[str, Any]) -> None:
        self._pointers.create_text(
            f"{version_number:010d}.json", json.dumps(manifest, indent=2)
        )

    @staticmethod
    def new_folder_name(version_number: int) -> str:
        """Generate a folder name that is unique across attempts to write the same version."""
        return f"v{version_number:010d}-{uuid.uuid4().hex[:12]}"

    def unused(self, keep_versions: int, parents: Sequence[Folder] = ()) -> list[str]:
        """List folders not needed by the latest ``keep_versions`` versions or an active writer.

        Searches ``parents`` if given, otherwise the root.
        """
        latest_version = self.latest()
        retained_manifests = [
            self.read(number)
            for number in range(
                latest_version, max(latest_version - max(keep_versions, 1), 0), -1
            )
        ]
        referenced_folders = {
            match[0]
            for match in _DATA_FOLDER_PATTERN.finditer(json.dumps(retained_manifests))
        }
        return [
            (parent / match[0]).uri
            for parent in parents or [self.root]
            for match in filter(
                None, map(_DATA_FOLDER_PATTERN.fullmatch, parent.names())
            )
            if int(match["number"]) <= latest_version
            and match[0] not in referenced_folders
        ]
