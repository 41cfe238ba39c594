"""Versioned folders that become visible to readers only once committed.

Results are never overwritten in place. A writer writes the next ``version=N`` folder and then
creates a commit file in it, so after an interrupted write readers still see the previous version.
"""

from collections.abc import Iterator
from typing import Any, NamedTuple

from foliomill.storage.locations import Location

_PREFIX = "version="
_COMMIT_FILE = "_commit.json"


class Commit(NamedTuple):
    """A committed version, with the metadata that its writer recorded."""

    folder: Location
    details: dict[str, Any]


class Versions:
    """The versions of one table, model or export. Assumes a single writer at a time."""

    def __init__(self, root: Location):
        self.root = root
        self._last_begun = 0

    def names(self) -> list[str]:
        """List the names of all version folders, committed or not, newest first."""
        return list(self.root.names_descending(_PREFIX))

    def current(self) -> Commit | None:
        """Return the latest committed version, if there is one."""
        for name in self._newest_first():
            commit_file = self.root / f"{name}/{_COMMIT_FILE}"
            if commit_file.exists():
                return Commit(self.root / name, commit_file.read_json())
        return None

    def require_current(self) -> Commit:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        commit = self.current()
        if commit is None:
            raise FileNotFoundError(f"Nothing has been published in {self.root}")
        return commit

    def unfinished(self) -> Location | None:
        """Return the latest version folder if it is uncommitted."""
        latest = next(self._newest_first(), None)
        if latest is None or (self.root / f"{latest}/{_COMMIT_FILE}").exists():
            return None
        return self.root / latest

    def next_folder(self) -> Location:
        """Return the folder to write the next version to."""
        self._last_begun = (
            int(
                next(self._newest_first(), _format_version_name(0)).removeprefix(
                    _PREFIX
                )
            )
            + 1
        )
        return self.root / _format_version_name(self._last_begun)

    @staticmethod
    def commit(folder: Location, **metadata: Any) -> None:
        """Commit a fully written folder as the current version."""
        (folder / _COMMIT_FILE).create_json(metadata)

    def _newest_first(self) -> Iterator[str]:
        """Like ``names``, but count down from this writer's last version if it is still the latest.

        A streaming job therefore lists the table folder at startup, not on every micro-batch.
        """
        version = self._last_begun
        if not version or not self._has(version) or self._has(version + 1):
            yield from self.root.names_descending(_PREFIX)
            return
        while self._has(version):
            yield _format_version_name(version)
            version -= 1
        if version:
            yield from (
                name for name in self.names() if name < _format_version_name(version)
            )

    def _has(self, version: int) -> bool:
        return (self.root / _format_version_name(version)).exists()


def _format_version_name(version: int) -> str:
    return f"{_PREFIX}{version:09d}"
