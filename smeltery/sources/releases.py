"""A commit log of numbered release files. Each release switches the live tables atomically."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from smeltery.schemas import Table
from smeltery.sources.files import Location


class ConcurrentWriteError(RuntimeError):
    """Another job modified a table after it was read and before the update was published."""


@dataclass(frozen=True)
class TableSnapshot:
    """A table version: the first ``batches`` of one ``load``, excluding those never published.

    For a summary table, ``source`` records the ``version`` of the table it was computed from.
    """

    table: Table
    load: str | None = None
    batches: int = 0
    abandoned: list[int] = field(default_factory=list)
    has_replacements: bool = False
    source: str | None = None

    @property
    def version(self) -> str:
        return f"{self.load}#{self.batches}"


@dataclass(frozen=True)
class Release:
    """The live snapshot of every table, and the last batch committed by each stream."""

    number: int = 0
    tables: dict[str, TableSnapshot] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    def __contains__(self, table: Table) -> bool:
        return str(table) in self.tables

    def contents(self, table: Table) -> TableSnapshot:
        return self.tables.get(str(table), TableSnapshot(table))


@dataclass(frozen=True)
class StagedChange:
    """Rows that have been written but are not visible to readers until published."""

    contents: TableSnapshot
    rows_written: int = 0
    based_on: TableSnapshot | None = None

    @property
    def table(self) -> Table:
        return self.contents.table

    def derived_from(self, release: Release) -> StagedChange:
        """Return a copy that fails to commit if the table has changed since ``release``."""
        return replace(self, based_on=release.contents(self.table))

    def reflecting(self, source: TableSnapshot) -> StagedChange:
        """Return a copy that records the version of the snapshot its rows were computed from."""
        return replace(self, contents=replace(self.contents, source=source.version))


class ReleaseLog:
    """A warehouse's release files, numbered consecutively so no directory listing is needed."""

    def __init__(self, folder: Location) -> None:
        self._folder = folder
        self._known = Release()

    def latest(self) -> Release:
        """Find the latest release by exponential search, starting from the cached one."""
        release = self._known
        number, step = release.number, 1
        while self._file(number + step).exists():
            number, step = number + step, step * 2
        while step := step // 2:
            number += step * self._file(number + step).exists()
        if number > release.number:
            release = self._known = _parse_release(self._file(number).read_text())
        return release

    def add(
        self, changes: Sequence[StagedChange], batches: Mapping[str, int]
    ) -> Release:
        """Commit the next release. If another job commits first, retry on top of its release."""
        while True:
            current = self.latest()
            for change in changes:
                if change.based_on not in (None, current.contents(change.table)):
                    raise ConcurrentWriteError(
                        f"{change.table} changed while it was being updated"
                    )
            tables = current.tables | {
                str(change.table): change.contents for change in changes
            }
            next_release = Release(
                current.number + 1, tables, {**current.batches, **batches}
            )
            try:
                self._file(next_release.number).create_text(
                    json.dumps(asdict(next_release))
                )
            except FileExistsError:
                continue
            self._known = next_release
            return next_release

    def _file(self, number: int) -> Location:
        return self._folder / f"{number:010d}.json"


def _parse_release(text: str) -> Release:
    payload = json.loads(text)
    tables = {
        name: TableSnapshot(**snapshot | {"table": Table(**snapshot["table"])})
        for name, snapshot in payload["tables"].items()
    }
    return Release(payload["number"], tables, payload["batches"])
