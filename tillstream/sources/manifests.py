"""Manifests that track a table's active parts. Read cost is independent of how many parts were ever written.

Each commit writes the next sequentially numbered file, listing the parts that are active as of that commit.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from tillstream.sources.folders import Folder

# Per-process cache of each folder's manifest count. Only used as the starting point when searching for the latest.
_last_seen: dict[str, int] = {}


class Part(NamedTuple):
    """A directory containing the data written by versions ``first`` through ``last``."""

    first: int
    last: int
    has_data: bool = True

    @property
    def name(self) -> str:
        """The directory name."""
        return f"part={self.first:016d}_{self.last:016d}"

    def replaces(self, other: "Part") -> bool:
        """Return whether this part's version range strictly contains that of ``other``."""
        return (
            self.first <= other.first
            and other.last <= self.last
            and self.name != other.name
        )


class Manifests:
    """The manifest log of the table stored in ``folder``."""

    def __init__(self, folder: Folder):
        self._folder = folder / "_manifests"

    def parts(self, up_to: int | None = None) -> list[Part]:
        """Return the active parts, oldest first, as of the latest commit with no version above ``up_to``."""
        for manifest_number in range(self._count(), 0, -1):
            parts = [
                Part(*part)
                for part in json.loads(self._file(manifest_number).read_text())
            ]
            if up_to is None or parts[-1].last <= up_to:
                return parts
        return []

    def commit(self, parts: Sequence[Part]) -> None:
        """Commit ``parts`` as the active parts. No-op if they or a newer version are already active, as on a retry."""
        active_parts = self.parts()
        if not active_parts or (
            active_parts[-1].last <= parts[-1].last and active_parts != parts
        ):
            self._file(self._count() + 1).write_text(json.dumps(parts))

    def _file(self, manifest_number: int) -> Folder:
        return self._folder / f"{manifest_number:012d}.json"

    def _count(self) -> int:
        """Count the manifests. Numbering is contiguous, so an exponential search avoids a directory listing."""
        count = _last_seen.get(self._folder.path, 0)
        step = 1
        if count and not self._file(count).exists():
            count = 0
        while self._file(count + step).exists():
            count, step = count + step, 2 * step
        while step := step // 2:
            count += step * self._file(count + step).exists()
        _last_seen[self._folder.path] = count
        return count
