"""A durable, append-only commit log of small JSON entries."""

from bisect import bisect_left
from dataclasses import dataclass

from vitrine.storage.folder import Folder


@dataclass(frozen=True)
class CommitLog:
    """A log stored as consecutively numbered JSON files. Entries are immutable and written atomically."""

    folder: Folder

    def add(self, entry: dict) -> None:
        self.folder.write_json(_file(self._length()), entry)

    def latest(self) -> dict | None:
        length = self._length()
        return self.folder.read_json(_file(length - 1)) if length else None

    def entries(self) -> list[dict]:
        return [self.folder.read_json(_file(index)) for index in range(self._length())]

    def _length(self) -> int:
        """Return the first unused index, using exponential search to avoid listing a long log."""

        def is_unused(index: int) -> bool:
            return not (self.folder / _file(index)).exists()

        upper_bound = 0
        while not is_unused(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, lo=(upper_bound + 1) // 2, key=is_unused
        )


def _file(index: int) -> str:
    return f"{index:010d}.json"
