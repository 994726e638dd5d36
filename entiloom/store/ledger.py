"""A small JSON state shared by jobs under optimistic concurrency, stored as one file per version."""

import json
from collections.abc import Callable
from threading import Lock

from entiloom.store.files import Folder

# Serializes commits from one application's streams and threads, even where a rename can overwrite a file.
_PUBLISH_LOCK = Lock()


class VersionLog:
    """Versioned JSON state stored in the subdirectory ``name``. Version 0 is the empty object."""

    def __init__(self, folder: Folder, name: str) -> None:
        self._folder, self._name = folder, name
        self._latest: tuple[int, dict] = (0, {})

    def latest(self) -> tuple[int, dict]:
        """Return the latest version number and its state."""
        latest = self._latest
        # Version numbers are contiguous, so exponential search finds the latest without a directory listing.
        version, step = latest[0], 1
        while step:
            if self._folder.has(self._file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != latest[0]:
            latest = self._latest = version, json.loads(
                self._folder.read_text(self._file(version))
            )
        return latest

    def update(self, update_fn: Callable[[dict], dict]) -> dict:
        """Apply ``update_fn`` to the latest state and commit the result, retrying on a write conflict."""
        attempted_version = None
        with _PUBLISH_LOCK:
            while True:
                version, state = self.latest()
                if version == attempted_version:
                    raise OSError(
                        f"cannot publish {self._file(version + 1)} in {self._folder.path}"
                    )
                new_state, attempted_version = update_fn(state), version
                if new_state == state or self._folder.publish_text(
                    self._file(version + 1), json.dumps(new_state)
                ):
                    return new_state

    def _file(self, version: int) -> str:
        return f"{self._name}/{version:012d}.json"
