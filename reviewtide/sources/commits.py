"""Table commit log. Each commit writes one small state file, and only the latest is ever read."""

import json
import uuid
from typing import NamedTuple

from reviewtide.sources.files import Folder


class Load(NamedTuple):
    """A single write: directories for its data (`rows`) and the keys whose earlier rows it deletes (`withdraws`)."""

    version: int
    rows: str | None
    withdraws: str | None = None


class State(NamedTuple):
    """Table state: the active `loads`, the id ranges of committed `batches`, and the last writer's `notes`."""

    version: int
    loads: tuple[Load, ...]
    batches: tuple[tuple[int, int], ...]
    notes: dict

    def has_batch(self, batch_id: int) -> bool:
        return any(start <= batch_id <= end for start, end in self.batches)

    def with_batch(self, batch_id: int) -> "State":
        mergeable = [
            span for span in self.batches if span[0] - 1 <= batch_id <= span[1] + 1
        ]
        bounds = [batch_id, *(bound for span in mergeable for bound in span)]
        return self._replace(
            batches=(
                *(span for span in self.batches if span not in mergeable),
                (min(bounds), max(bounds)),
            )
        )


class CommitLog:
    """Log of table states. Versions are contiguous, so exponential search finds the latest without listing files."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._known = State(0, (), (), {})

    def latest(self) -> State:
        version, step = self._known.version, 1
        while self._folder.has(_name(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            if self._folder.has(_name(version + step)):
                version += step
        if version != self._known.version:
            payload = json.loads(self._folder.read_text(_name(version)))
            loads = tuple(Load(*load[:3]) for load in payload["parts"])
            batches = tuple(map(tuple, payload["batches"]))
            self._known = State(version, loads, batches, payload.get("notes", {}))
        return self._known

    def commit(self, state: State) -> None:
        """Commit a new state with a single rename."""
        if self._folder.has(_name(state.version)):
            raise RuntimeError(f"another writer has changed {self._folder.path}")
        temp_name = f"_commits/_{uuid.uuid4().hex}.tmp"
        payload = {"parts": state.loads, "batches": state.batches, "notes": state.notes}
        self._folder.write_text(temp_name, json.dumps(payload))
        self._folder.move(temp_name, _name(state.version))
        self._known = state


def _name(version: int) -> str:
    return f"_commits/{version:08d}.json"
