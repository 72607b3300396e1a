"""Commit log for a database folder: numbered commit files that record each table's location.

Writing one small file publishes a change atomically, so no folder rename is needed. Object stores expose the file
only once it is complete. On other file systems, a crash can leave a partial file, which readers skip. Each folder
supports a single writer at a time; a writer that detects a concurrent commit fails.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from keelbook.errors import OutputError
from keelbook.sources.location import Location

COMMITS_FOLDER = "_commits"


@dataclass(frozen=True)
class Commit:
    """Database state: name-to-path mappings for `tables`, `reports` and `staged` (not yet visible) tables.

    `last_ids` holds each table's identity high-water mark. `log` has one record for each change
    committed by the folder's job.
    """

    number: int = 0
    tables: Mapping[str, str] = field(default_factory=dict)
    last_ids: Mapping[str, int] = field(default_factory=dict)
    reports: Mapping[str, str] = field(default_factory=dict)
    staged: Mapping[str, str] = field(default_factory=dict)
    log: Sequence[Mapping[str, object]] = ()


def read_latest_commit(folder: Location) -> Commit:
    """Return the latest fully written commit, or an empty commit 0 if there is none."""
    for number in reversed(_list_commit_numbers(folder)):
        try:
            return Commit(**json.loads(_get_commit_file(folder, number).read_text()))
        except json.JSONDecodeError:
            continue
    return Commit()


def write_commit(folder: Location, state: Commit) -> Commit:
    """Write `state` as the next commit. `state.number` must identify its base commit, which must still be the latest."""
    new_commit = replace(state, number=max(_list_commit_numbers(folder), default=0) + 1)
    if read_latest_commit(folder).number != state.number:
        raise OutputError(f"another run has changed {folder} in the meantime")
    _get_commit_file(folder, new_commit.number).create_text(
        json.dumps(asdict(new_commit), indent=2)
    )
    return new_commit


def get_inherited_state(source: Location) -> Commit:
    """Return a new database's initial state: all tables and identity high-water marks from `source`."""
    state = read_latest_commit(source)
    parquet_paths = {
        name.removesuffix(".parquet"): f"{source}/{name}"
        for name in source.names()
        if name.endswith(".parquet")
    }
    return Commit(tables={**state.tables, **parquet_paths}, last_ids=state.last_ids)


def _list_commit_numbers(folder: Location) -> list[int]:
    return sorted(
        int(name.removesuffix(".json")) for name in (folder / COMMITS_FOLDER).names()
    )


def _get_commit_file(folder: Location, number: int) -> Location:
    return folder / f"{COMMITS_FOLDER}/{number:08}.json"
