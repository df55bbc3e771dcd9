"""Writing finished files from tasks into storage that the whole cluster sees."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


def open_input(uri: str):
    """A seekable reader of the file at `uri`, in any store pyarrow can reach."""
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)


@contextmanager
def committed_file(uri: str) -> Iterator:
    """Write under a temporary name and take the final name only when all is written.

    Two attempts of one task never write to the same temporary file, and
    whichever ends last replaces an equal file, so a lost executor or a
    speculative attempt leaves no partial file under the final name.
    """
    store, path = fs.FileSystem.from_uri(uri)
    folder, _, name = path.rpartition("/")
    store.create_dir(folder, recursive=True)
    temporary = f"{folder}/_{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(temporary) as out:
        yield out
    store.move(temporary, path)
