"""Files of formats that Spark doesn't write, in the folder that all executors share."""

import posixpath
import uuid

from pyarrow import fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's address and the folder's path there."""
    return fs.FileSystem.from_uri(uri.replace("file:///", "/", 1) if uri.startswith("file:///") else uri)


def write_whole(folder: str, name: str, parts: list[bytes]) -> str:
    """Write a file that appears under its name only when complete, so a repeated task replaces it by its like."""
    store, path = open_folder(folder)
    store.create_dir(path, recursive=True)
    unfinished = posixpath.join(path, f".{name}.{uuid.uuid4().hex}")
    with store.open_output_stream(unfinished, compression=None) as out:
        for part in parts:
            out.write(part)
    store.move(unfinished, posixpath.join(path, name))
    return f"{folder.rstrip('/')}/{name}"


def open_file(address: str):
    """A file opened for reads at any place."""
    store, path = open_folder(address)
    return store.open_input_file(path)
