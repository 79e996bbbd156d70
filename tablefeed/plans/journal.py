"""Small JSON files in the shared folder that tell a later run what an earlier one did."""

from __future__ import annotations

import json

from tablefeed.sources import archives as ar


class Journal:
    """Named entries in a folder. An entry appears whole or not at all."""

    def __init__(self, folder: str):
        self.fs, self.base = ar.filesystem(folder)

    def _path(self, step: str) -> str:
        return f"{self.base}/{step}.json"

    def get(self, step: str) -> dict | None:
        from pyarrow import fs

        if self.fs.get_file_info(self._path(step)).type == fs.FileType.NotFound:
            return None
        with self.fs.open_input_stream(self._path(step)) as f:
            return json.loads(f.read().decode("utf-8"))

    def done(self, step: str, **payload) -> dict:
        self.fs.create_dir(self.base, recursive=True)
        tmp = self._path(f"_{step}")
        with self.fs.open_output_stream(tmp) as f:
            f.write(json.dumps(payload).encode("utf-8"))
        self.fs.move(tmp, self._path(step))
        return payload

    def steps(self) -> list[str]:
        """Names of all entries, in order."""
        from pyarrow import fs

        files = self.fs.get_file_info(fs.FileSelector(self.base, allow_not_found=True))
        return sorted(f.base_name[: -len(".json")] for f in files if f.base_name.endswith(".json") and not f.base_name.startswith("_"))

    def latest(self) -> dict | None:
        """The last of the entries written by :meth:`append`."""
        steps = self.steps()
        return self.get(steps[-1]) if steps else None

    def append(self, **payload) -> None:
        """Add an entry after all others."""
        steps = self.steps()
        self.done(f"{int(steps[-1]) + 1 if steps else 0:010d}", **payload)
