"""Writing made-up downloads, and watching which of them the tasks touch."""

from collections import Counter
from pathlib import Path

import pytest
from pyarrow import fs

BAR_HEADER = "Date,Open,High,Low,Close,Volume,Dividends,Stock Splits\n"


def write_files(root: Path | str, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        Path(root, name).parent.mkdir(parents=True, exist_ok=True)
        Path(root, name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def quote_file(
    fetch_id: int, ticker: str, day: int, folder: str = ""
) -> dict[str, str]:
    name = f"quote_payloads/{folder}{fetch_id}_202506{day:02}T090000_{ticker}.json"
    return {name: f'{{"shortName": "fetch {fetch_id}"}}'}


def bar_file(
    fetch_id: int, ticker: str, day: int, folder: str = "", more: str = ""
) -> dict:
    """A history of one bar, whose close is the fetch id."""
    name = f"price_bars/{folder}{fetch_id}_202506{day:02}T090000_{ticker}.csv"
    return {name: f"{BAR_HEADER}2025-06-01,1,1,1,{fetch_id},7,0,0\n{more}"}


class FileAccessTracker:
    """Has the tasks log every folder that they list and every file that they open."""

    def __init__(self, monkeypatch: pytest.MonkeyPatch, logs: Path):
        self._logs, self._seen = logs, Counter()

        class Logged:
            def get_file_info(self, selector):
                if isinstance(selector, fs.FileSelector):
                    with open(logs / "listed", "a") as log:
                        log.write(f"{selector.base_dir}\n")
                return fs.LocalFileSystem().get_file_info(selector)

            def open_input_stream(self, path, **options):
                with open(logs / "opened", "a") as log:
                    log.write(f"{path}\n")
                return fs.LocalFileSystem().open_input_stream(path, **options)

        def open_logged(uri):
            return Logged(), uri.removeprefix("file:")

        for module in ("functions.files", "sources.listing", "sources.download_stream"):
            monkeypatch.setattr(f"tickerloom.{module}.open_file_system", open_logged)

    def listed(self) -> list[str]:
        """The folders that were listed since the last call."""
        return self._new_lines("listed")

    def opened(self) -> list[str]:
        """The names of the files that were opened since the last call, once for each time."""
        return sorted(Path(path).name for path in self._new_lines("opened"))

    def _new_lines(self, name: str) -> list[str]:
        (self._logs / name).touch()
        lines = (self._logs / name).read_text().splitlines()[self._seen[name] :]
        self._seen[name] += len(lines)
        return lines
