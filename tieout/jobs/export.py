"""The export of all breaks, for the bank to investigate."""

import uuid

from pyspark.sql import DataFrame

from tieout.filesystem import FileSystem
from tieout.functions.trades import is_break
from tieout.sources.break_files import write_break_files

# An empty file by which a later run knows that a folder is an export.
EXPORT_MARKER_FILE = "_BREAK_EXPORT"


def export_breaks(report: DataFrame, folder: str) -> None:
    """Make the breaks of a report or comparison the whole content of ``folder``.

    The new export is written beside the folder and takes its place only once it is complete, so a month that no
    longer has breaks disappears and a failed write changes nothing. The earlier export is kept as
    ``<folder>.before-<run>``. Raises ``FileExistsError`` if the folder holds anything but an export.
    """
    files = FileSystem(report.sparkSession, folder)
    run = uuid.uuid4().hex[:12]
    folder = files.absolute(folder)
    if (
        files.exists(folder)
        and not files.exists(f"{folder}/{EXPORT_MARKER_FILE}")
        and files.size(folder)
    ):
        raise FileExistsError(f"{folder} holds something other than an export")
    draft = f"{folder}.draft-{run}"
    write_break_files(report.filter(is_break()), draft)
    files.publish(f"{draft}/{EXPORT_MARKER_FILE}", b"")
    if files.exists(folder):
        files.rename(folder, f"{folder}.before-{run}")
    files.rename(draft, folder)
