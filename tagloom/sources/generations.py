"""Non-destructive folder overwrites using numbered generations.

Each write goes to a new subfolder of ``generations`` and becomes the folder's current contents once
committed. A failed write leaves the previous contents visible, and in-flight readers keep their
files. Cleanup of superseded generations is left to the owner's retention policy.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import SparkSession

from tagloom.sources.folders import SUCCESS_MARKER, Folder
from tagloom.sources.snapshots import NumberedFolders

_GENERATIONS_DIR = "generations"
_GENERATION_PATTERN = rf"{_GENERATIONS_DIR}/[0-9]{{10}}-[0-9a-f]{{8}}/"


def new_generation_path(spark: SparkSession, path: str) -> str:
    """Return an unused path for the next generation, which becomes current once it has a success marker."""
    generations = _generation_folders(spark, path)
    return generations.new(
        1 + max((number for number, _ in generations.begun()), default=0)
    ).path


def resolve_current_folder(spark: SparkSession, path: str) -> str:
    """Return the path of the latest committed generation, or ``path`` itself if there is none."""
    return next(
        (folder.path for _, folder in _generation_folders(spark, path).finished()), path
    )


def current_paths_pattern(paths: Iterable[str]) -> str:
    """Build a regex, valid in Python and Java, that excludes superseded and uncommitted relative paths.

    ``paths`` are relative paths in the same directory tree and must include all its success markers.
    """
    markers = (
        re.fullmatch(f"(?s)((?:.*/)?){_GENERATION_PATTERN}{SUCCESS_MARKER}", path)
        for path in sorted(paths)
    )
    latest_by_folder = {
        marker[1]: marker[0].removesuffix(SUCCESS_MARKER)
        for marker in markers
        if marker
    }
    exclude_pattern = "|".join(
        [f"(?:.*/)?{_GENERATION_PATTERN}", *map(re.escape, latest_by_folder)]
    )
    include_pattern = "|".join(
        [*map(re.escape, latest_by_folder.values()), f"(?!{exclude_pattern})"]
    )
    return f"(?s)^(?:{include_pattern})"


def _generation_folders(spark: SparkSession, path: str) -> NumberedFolders:
    return NumberedFolders(Folder(spark, path) / _GENERATIONS_DIR)
