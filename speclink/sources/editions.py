"""Publish multiple tables atomically as a versioned edition.

Tables are written to a new numbered directory under ``<base_dir>/editions``, which readers ignore until it contains
a commit marker. A failed or interrupted write therefore leaves existing tables unchanged, and in-progress reads
are unaffected. Previous editions are retained until an operator archives them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from speclink.sources import files

_PUBLISHED_MARKER = "_PUBLISHED"


def _list_numbered_editions(spark: SparkSession, base_dir: str) -> list[str]:
    return [
        name
        for name in files.list_names(spark, f"{base_dir}/editions")
        if name.partition("-")[0].isdigit()
    ]


def iter_published(spark: SparkSession, base_dir: str) -> Iterator[str]:
    """Iterate over the paths of the published editions under ``base_dir``, newest first."""
    paths = (
        f"{base_dir}/editions/{name}"
        for name in reversed(_list_numbered_editions(spark, base_dir))
    )
    return (
        path for path in paths if files.exists(spark, f"{path}/{_PUBLISHED_MARKER}")
    )


@contextmanager
def new_edition(spark: SparkSession, base_dir: str) -> Iterator[str]:
    """Yield the directory for a new edition. Publish it if the block succeeds, or delete it if the block raises."""
    latest_version = max(
        (
            int(name.partition("-")[0])
            for name in _list_numbered_editions(spark, base_dir)
        ),
        default=0,
    )
    edition_dir = (
        f"{base_dir}/editions/{latest_version + 1:08d}-{uuid.uuid4().hex[:12]}"
    )
    try:
        yield edition_dir
    except Exception:
        files.remove_owned_folder(spark, edition_dir)
        raise
    files.touch(spark, f"{edition_dir}/{_PUBLISHED_MARKER}")
