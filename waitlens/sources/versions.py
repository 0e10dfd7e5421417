"""Versioned tables on shared storage.

A version of a table is a list of folders, one for each part of it (a year, for example), written down
in a small numbered manifest. Writers put new files into new folders and then add a manifest; readers
follow the latest one. So a reader sees either the old table or the new one, a write that fails leaves
the old one in use, and parts that did not change are shared between versions.

Old folders stay on disk, and with them the versions that name them, until their owner removes them;
`unused_folders` lists those that no manifest names.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from waitlens.sources.paths import located

MANIFESTS = "_versions"


class ConcurrentPublish(RuntimeError):
    """Another writer has added a version since this one read the table."""


@dataclass(frozen=True)
class Version:
    """Folders below the table's root by part, and notes for the next writer."""

    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


def new_folder(label: str = "") -> str:
    """A name for a folder that no other write uses; it reads as a partition column."""
    return f"version={label}{uuid.uuid4().hex[:12]}"


def version_numbers(spark: SparkSession, root: str) -> list[int]:
    filesystem, folder = located(spark, f"{root.rstrip('/')}/{MANIFESTS}")
    names = [x.getPath().getName() for x in filesystem.listStatus(folder)] if filesystem.exists(folder) else []
    return sorted(int(x.removesuffix(".json")) for x in names if x.endswith(".json") and x[0].isdigit())


def read_version(spark: SparkSession, root: str, number: int | None = None) -> Version | None:
    """A version by number, the latest unless given; None for a table that was never published."""
    if number is None:
        number = max(version_numbers(spark, root), default=None)
        if number is None:
            return None
    filesystem, manifest = located(spark, f"{root.rstrip('/')}/{MANIFESTS}/{number:08d}.json")
    stream = filesystem.open(manifest)
    try:
        content = json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    return Version(number, content["folders"], content["notes"])


def add_version(spark: SparkSession, root: str, before: Version | None, folders: dict[str, str],
                notes: dict | None = None) -> Version:
    """Make these folders the table's latest version, unless another writer came first.

    `before` is the version that the writer started from, None for a new table.
    """
    version = Version((before.number if before else 0) + 1, folders, notes or {})
    base = f"{root.rstrip('/')}/{MANIFESTS}"
    filesystem, draft = located(spark, f"{base}/.{uuid.uuid4().hex}.draft")
    _, manifest = located(spark, f"{base}/{version.number:08d}.json")
    stream = filesystem.create(draft, False)
    stream.write(bytearray(json.dumps({"folders": folders, "notes": version.notes}, indent=1).encode()))
    stream.close()
    # Unlike the file system's own rename, the file context's never replaces a file.
    hadoop = spark._jvm.org.apache.hadoop.fs
    overwrite = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    context = hadoop.FileContext.getFileContext(filesystem.makeQualified(draft).toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(filesystem.makeQualified(draft), filesystem.makeQualified(manifest), overwrite)
    except Exception as error:
        filesystem.delete(draft, False)
        if filesystem.exists(manifest):
            raise ConcurrentPublish(f"version {version.number} of {root} was published meanwhile") from error
        raise
    return version


def unused_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders of stopped writes: no version names them, and nothing reads them."""
    named = {folder.split("/")[0] for n in version_numbers(spark, root) for folder in read_version(spark, root, n).folders.values()}
    filesystem, top = located(spark, root)
    found = [x.getPath().getName() for x in filesystem.listStatus(top)] if filesystem.exists(top) else []
    return sorted(x for x in found if x.startswith("version=") and x not in named)
