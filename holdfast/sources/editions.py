"""Atomic publishing of versioned outputs.

Outputs are never overwritten in place. Each attempt writes a new version directory and adds a commit
marker last, and readers use the latest version that has a marker. A job that fails partway through
therefore leaves the previous version readable, on both object stores and HDFS.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from holdfast.files import exists, list_folder, read_text, write_text

_VERSION_PATTERN = re.compile(r"edition-([0-9]+)-[0-9a-f]+")
_METADATA_FILE = "_NOTE.json"
_PUBLISHED_MARKER = "_PUBLISHED"

# Writes a version to the given path and optionally returns metadata to store with it.
Writer = Callable[[str], dict[str, Any] | None]


@dataclass(frozen=True)
class PublishedVersion:
    """A committed version of an output, with its writer's metadata in ``note``."""

    path: str
    note: dict[str, Any]


def _list_version_attempts(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """List the number and path of every version in ``folder``, published or not, newest first."""
    matches = [
        (_VERSION_PATTERN.fullmatch(entry.name), entry)
        for entry in list_folder(spark, folder)
    ]
    return sorted(
        ((int(match[1]), entry.path) for match, entry in matches if match), reverse=True
    )


def get_current_version(spark: SparkSession, folder: str) -> PublishedVersion | None:
    """Return the latest published version in ``folder``, or None if there is none."""
    for _, path in _list_version_attempts(spark, folder):
        if exists(spark, f"{path}/{_PUBLISHED_MARKER}"):
            return PublishedVersion(
                path, json.loads(read_text(spark, f"{path}/{_METADATA_FILE}"))
            )
    return None


def superseded_editions(spark: SparkSession, folder: str) -> list[str]:
    """List the paths of versions older than the current one, which a retention policy can delete."""
    current_version = get_current_version(spark, folder)
    paths = [path for _, path in _list_version_attempts(spark, folder)]
    return paths[paths.index(current_version.path) + 1 :] if current_version else []


def publish(
    spark: SparkSession, folder: str, write: Writer, **note: Any
) -> PublishedVersion:
    """Call ``write`` to create a new version in ``folder``, then commit it as the current version."""
    next_number = (
        max((number for number, _ in _list_version_attempts(spark, folder)), default=0)
        + 1
    )
    path = f"{folder}/edition-{next_number:05d}-{uuid.uuid4().hex[:8]}"
    note |= write(path) or {}
    write_text(spark, f"{path}/{_METADATA_FILE}", json.dumps(note))
    write_text(spark, f"{path}/{_PUBLISHED_MARKER}", "")
    return PublishedVersion(path, note)


def publish_if_changed(
    spark: SparkSession, folder: str, fingerprint: str, write: Writer
) -> PublishedVersion:
    """Publish a new version unless the current one has the same ``fingerprint``.

    The fingerprint is any string that changes with the inputs. Skipping unchanged outputs makes jobs resumable.
    """
    current_version = get_current_version(spark, folder)
    if current_version and current_version.note.get("recipe") == fingerprint:
        return current_version
    return publish(spark, folder, write, recipe=fingerprint)
