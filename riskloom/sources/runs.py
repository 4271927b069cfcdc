"""Numbered run folders for artifacts that must be published as a complete, consistent set.

Each run writes to its own folder and commits by writing a manifest of its artifacts. An interrupted
run has no manifest and is ignored, and earlier runs are never modified.
"""

import logging
import re
from collections.abc import Sequence

from pyspark.sql import SparkSession

from riskloom.runtime import create_small_dataframe
from riskloom.schemas import STRING, schema
from riskloom.sources.folders import is_write_complete, list_folder

_MANIFEST_SCHEMA = schema(part=STRING)
_RUN_NAME_PATTERN = re.compile(r"run-\d{6}")

_log = logging.getLogger(__name__)


class IncompleteRunError(RuntimeError):
    """There is no finished run, or a part of it has gone missing."""


def start_run(spark: SparkSession, root: str) -> str:
    """Return the folder path for the next run under `root`."""
    run_numbers = [
        int(name.removeprefix("run-")) for name in _list_run_names(spark, root)
    ]
    return f"{root}/run-{1 + max(run_numbers, default=0):06d}"


def finish_run(spark: SparkSession, run_path: str, artifacts: Sequence[str]) -> None:
    """Publish the run by writing its manifest. `artifacts` are its Spark output subfolders."""
    _require_artifacts(spark, run_path, artifacts)
    manifest_df = create_small_dataframe(
        spark, [(name,) for name in artifacts], _MANIFEST_SCHEMA
    )
    manifest_df.coalesce(1).write.json(f"{run_path}/manifest")
    _log.info("published %s", run_path)


def resolve_finished_run(
    spark: SparkSession, path: str, required_artifacts: Sequence[str] = ()
) -> str:
    """Return the run at `path`, or the latest finished run under it, after checking its artifacts."""
    candidates = [
        path,
        *(f"{path}/{name}" for name in reversed(_list_run_names(spark, path))),
    ]
    run_path = next(
        (run for run in candidates if is_write_complete(spark, f"{run}/manifest")), None
    )
    if run_path is None:
        raise IncompleteRunError(f"no finished run in {path}")
    artifacts = [
        row.part
        for row in spark.read.json(f"{run_path}/manifest", _MANIFEST_SCHEMA).collect()
    ]
    _require_artifacts(spark, run_path, sorted({*artifacts, *required_artifacts}))
    return run_path


def _list_run_names(spark: SparkSession, root: str) -> list[str]:
    return [
        name for name in list_folder(spark, root) if _RUN_NAME_PATTERN.fullmatch(name)
    ]


def _require_artifacts(
    spark: SparkSession, run_path: str, artifacts: Sequence[str]
) -> None:
    missing = [
        name for name in artifacts if not is_write_complete(spark, f"{run_path}/{name}")
    ]
    if missing:
        raise IncompleteRunError(f"{run_path} lacks {', '.join(missing)}")
