"""Where jobs keep durable intermediate state (models, checkpoints, outputs).

Everything durable goes under the cluster's shared checkpoint folder, read from
the session (`spark.checkpoint.dir`). Only a local-mode session without that
setting gets a private folder of its own; a cluster session without it is an
error, because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state, set up once per session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # SparkContext appends a per-application subfolder; keep the parent.
        return current.rsplit("/", 1)[0] if _looks_app_specific(current) else current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors; "
                "churnwise keeps models and checkpoints there"
            )
        configured = _LOCAL_FALLBACK.get(sc.applicationId)
        if configured is None:
            configured = tempfile.mkdtemp(prefix="churnwise-")
            _LOCAL_FALLBACK[sc.applicationId] = configured
    sc.setCheckpointDir(configured)
    return configured


def _looks_app_specific(path: str) -> bool:
    last = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        uuid.UUID(last)
        return True
    except ValueError:
        return False


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. work_path(spark, "models", "lifetime")."""
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, "churnwise", *parts])


def is_local_path(path: str) -> bool:
    """True when Python workers can reach `path` through the local file system."""
    return path.startswith("/") or path.startswith("file:")


def local_fs_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def new_run_path(spark: SparkSession, kind: str) -> str:
    """A fresh folder for one run's outputs, never shared with another run."""
    return work_path(spark, "runs", f"{kind}-{uuid.uuid4().hex[:12]}")


def ensure_local_dir(path: str) -> None:
    if is_local_path(path):
        os.makedirs(local_fs_path(path), exist_ok=True)
