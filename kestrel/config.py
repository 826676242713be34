"""Where jobs put what they write.

Jobs never pick a machine-local folder. Output, catalog and checkpoint roots come
from the session:

* ``spark.kestrel.outputDir`` -- root for job output folders; when unset, a
  ``kestrel`` folder under ``spark.sql.warehouse.dir`` (a shared location on a
  cluster).
* ``spark.checkpoint.dir`` (or the context's checkpoint directory) -- root for
  checkpoints that cut lineage and for streaming progress; when unset, a
  ``checkpoints`` folder under the output root, set on the context once.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.kestrel.outputDir"


def _strip_slash(path: str) -> str:
    return path[:-1] if path.endswith("/") and len(path) > 1 else path


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs, read from the session."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = _strip_slash(spark.conf.get("spark.sql.warehouse.dir")) + "/kestrel"
    return _strip_slash(root)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set under the output root only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return _strip_slash(current)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = configured or output_root(spark) + "/checkpoints"
    sc.setCheckpointDir(root)
    return _strip_slash(sc.getCheckpointDir() or root)


def run_id() -> str:
    """A unique, time-ordered id for one run of a job."""
    now = _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S") + "_" + uuid.uuid4().hex[:8]


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{_strip_slash(tables_dir)}/{name}.parquet"
