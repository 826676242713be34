"""Output and checkpoint locations come from the session."""

from __future__ import annotations

from kestrel.config import OUTPUT_DIR_CONF, checkpoint_root, output_root, run_id, table_path


def test_output_root_follows_the_session(spark):
    assert output_root(spark) == spark.conf.get(OUTPUT_DIR_CONF).rstrip("/")
    old = spark.conf.get(OUTPUT_DIR_CONF)
    spark.conf.unset(OUTPUT_DIR_CONF)
    try:
        assert output_root(spark) == spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/kestrel"
    finally:
        spark.conf.set(OUTPUT_DIR_CONF, old)


def test_checkpoint_root_keeps_an_existing_folder(spark):
    existing = spark.sparkContext.getCheckpointDir()
    assert existing and checkpoint_root(spark) == existing.rstrip("/")


def test_run_ids_and_table_paths():
    a, b = run_id(), run_id()
    assert a != b and len(a) == len(b)
    assert table_path("/data/tables/", "link_lines") == "/data/tables/link_lines.parquet"
