"""Streams give the batch answer, also across a stop and a replayed batch."""

import glob
import os
import shutil

import pytest

from supplyline.plans import workloads
from supplyline.streaming import jobs
from supplyline.streaming.sinks import run_to_end, set_writer, stored_set
from tests.oracle import assert_same, data_dir


@pytest.fixture()
def staged(spark, tmp_path):
    """A table folder whose shipments arrive as four files: two now, two later."""
    src = data_dir("odd")
    root = tmp_path / "tables"
    root.mkdir()
    for name in ("suppliers", "parts", "projects", "supplier_changes"):
        os.symlink(os.path.join(src, f"{name}.parquet"), root / f"{name}.parquet")
    split = tmp_path / "split"
    spark.read.parquet(os.path.join(src, "shipments.parquet")).repartition(4).write.parquet(str(split))
    files = sorted(glob.glob(str(split / "part-*.parquet")))
    arrive = root / "shipments.parquet"
    arrive.mkdir()
    for f in files[:2]:
        shutil.copy(f, arrive)
    return str(root), files[2:], str(arrive), str(tmp_path)


def test_part_totals_across_a_restart(spark, staged):
    root, later, arrive, work = staged
    out, ck = f"{work}/totals", f"{work}/ck"
    run_to_end(jobs.start_part_totals(spark, root, out, ck, max_files_per_trigger=1))
    for f in later:
        shutil.copy(f, arrive)
    run_to_end(jobs.start_part_totals(spark, root, out, ck, max_files_per_trigger=1))
    assert_same(jobs.part_totals_table(spark, out), jobs.PART_TOTALS_STREAM_SQL, data_dir("odd"))


def test_many_batches_are_folded_into_one_snapshot(spark, staged):
    root, later, arrive, work = staged
    for f in later:
        shutil.copy(f, arrive)
    out = f"{work}/totals"
    run_to_end(jobs.start_part_totals(spark, root, out, f"{work}/ck", max_files_per_trigger=1, fold_every=3))
    table = jobs.part_totals_table(spark, out)
    assert_same(table, jobs.PART_TOTALS_STREAM_SQL, data_dir("odd"))
    for batch in range(3):  # their rows are in the snapshot
        shutil.rmtree(f"{out}/changed/batch_id={batch}")
    assert_same(jobs.part_totals_table(spark, out), jobs.PART_TOTALS_STREAM_SQL, data_dir("odd"))


def test_ingest_replayed_batch_is_not_duplicated(spark, staged):
    root, later, arrive, work = staged
    for f in later:
        shutil.copy(f, arrive)
    clean, quarantine, ck = f"{work}/clean", f"{work}/quarantine", f"{work}/ck"
    run_to_end(jobs.start_ingest_shipments(spark, root, clean, quarantine, ck,
                                           max_files_per_trigger=1))
    commits = sorted(glob.glob(f"{ck}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]  # as if the job died after writing the last batch, before committing it
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    run_to_end(jobs.start_ingest_shipments(spark, root, clean, quarantine, ck,
                                           max_files_per_trigger=1))
    got = spark.read.parquet(clean).drop("batch_id")
    assert_same(got, jobs.INGEST_SHIPMENTS_STREAM_SQL, data_dir("odd"))


def test_ingest_takes_waiting_files_in_batches(spark, staged):
    root, later, arrive, _ = staged
    for f in later:
        shutil.copy(f, arrive)
    log = jobs.ingest_shipments_stream(spark, root, files_per_batch=1)
    assert len({os.path.dirname(f) for f in log.inputFiles()}) == 4
    assert_same(log, jobs.INGEST_SHIPMENTS_STREAM_SQL, data_dir("odd"))


def test_threshold_counts_across_a_restart(spark, staged):
    root, later, arrive, work = staged
    out, ck = f"{work}/counts", f"{work}/ck"
    run_to_end(jobs.start_shipments_over_threshold(spark, root, out, ck))
    for f in later:
        shutil.copy(f, arrive)
    run_to_end(jobs.start_shipments_over_threshold(spark, root, out, ck))
    from supplyline.sources.tables import read_table
    got = jobs.threshold_counts_table(spark, read_table(spark, root, "suppliers"), out)
    assert_same(got, jobs.SHIPMENTS_OVER_THRESHOLD_STREAM_SQL, data_dir("odd"))


def test_small_project_suppliers_can_leave_the_set(spark, staged):
    root, later, arrive, work = staged
    pp, sp, ck = f"{work}/pp", f"{work}/sp", f"{work}/ck"
    for q in jobs.start_small_project_state(spark, root, pp, sp, ck):
        run_to_end(q)
    for f in later:
        shutil.copy(f, arrive)
    for q in jobs.start_small_project_state(spark, root, pp, sp, ck):
        run_to_end(q)
    from supplyline.sources.tables import read_table
    got = jobs.small_project_suppliers_table(spark, read_table(spark, root, "suppliers"), pp, sp)
    batch = workloads.suppliers_of_small_projects(spark, data_dir("odd"))
    assert got.columns == batch.columns and sorted(got.collect()) == sorted(batch.collect())


def test_change_log_stream_across_a_restart(spark, tmp_path):
    src = data_dir("odd")
    root = tmp_path / "tables"
    root.mkdir()
    os.symlink(os.path.join(src, "suppliers.parquet"), root / "suppliers.parquet")
    split = tmp_path / "split"
    spark.read.parquet(os.path.join(src, "supplier_changes.parquet")).repartition(4) \
        .write.parquet(str(split))
    files = sorted(glob.glob(str(split / "part-*.parquet")))
    arrive = root / "supplier_changes.parquet"
    arrive.mkdir()
    out, ck = str(tmp_path / "latest"), str(tmp_path / "ck")
    for batch in (files[2:], files[:2]):  # the later files arrive first
        for f in batch:
            shutil.copy(f, arrive)
        run_to_end(jobs.start_supplier_changes(spark, str(root), out, ck, max_files_per_trigger=1))
    from supplyline.sources.tables import read_table
    got = jobs.current_suppliers(spark, read_table(spark, str(root), "suppliers"), out)
    assert_same(got, jobs.APPLY_SUPPLIER_CHANGES_STREAM_SQL, src)


def test_a_stored_set_is_folded_and_survives_a_replay(spark, tmp_path):
    path, write = str(tmp_path / "set"), set_writer(str(tmp_path / "set"), "a string", fold_every=2)
    batches = [["x", "x", "y"], ["y", "z"], ["x", "w"]]
    for n in (0, 1, 1, 2, 2):
        write(spark.createDataFrame([(v,) for v in batches[n]], "a string"), n)
    assert sorted(r.a for r in stored_set(spark, path, "a string").collect()) == ["w", "x", "x", "y", "z"]
