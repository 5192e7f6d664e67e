"""Manifests of exported letters, the history of letters sent, and folders left behind."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from letterflow import jobs
from letterflow.operators.numbering import number_within
from letterflow.plans import letters
from letterflow.plans.history import LetterHistory
from letterflow.plans.retention import superseded
from letterflow.sources.tables import Tables

from .conftest import ODD, SMALL
from .helpers import assert_same_rows


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["sf0.001", "odd"])
def test_manifest_describes_the_files(spark, work_dir, tables_dir):
    root = f"{work_dir}/letters"
    jobs.letter_delivery_manifest(spark, tables_dir, root)
    manifest = jobs.letter_delivery_manifest(spark, tables_dir, root)  # replaces the first one
    rendered = Counter((r.RequestID, r.ClaimNumber, r.LetterType) for r in jobs.letter_render(spark, tables_dir).collect())
    found = manifest.collect()
    assert Counter({(r.RequestID, r.ClaimNumber, r.LetterType): r.Rows for r in found}) == rendered
    assert len(found) == len(rendered)
    folder = letters.LetterExport(spark, root).log.latest()["folder"]
    in_file = Counter()
    for r in found:
        in_file[r.File] += r.Rows
        assert r.File.startswith(f"LetterType={r.LetterType}/")
    files = {os.path.relpath(os.path.join(d, f), folder) for d, _, names in os.walk(folder) for f in names
             if f.endswith(".json") and "_manifest" not in d}
    assert files == set(in_file)
    for file, n in in_file.items():
        assert sum(1 for _ in open(os.path.join(folder, file), encoding="utf-8")) == n


def sent(spark, work_dir, tables_dir, cuts, stop_after=None):
    t = Tables(spark, tables_dir)
    tables = t.letter_requests, t.claims, t.vehicles, t.coverage_lines, t.letter_templates
    history = LetterHistory(spark, work_dir)
    ids = sorted(r.RequestID for r in t.letter_requests.select("RequestID").collect())
    for cut in cuts:
        until = ids[int(cut * len(ids))]
        if cut == stop_after:  # a run that exports its letters and stops before its record
            new = t.letter_requests.where(F.col("RequestID") <= until)
            history.export.write(letters.render(letters.lookup(new, *tables[1:4]), tables[4]), "export-stopped", manifest=True)
        history.run(*tables, until=until)
    history.run(*tables)
    assert history.run(*tables) == 0
    return history


def test_history_does_not_depend_on_the_runs(spark, work_dir):
    by_request = defaultdict(int)
    for r in jobs.letter_render(spark, SMALL).collect():
        by_request[r.RequestID, r.ClaimNumber, r.LetterType] += r.LetterText is not None
    number, expected = Counter(), []
    for (request, claim, kind), n in sorted(by_request.items()):
        if n:
            number[claim] += 1
            expected.append((claim, number[claim], request, kind, n))
    once = sent(spark, f"{work_dir}/a", SMALL, [])
    often = sent(spark, f"{work_dir}/b", SMALL, [0.2, 0.5, 0.9], stop_after=0.5)
    for history in (once, often):
        rows = history.letters().collect()
        assert_same_rows([tuple(r)[:5] for r in rows], expected)
        times = [r.ExportedAt for r in sorted(rows, key=lambda r: r.RequestID)]
        assert None not in times and times == sorted(times)

    left = {os.path.basename(r.Folder): r.State for r in superseded(spark, often).collect()}
    assert len(left) == 4 and set(left.values()) == {"replaced"}
    assert os.path.basename(often.export.log.latest()["folder"]) not in left
    assert superseded(spark, once).count() == 0


def test_unfinished_folders_are_listed_once_a_later_run_has_committed(spark, work_dir):
    rows = spark.createDataFrame([(1, "C1", "denial", "V", "text")], letters.RENDER_SCHEMA)
    export = letters.LetterExport(spark, f"{work_dir}/letters")
    export.write(rows, "first")
    rows.write.json(f"{work_dir}/letters/stopped")
    assert superseded(spark, export).count() == 0  # it may still be written
    export.write(rows, "second")
    found = {os.path.basename(r.Folder): (r.State, r.Files) for r in superseded(spark, export).collect()}
    assert found == {"first": ("replaced", 1), "stopped": ("unfinished", 1)}


def test_numbers_of_a_hot_group(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 2 == 0, "x").alias("k"), "id")
    found = number_within(rows, "k", "id", "n", ranges=20).collect()
    number = Counter()
    for r in sorted(found, key=lambda r: r.id):
        number[r.k] += 1
        assert r.n == number[r.k]
    assert len(found) == 5000
