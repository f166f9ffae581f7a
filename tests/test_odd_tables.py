"""Jobs over the small tables with nulls, repeated rows and repeated keys: outputs stay one row per key."""

from __future__ import annotations

import os

import pytest

from lesionkit.plans import evaluation, preparation, training
from lesionkit.streaming import jobs as streaming

from .conftest import data_root

KEYED = {
    "ingest_manifest_exports": (preparation.ingest_manifest_exports, ["photo_id"]),
    "clean_labels": (preparation.clean_labels, ["photo_id", "exported_at"]),
    "resolve_candidate_paths": (preparation.resolve_candidate_paths, ["photo_id"]),
    "repair_paths_by_name": (preparation.repair_paths_by_name, ["photo_id"]),
    "group_split": (preparation.group_split, ["photo_id"]),
    "epoch_batches": (preparation.epoch_batches, ["photo_id"]),
    "build_file_catalog": (preparation.build_file_catalog, ["path"]),
    "view_average": (evaluation.view_average, ["run_id", "photo_id"]),
    "roc_auc": (evaluation.roc_auc, ["run_id"]),
    "recall_at_precision_threshold": (evaluation.recall_at_precision_threshold, ["run_id"]),
    "early_stopping": (evaluation.early_stopping, ["run_id"]),
    "assemble_examples": (training.assemble_examples, ["photo_id"]),
    "stream_epoch_summary": (streaming.stream_epoch_summary, ["run_id", "epoch"]),
}


@pytest.fixture(scope="module")
def odd() -> str:
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    return folder


@pytest.mark.parametrize("name", sorted(KEYED))
def test_one_row_per_key_on_odd_tables(spark, odd, name):
    job, key = KEYED[name]
    df = job(spark, odd)
    assert df.count() == df.select(*key).distinct().count()
