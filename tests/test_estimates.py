"""Tests for approximation error bounds and model accuracy on held-out data."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime
from pathlib import Path
from statistics import mean, median

import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from loadbay.plans.intake.overlaps import near_duplicate_files
from loadbay.plans.intake.recognition import classify_extract_table
from loadbay.plans.logs.outcomes import classify_attempt_logs
from loadbay.plans.profiling import sketches
from loadbay.plans.runs.forecast import predict_load_seconds
from loadbay.plans.snapshots.diff import approx_snapshot_diff
from tests.support import run_reference_sql, values


def _approx_count(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def _value_counts(data_dir: str) -> dict[tuple[str, int], dict[str, int]]:
    counts_by_field = defaultdict(dict)
    for row in run_reference_sql("exact_value_counts", data_dir).to_pylist():
        counts = counts_by_field[row["table_name"], row["field_no"]]
        if row["field_value"]:
            counts[row["field_value"]] = row["times"]
    return counts_by_field


def test_approx_distinct_counts_are_within_tolerance(spark, any_dir):
    assert values(sketches.approx_distinct_values(spark, any_dir)) == [
        (*field, sum(counts.values()), _approx_count(len(counts)))
        for field, counts in sorted(_value_counts(any_dir).items())
    ]


def test_frequent_values_include_all_heavy_hitters_and_no_rare_values(spark, any_dir):
    actual = {
        row[:3]: row[3:]
        for row in values(sketches.approx_frequent_values(spark, any_dir))
    }
    for field, counts in _value_counts(any_dir).items():
        total = sum(counts.values())
        for value, count in counts.items():
            if estimate := actual.pop((*field, value), None):
                assert count >= 0.04 * total
                assert estimate == (total, pytest.approx(count, abs=0.01 * total))
            else:
                assert count < 0.05 * total
    assert not actual


def test_line_size_percentiles_are_within_rank_error(spark, any_dir):
    exact = dict(
        zip(*run_reference_sql("exact_line_sizes", any_dir).to_pydict().values())
    )
    actual = values(sketches.approx_line_sizes(spark, any_dir))
    assert [row[0] for row in actual] == sorted(exact)
    for table, record_count, max_bytes, *percentiles in actual:
        sizes = exact[table]
        assert (record_count, max_bytes) == (len(sizes), sizes[-1])
        for quantile, size in zip((0.5, 0.9, 0.99), percentiles):
            assert size in sizes
            assert bisect_left(sizes, size) <= (quantile + 0.005) * record_count + 1
            assert bisect_right(sizes, size) >= (quantile - 0.005) * record_count - 1


def test_key_growth_is_accurate_and_reproducible_from_stored_sketches(
    spark, any_dir, output_dir
):
    actual = values(sketches.approx_key_growth(spark, any_dir, output_dir))
    exact = sorted(
        zip(*run_reference_sql("exact_key_growth", any_dir).to_pydict().values())
    )
    assert actual == [
        (*group, _approx_count(daily), _approx_count(cumulative))
        for *group, daily, cumulative in exact
    ]
    assert (
        values(sketches.key_growth(spark.read.parquet(f"{output_dir}/key_summaries")))
        == actual
    )


def test_new_line_counts_are_never_overestimated(spark, any_dir):
    exact = sorted(
        zip(*run_reference_sql("exact_new_line_counts", any_dir).to_pydict().values())
    )
    actual = values(approx_snapshot_diff(spark, any_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    undercounts = [
        exact_row[2] - approx_row[2] for exact_row, approx_row in zip(exact, actual)
    ]
    assert min(undercounts) >= 0
    assert sum(undercounts) <= 0.02 * sum(row[2] for row in exact) + 5


def test_near_duplicates_match_brute_force_jaccard(spark, any_dir):
    files = run_reference_sql("extract_line_sets", any_dir).to_pylist()
    files.sort(key=lambda file: (file["arrived_at"], file["file_path"]))
    actual = {row[0]: row[1:] for row in values(near_duplicate_files(spark, any_dir))}
    seen, detected = {}, []
    for file in (file for file in files if file["lines"]):
        file_id, lines = file["file_id"], set(file["lines"])
        jaccard = {
            other_id: len(lines & other) / len(lines | other)
            for other_id, other in seen.items()
        }
        max_similarity = max(jaccard.values(), default=0)
        assert max_similarity < 1 or file_id in actual
        if max_similarity >= 0.9:
            detected.append(file_id in actual)
        if file_id in actual:
            match_id, similarity = actual.pop(file_id)
            assert 0.7 <= similarity == pytest.approx(jaccard[match_id])
        seen[file_id] = lines
    assert not actual
    assert sum(detected) >= 0.95 * len(detected) > 0


def test_classifier_predicts_table_from_file_content(spark, data_dir, output_dir):
    predictions_df = classify_extract_table(spark, data_dir, output_dir)
    actual = {row.file_id: row for row in predictions_df.collect()}
    valid_file_rows = [
        actual[file["file_id"]]
        for file in run_reference_sql("extract_line_sets", data_dir).to_pylist()
        if file["is_sound"] and file["file_id"] in actual
    ]
    assert (
        sum(not row.suspect for row in valid_file_rows)
        >= 0.9 * len(valid_file_rows)
        >= 45
    )
    suspect_df = spark.read.parquet(f"{output_dir}/predictions/suspect=true")
    assert values(suspect_df, "file_id") == sorted(
        file_id for file_id, row in actual.items() if row.suspect
    )
    assert PipelineModel.load(f"{output_dir}/model").stages


def test_classifier_detects_failed_attempts_from_logs(spark, data_dir, output_dir):
    rows = classify_attempt_logs(spark, data_dir, output_dir).collect()
    assert all(0 <= row.failure_score <= 1 for row in rows)
    statuses_by_url = defaultdict(set)
    for attempt in run_reference_sql("task_attempts", data_dir).to_pylist():
        statuses_by_url[attempt["log_url"]].add(attempt["status"])
    correct_by_label = defaultdict(list)
    for row in rows:
        if statuses_by_url[row.url] - {None}:
            failed = "FAILED" in statuses_by_url[row.url]
            correct_by_label[failed].append(row.predicted_failed == failed)
    assert mean([mean(correct_by_label[True]), mean(correct_by_label[False])]) >= 0.8


def test_duration_model_outperforms_median_baseline(spark, data_dir, output_dir):
    durations = {
        run["run_id"]: (run["finished_at"] - run["started_at"]).total_seconds()
        for run in pq.read_table(f"{data_dir}/load_runs.parquet").to_pylist()
        if run["exit_code"] == 0
        and (run["finished_at"] or datetime.min) > run["started_at"]
    }
    predictions_df = predict_load_seconds(spark, data_dir, output_dir)
    predicted = dict(values(predictions_df, "run_id", "predicted_seconds"))
    baseline = median(
        durations[run_id] for run_id in durations.keys() - predicted.keys()
    )
    holdout_ids = durations.keys() & predicted.keys()
    assert len(holdout_ids) >= 20 and min(predicted.values()) >= 0
    mae = mean(abs(predicted[run_id] - durations[run_id]) for run_id in holdout_ids)
    assert mae <= 0.6 * mean(
        abs(baseline - durations[run_id]) for run_id in holdout_ids
    )


def test_classifies_file_with_single_non_empty_line(spark, tables):
    tables.control("COMMON,1", "RARE,2")
    for table, line in [("COMMON", "1")] * 3 + [("RARE", "Ada\t1/2/2014")]:
        tables.extract(table, "0226", [line])
    tables.file("UNNAMED.EXT", [""] * 500 + ["Bob\t3/4/2015"])
    assert values(classify_extract_table(spark, tables.write()), "predicted_table") == [
        "RARE"
    ]


def test_predicts_duration_for_unseen_table(spark, tables):
    for record_count in range(1, 30):
        finished_at = datetime(2024, 2, 24, 0, 0, 2 * record_count)
        tables.run("A.EXT", inserted=5, rec_count=record_count, finished_at=finished_at)
    tables.run(
        "B.EXT", None, table_name="NEW", rec_count=20, started_at=datetime(2024, 2, 26)
    )
    (predicted,) = values(
        predict_load_seconds(spark, tables.write()), "predicted_seconds"
    )
    assert predicted == pytest.approx(40, rel=0.1)


def test_empty_training_set_yields_null_predictions_and_no_model(
    spark, tables, output_dir
):
    tables.run("A.EXT", inserted=5, started_at=datetime(2024, 2, 26))
    tables.file("A.EXT", ["1"])
    assert values(predict_load_seconds(spark, tables.write(), output_dir)) == [
        (1, None, None)
    ]
    assert values(classify_extract_table(spark, tables.write())) == [
        (1, "A.EXT", None, False)
    ]
    assert not Path(output_dir, "model").exists()
