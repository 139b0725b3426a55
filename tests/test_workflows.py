"""End-to-end job tests, from CSV input to output directories."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytab import cli
from skytab.plans import exports
from skytab.sources.results import get_latest_run
from skytab.sources.tables import read_table
from tests.support import load


def test_cli_trains_resumes_and_scores(spark, small, tmp_path):
    csv, output, scores = (str(tmp_path / name) for name in ("csv", "output", "scores"))
    options = [
        "--models",
        "naive_bayes",
        "--networks",
        "dense_nn",
        "--epochs",
        "2",
        "--features",
        "6",
        "--folds",
        "2",
    ]
    assert cli.main(["sample", csv, "--rows", "300"]) == 0
    for _ in range(2):
        assert cli.main(["classify", csv, output, *options]) == 0
    run = get_latest_run(spark, output)
    assert run.folder.endswith("run-000002")
    assert {path.name for path in tmp_path.glob("output/models/*/run-*")} == {
        "run-000001"
    }

    accuracy_df = (
        run.read_table("predictions")
        .groupBy("model")
        .agg(F.expr("avg(int(actual = predicted))"))
    )
    assert all(
        f"{accuracy:.4f}" in run.read_text("report.txt")
        for _, accuracy in accuracy_df.collect()
    )

    assert (
        cli.main(
            ["score", f"{small}/new_detections.parquet", scores, "--trained", output]
        )
        == 0
    )
    assert get_latest_run(spark, scores).read_table("predictions").count() == 2 * len(
        load(small, "new_detections")
    )


def test_cli_runs_named_query(spark, small, tmp_path):
    assert cli.main(["query", small, str(tmp_path), "--name", "band_means"]) == 0
    assert get_latest_run(spark, str(tmp_path)).read_table("band_means").count() == 5


def test_cli_reports_missing_input(spark, tmp_path, capsys):
    assert (
        cli.main(["classify", str(tmp_path / "nowhere"), str(tmp_path / "output")]) == 1
    )
    assert (
        "CSV input not found" in capsys.readouterr().err
        and not (tmp_path / "output").exists()
    )


def test_cli_jobs_support_csv_with_custom_schema(spark, tmp_path):
    csv, views, output, scores = (
        str(tmp_path / name) for name in ("own.csv", "views", "output", "scores")
    )
    lines = [
        f"{18 + n % 2 + n % 7 / 20},{17 + n / 400},{'ab'[n % 3 % 2]},{n % 2}"
        for n in range(200)
    ]
    (tmp_path / "own.csv").write_text("\n".join(["g,r,site name,label", *lines]))
    schema_options = ["--schema", "infer", "--target", "label"]
    assert cli.main(["dashboard", csv, views, *schema_options]) == 0
    assert get_latest_run(spark, views).read_table("views/color_points").count() == 200
    assert "sky_positions" in get_latest_run(spark, views).read_json(
        "views_left_out.json"
    )

    model_options = [
        "--classes",
        "0",
        "1",
        "--models",
        "naive_bayes",
        "--networks",
        "--grid",
        "none",
    ]
    assert cli.main(["classify", csv, output, *schema_options, *model_options]) == 0
    assert cli.main(["score-exports", csv, scores, "--trained", output]) == 0
    assert (
        get_latest_run(spark, scores)
        .read_table("classified")
        .filter("predicted = label")
        .count()
        == 200
    )
    assert cli.main(["classify", csv, output, "--schema", "infer", *model_options]) == 1
