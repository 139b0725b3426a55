import numpy as np
import pandas as pd
import pytest

from skytab.jobs.report import evaluate_and_report
from skytab.operators import metrics
from skytab.sources.results import publish
from skytab.sources.tables import import_csv, read_table


def test_report_and_output_files_match_model_ranking(spark, small, tmp_path):
    predictions = read_table(spark, small, "model_predictions")
    with publish(spark, str(tmp_path)) as run:
        comparison = evaluate_and_report(predictions, run, failed=["broken"])
    ranking = comparison.orderBy("position").collect()
    assert (ranking[-1].model, ranking[-1].accuracy) == ("broken", 0)
    assert [
        row.model for row in import_csv(spark, run.path("comparison")).collect()
    ] == [r.model for r in ranking]
    assert run.read_table("predictions").count() == predictions.distinct().count()
    assert run.read_table("confusion").groupBy().sum("n").first()[0] == sum(
        row.n for row in ranking
    )

    report = run.read_text("report.txt")
    assert (
        f"Best model: {ranking[0].model} (accuracy {ranking[0].accuracy:.4f})" in report
    )
    assert report.count("weighted avg") == report.count("GALAXY") == len(ranking) - 1

    assert metrics.best_model(comparison, "ROC_AUC").first().roc_auc == max(
        row.roc_auc or 0 for row in ranking
    )
    with pytest.raises(ValueError, match="charm"):
        metrics.best_model(comparison, "charm")
