import gzip

import pytest
from skytab.sources.results import get_latest_run, publish
from skytab.sources.synthetic import generate_synthetic_catalog
from skytab.sources.tables import export_csv, import_csv, read_table


@pytest.mark.parametrize("read", [import_csv])
def test_missing_input_error_includes_path(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read(spark, str(tmp_path / "nowhere"))


def test_only_successful_run_replaces_previous_results(spark, tmp_path):
    output = str(tmp_path / "new" / "output")
    assert get_latest_run(spark, output) is None
    for num_rows in (3, 2):
        with publish(spark, output) as run:
            run.write_table("numbers", spark.range(num_rows))
    with pytest.raises(ZeroDivisionError), publish(spark, output) as run:
        run.write_table("numbers", spark.range(9))
        raise ZeroDivisionError
    assert get_latest_run(spark, output).read_table("numbers").count() == 2


def test_synthetic_catalog_matches_expected_distributions(spark, tmp_path):
    export_csv(generate_synthetic_catalog(spark, 20_000), str(tmp_path / "csv"))
    pdf = import_csv(spark, str(tmp_path / "csv")).toPandas()
    assert pdf[["u", "z", "redshift"]].mean().tolist() == pytest.approx(
        [20, 16, 0.5], abs=0.05
    )
    assert pdf[["u", "z", "redshift"]].std().tolist() == pytest.approx(
        [2, 1.5, 0.5], abs=0.05
    )
    class_proportions = (
        pdf["class"].value_counts(normalize=True, dropna=False).to_dict()
    )
    assert class_proportions == pytest.approx(
        {"STAR": 0.4, "GALAXY": 0.4, "QSO": 0.2}, abs=0.02
    )
