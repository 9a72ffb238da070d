import random

import pytest

from skyclass import cli
from skyclass.jobs.profiles_sql import NULL_COUNTS
from tests import odd_tables
from tests.support import assert_matches_sql, read_output

SKETCH_JOBS = {"approx_distinct_rows", "approx_feature_bins"}
STORED_OUTPUT_JOBS = {"forecast_next_day"}


def test_run_prints_and_writes_job_result(spark, odd_dir, tmp_path, capsys):
    cli.main(["run", "null_report", odd_dir, "--output", str(tmp_path)])
    assert "month_nulls" in capsys.readouterr().out
    assert_matches_sql(read_output(spark, tmp_path, "result"), odd_dir, NULL_COUNTS)


def test_run_rejects_interval_for_batch_job(spark, odd_dir):
    with pytest.raises(SystemExit, match="no stream"):
        cli.main(["run", "null_report", odd_dir, "--interval", "1 minute"])


@pytest.mark.parametrize("fit_on", ["all", "train"])
def test_classify_accepts_arbitrary_labelled_csv(spark, tmp_path, fit_on):
    days = odd_tables.make_typical_days(random.Random(3), 600)
    lines = [
        "date,rain (mm),max. temp,min `temp`,wind,sky.kind",
        *(",".join(map(str, day)) for day in days),
        ",NA,,,,",
    ]
    (tmp_path / "days.csv").write_text("\n".join(lines))
    options = [
        "--output",
        str(tmp_path / "out"),
        "--fit-on",
        fit_on,
        "--csv",
        "nullValue",
        "NA",
    ]
    cli.main(["classify", str(tmp_path / "days.csv"), *options])
    accuracies = {
        row.model: row.accuracy
        for row in read_output(spark, tmp_path, "out/reports/scores").collect()
    }
    assert (
        len(accuracies) == 3
        and min(accuracies["decision_tree"], accuracies["random_forest"]) > 0.85
    )
    assert read_output(spark, tmp_path, "out/previews/assembled").columns[-3:] == [
        "sky.kind",
        "label",
        "features",
    ]
