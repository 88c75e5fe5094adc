"""Test the recommendation job's retry, resume and rerun behaviour, and its CLI."""

from pathlib import Path

import pytest

from retailrec import cli
from retailrec.errors import MissingTableError, RunError
from retailrec.plans import stages, tables
from retailrec.plans.run import STAGE_NAMES, RecommendationRun
from retailrec.queries.evaluation import evaluate_models
from retailrec.settings import Settings
from retailrec.sources.warehouse import Warehouse
from tests.shops import make_purchase
from tests.support import make_dataframe, collect_sorted_rows


@pytest.fixture
def calls():
    return []


@pytest.fixture
def new_run(spark, corner_shop, tmp_path, calls):
    """Return a run factory whose stub stages record calls and fail once per ``failures`` entry."""

    def build_run(run_id="nightly", failures=(), settings=None):
        run = RecommendationRun(
            spark, corner_shop, str(tmp_path), settings, run_id, retry_delay=0
        )
        failures = list(failures)

        def make_stub_stage(name):
            def stub_stage(warehouse, _):
                calls.append(name)
                if name in failures:
                    failures.remove(name)
                    raise OSError("storage went away")
                if name == "evaluate":
                    metrics = stages.get_metrics_table()
                    warehouse.write(metrics, make_dataframe(spark, metrics.schema, []))

            return stub_stage

        run.stages = {name: make_stub_stage(name) for name in STAGE_NAMES}
        return run

    return build_run


def test_failed_stage_is_retried_once(new_run, calls):
    new_run(failures=["split"]).complete()
    assert calls[:4] == ["clean", "split", "split", "features"]
    assert sorted(calls[4:6]) == ["collaborative", "popular"]
    assert calls[6:] == ["hybrid", "evaluate"]


def test_restart_skips_completed_stages(new_run, calls):
    with pytest.raises(OSError):
        new_run(failures=["collaborative"] * 2).complete()
    calls.clear()
    new_run().complete()
    assert calls == ["collaborative", "hybrid", "evaluate"]


def test_new_run_executes_all_stages(new_run, calls):
    first, second = new_run(None), new_run(None)
    first.complete()
    second.complete()
    assert first.warehouse.folder != second.warehouse.folder
    assert sorted(calls) == sorted(STAGE_NAMES * 2)


def test_rerunning_stage_invalidates_downstream_stages(new_run, calls):
    new_run().complete()
    calls.clear()
    new_run().run_stage("popular")
    new_run().complete()
    assert calls == ["popular", "hybrid", "evaluate"]


def test_stage_requires_completed_upstream_stages(new_run):
    with pytest.raises(RunError, match="'clean', 'split'"):
        new_run().run_stage("features")


def test_resume_rejects_changed_settings(new_run):
    new_run().run_stage("clean")
    with pytest.raises(RunError, match="new run"):
        new_run(settings=Settings(holdout_weeks=2)).complete()


def test_inputs_are_validated_before_writing_output(spark, tmp_path):
    with pytest.raises(MissingTableError, match="customers"):
        RecommendationRun(spark, str(tmp_path), str(tmp_path / "out")).complete()
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "stage", [stages.build_features, stages.recommend_popular, stages.recommend_hybrid]
)
def test_stages_raise_on_missing_input_tables(spark, tmp_path, stage):
    with pytest.raises(MissingTableError, match="missing or unfinished"):
        stage(Warehouse(spark, str(tmp_path)), Settings())


def test_model_without_stored_lists_is_skipped_with_warning(spark, tmp_path, caplog):
    warehouse = Warehouse(spark, str(tmp_path))
    row_by_table = {
        tables.TEST: make_purchase("2024-01-01", "u", "a"),
        tables.POPULAR_LISTS: ("u", 1, "a"),
    }
    for table, row in row_by_table.items():
        warehouse.write(table, make_dataframe(spark, table.schema, [row]))
    stages.evaluate(warehouse, Settings())
    metrics = warehouse.read(stages.get_metrics_table()).select("model", "map_at_12")
    assert collect_sorted_rows(metrics) == [("Modelo 1 (Popularidad)", 1.0)]
    assert "'Modelo Híbrido' has no stored lists" in caplog.text


def test_external_model_without_lists_is_skipped_with_warning(
    spark, messy_shop, caplog
):
    comparison = evaluate_models(spark, messy_shop, models=["trend", "absent"])
    assert collect_sorted_rows(comparison.select("model_name")) == [("trend",)]
    assert "'absent' has no stored lists" in caplog.text


def test_cli_runs_individual_stages(spark, corner_shop, tmp_path):
    command = [
        "run",
        "--input",
        corner_shop,
        "--output",
        str(tmp_path),
        "--run-id",
        "r",
        "--stage",
    ]
    assert cli.main([*command, "split"]) == 1
    assert cli.main([*command, "clean"]) == cli.main([*command, "split"]) == 0
    assert Warehouse(spark, str(tmp_path / "r")).read(tables.TEST).count() == 5


def test_cli_lists_and_runs_queries(spark, corner_shop, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "peak_days" in capsys.readouterr().out
    path_args = ["--input", corner_shop, "--output", str(tmp_path)]
    assert cli.main(["query", "peak_days", *path_args, "--format", "csv"]) == 0
    (result_file,) = Path(tmp_path, "results", "peak_days.csv").glob("*.csv")
    assert result_file.read_text().splitlines()[:2] == [
        "rank,t_dat,purchases",
        "1,2020-09-01,2",
    ]
