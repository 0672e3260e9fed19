import pandas as pd
import pytest

from reelkin.cli import main


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a CLI runner with log and model paths configured; output=True returns the result."""
    monkeypatch.setattr("reelkin.cli.build_session", lambda options: spark)
    (tmp_path / "log.csv").write_text("1 3\n1 4\n2 4\n2 5\n3 5\n3 3\n")
    config_path = tmp_path / "settings.toml"
    config_path.write_text(
        f'log_path = "{tmp_path}/log.csv"\nmodel_folder = "{tmp_path}/model"\nfeature_count = 999\n'
    )

    def run_command(*args, output=False):
        output_args = ["--output", tmp_path / "output"] if output else []
        main([str(arg) for arg in ("--config", config_path, *args, *output_args)])
        return pd.read_parquet(tmp_path / "output") if output else None

    return run_command


def test_cli_arguments_override_config(run, tmp_path):
    (tmp_path / "other.csv").write_text("7 8\n")
    run("train", "--log", tmp_path / "other.csv")
    summary = run("check", output=True).iloc[0]
    assert (summary.feature_count, summary.user_count) == (999, 1)


def test_scoring_can_be_rerun_without_retraining(run, capsys):
    pipeline_output = run("run", output=True)
    assert len(pipeline_output) == 3
    pd.testing.assert_frame_equal(run("user", output=True), pipeline_output)
    run("user", "--user", 1, "--count", 1)
    assert "movie_id" in capsys.readouterr().out


def test_model_update_and_serving_commands(run, data_dirs, tmp_path):
    data_dir = data_dirs["awkward"]
    run("train")
    run("merge", "--input", f"{data_dir}/watches.parquet", "--batch", "spring")
    run("change", "--input", f"{data_dir}/basket_changes.parquet")
    run("publish", "--folder", tmp_path / "published", "--count", 2)
    published = pd.read_parquet(tmp_path / "published/slot-1")
    assert 800 in published.user_id.values and 0 not in published.user_id.values
    assert not run(
        "requests", "--input", f"{data_dir}/rec_requests.parquet", output=True
    ).empty
    assert not run(
        "baskets", "--input", f"{data_dir}/new_baskets.parquet", output=True
    ).empty


def test_exported_model_and_stored_similarities_give_same_recommendations(
    run, data_dirs, tmp_path
):
    requests_path = tmp_path / "requests.parquet"
    export_dir = tmp_path / "exported"
    pd.DataFrame({"request_id": [7], "user_id": [1]}).to_parquet(requests_path)
    run("train")
    run("export", "--folder", export_dir)
    run("similarities", "--folder", tmp_path / "similar")
    for command in (
        (
            "imported",
            "--matrix",
            export_dir / "matrix",
            "--vectors",
            export_dir / "features",
        ),
        ("lookup", "--folder", tmp_path / "similar"),
    ):
        recommendations = run(
            *command, "--input", requests_path, output=True
        ).sort_values("rank")
        assert recommendations.movie_id.tolist() == [5, 3, 4]
        assert recommendations.score.tolist() == pytest.approx([1, 0.5, 0.5])
    baskets_path = f"{data_dirs['awkward']}/new_baskets.parquet"
    ranked = run("ranking", "--of", "users", "--input", baskets_path, output=True)
    assert len(ranked) == 3 * len(pd.read_parquet(baskets_path))


def test_ingestion_and_named_queries(run, data_dirs, tmp_path):
    run("ingest", "--folder", tmp_path / "ingested", "--strict")
    assert len(pd.read_parquet(tmp_path / "ingested/lines/outcome=pairs")) == 6
    sampled = run(
        "query", "--name", "sample_users", "--data", data_dirs["awkward"], output=True
    )
    assert len(sampled) == 10


def test_error_names_missing_setting(run):
    with pytest.raises(
        ValueError, match="model_folder is neither given nor configured"
    ):
        main(["check"])
