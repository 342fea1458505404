from rowferry.cli import EXIT_BAD_SNAPSHOT, main
from rowferry.sources.files import read_snapshot


def test_jobs_are_listed_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert "Merge the folder tree" in capsys.readouterr().out


def test_individual_job_runs_produce_snapshot_after_completion(
    spark, small_tables, target, capsys
):
    assert main(["run", small_tables, "match_job_codes", "--target", target]) == 0
    assert (
        main(
            [
                "run",
                small_tables,
                "plan_shift_ends",
                "--target",
                target,
                "--options",
                '{"day": "2025-01-01"}',
            ]
        )
        == 0
    )
    assert main(["complete", small_tables, target]) == 0
    assert main(["findings", target]) == 0
    assert "unknown_job_code" in capsys.readouterr().out
    assert "end_time" in read_snapshot(spark, target)["hr_contracts"].columns


def test_missing_snapshot_logs_error_instead_of_raising(target, caplog):
    assert main(["describe", target]) == EXIT_BAD_SNAPSHOT
    assert "no snapshot" in caplog.text
