import pytest

from tablewarden import Store, cli
from tests.seeds import E5, edited
from tests.support import assert_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_update_is_published_to_target(spark, office, target, capsys):
    update_args = [
        "--condition",
        "fio = 'Denis'",
        "--assignments",
        '{"descriptor": "upper(descriptor)"}',
    ]
    assert cli.main(["update_where", office, "--target", target, *update_args]) == 0
    assert "FRONTEND" in capsys.readouterr().out
    assert_rows(
        Store(spark, target)["employment"].filter("fio = 'Denis'"),
        [edited(E5, descriptor="FRONTEND")],
    )


def test_permission_error_is_reported_without_traceback(office, capsys):
    assert (
        cli.main(
            [
                "read_table",
                office,
                "--login",
                "denis",
                "--table",
                "departments",
                "--columns",
                "wage_fund",
            ]
        )
        == 1
    )
    assert "PermissionDenied" in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.jobs()) <= set(capsys.readouterr().out.split())
