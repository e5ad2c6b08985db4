import pytest

from uncapped import cli
from uncapped.sources.lake import GOLD


def test_every_job_has_docstring():
    assert [name for name, job in cli.discover_jobs().items() if not job.__doc__] == []
    assert "outlet_targets" in cli.build_parser().format_help()


def test_cli_options_are_passed_to_job(spark, lake, small_dir, capsys):
    cli.main(
        ["poi_features", small_dir, "--output-root", lake.root, "--radius-m", "800"]
    )
    assert "poi_school_800m" in capsys.readouterr().out
    assert "poi_school_800m" in lake.read(GOLD, "poi_features").columns


def test_job_that_writes_requires_output_root(small_dir):
    with pytest.raises(SystemExit):
        cli.main(["silver_layer_build", small_dir])
