"""End-to-end CLI tests, from CSV input to stored output."""

import pytest

from casalens.cli import jobs, main
from casalens.sources.store import Store
from tests.rows import HEADER, make_advertisement, to_csv_line


def test_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    listed = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(listed) == list(jobs()) and all(
        description.endswith(".") for description in listed.values()
    )


def test_runs_jobs_on_loaded_csv_files(spark, tmp_path):
    lines = [HEADER, *(to_csv_line(make_advertisement(i).values()) for i in range(4))]
    (tmp_path / "export.csv").write_text("\n".join(lines), encoding="utf-8")
    (tmp_path / "second.csv").write_text(
        "built in,area,price,stratum\n1990,50,1e8,3.0\nNA,100,3e8,NA\n"
    )
    source = f"{tmp_path}/source"
    output = f"{tmp_path}/out"
    main(
        [
            "load",
            "--export",
            f"{tmp_path}/export.csv",
            "--support",
            f"{tmp_path}/second.csv",
            "--output",
            source,
        ]
    )
    for job in ("support_card", "clean_listings"):
        main(["run", job, "--source", source, "--output", output])
    assert Store(spark, output).read("support_card").collect() == [(2, 4, 0, 50)]
    assert sorted(
        row.id for row in Store(spark, output).read("clean_listings").collect()
    ) == ["ad-1", "ad-2"]


def test_missing_source_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="no listings table"):
        main(
            [
                "study",
                "--listings",
                f"{tmp_path}/a",
                "--support",
                f"{tmp_path}/b",
                "--output",
                str(tmp_path),
            ]
        )
