"""End-to-end CLI tests, from running jobs to querying the dashboard."""

import json
from decimal import Decimal

import pytest

from tests.feed_files import at, make_message, write_feeds
from tillstream.catalog import JOBS, QUERIES, TABLES
from tillstream.cli import main
from tillstream.sources.feeds import Feeds

SECONDS_PER_DAY = 86_400


def start(seq: int, device_id: str, seconds: int) -> dict:
    return make_message(
        seq, common={"mid": device_id}, ts=int(at(seconds).timestamp() * 1000)
    )


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Build the daily-active, wide and report tables for a small dataset via the CLI and return the root directory."""
    root = tmp_path_factory.mktemp("cli")
    totals = {"original_total_amount": Decimal(40), "final_total_amount": Decimal(30)}
    write_feeds(
        root / "input",
        start_log=[
            start(1, "old", -SECONDS_PER_DAY),
            start(2, "old", 0),
            start(3, "new", 3600),
        ],
        user_info=[make_message(1, id=1, gender="M", birthday="2010-01-01")],
        base_province=[make_message(1, id=1, name="North")],
        base_trademark=[make_message(1, tm_id=1, tm_name="a:b")],
        sku_info=[make_message(2, id=1, tm_id=1)],
        order_info=[
            make_message(
                3,
                id=1,
                province_id=1,
                user_id=1,
                create_time="2024-03-01 12:00:00",
                **totals,
            )
        ],
        order_detail=[
            make_message(
                4,
                id=1,
                order_id=1,
                sku_id=1,
                sku_name="Desk Lamp",
                sku_num=3,
                order_price=Decimal(8),
            ),
            make_message(
                5,
                id=2,
                order_id=1,
                sku_id=2,
                sku_name="Kettle",
                sku_num=1,
                order_price=Decimal(16),
            ),
        ],
        app_log=[make_message(1), make_message(2)],
    )
    for job_name in ("daily_active", "new_devices", "wide_path", "trademark_report"):
        main(["run", job_name, *location_args(root), "--final"])
    return root


@pytest.fixture
def ask(shop, capsys):
    def run_request(request: str, **parameters) -> list[dict]:
        set_args = [f"--set={name}={value}" for name, value in parameters.items()]
        main(["ask", request, f"--tables={shop}/output", *set_args])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_request


def location_args(root) -> list[str]:
    return [f"--{name}={root}/{name}" for name in ("input", "output", "state")]


def test_totals(ask):
    metrics = {row["id"]: row["value"] for row in ask("totals", day="2024-03-01")}
    assert metrics == {"dau": 2, "new_mid": 1, "order_amount": 60}
    assert [row["value"] for row in ask("totals", day="2020-01-01")] == [0, 0, 0]


def test_hourly_metrics(ask):
    hourly_zeros = {f"{hour:02d}": 0 for hour in range(24)}
    expected_dau = {
        "yesterday": hourly_zeros | {"12": 1},
        "today": hourly_zeros | {"12": 1, "13": 1},
    }
    assert ask("hourly", figure="dau", day="2024-03-01") == [expected_dau]
    assert ask("hourly", figure="order_amount", day="2024-03-02") == [
        {"yesterday": hourly_zeros | {"12": 60}, "today": hourly_zeros}
    ]


def test_ranking_range_includes_start_and_excludes_end(ask):
    def get_ranking(end: str) -> list[tuple]:
        return [
            (row["tm_name"], row["amount"])
            for row in ask("trademarks", start="2024-03-01_12:00:00", end=end)
        ]

    assert get_ranking("2024-03-01_12:00:05") == [("a:b", 18)]
    assert get_ranking("2024-03-01_12:00:06") == [("a:b", 18), (None, 12)]


def test_province_totals_and_search(ask):
    (province,) = ask("provinces", day="2024-03-01")
    assert [
        province[name] for name in ("province_name", "order_count", "units", "amount")
    ] == ["North", 1, 4, 30]
    assert [
        row["sku_name"] for row in ask("search", day="2024-03-01", keyword="LAMP")
    ] == ["Desk Lamp"]
    (order_line,) = ask("search", day="2024-03-01", page=2, size=1)
    assert (order_line["sku_name"], order_line["total"]) == ("Kettle", 2)


def test_buyer_shares(ask):
    shares = {
        row["name"]: (row["value"], row["share"])
        for row in ask("buyers", day="2024-03-01", keyword="kettle")
    }
    assert shares == {"男": (1, 1), "20岁及以下": (1, 1)}


def test_output_is_truncated_only_by_explicit_row_limit(spark, tmp_path, capsys):
    feeds_dir = write_feeds(
        tmp_path,
        start_log=[start(day, "device", day * SECONDS_PER_DAY) for day in range(150)],
    )
    for options, expected_count, expect_warning in (
        ([], 150, False),
        (["--rows=150"], 150, False),
        (["--rows=20"], 20, True),
    ):
        main(["query", "active_and_new_devices", f"--input={feeds_dir}", *options])
        captured = capsys.readouterr()
        assert (len(captured.out.splitlines()), "more than" in captured.err) == (
            expected_count,
            expect_warning,
        )


def test_job_accepts_parameters(spark, shop):
    main(
        [
            "run",
            "replay",
            *location_args(shop),
            "--set=feed=app_log",
            '--set=positions={"0": 1}',
        ]
    )
    assert [
        row.seq
        for row in Feeds(spark, f"{shop}/output/feeds").read("app_log").collect()
    ] == [2]


def test_query_writes_full_result_regardless_of_row_limit(spark, shop, tmp_path):
    main(
        [
            "query",
            "active_and_new_devices",
            f"--input={shop}/input",
            f"--to={tmp_path}/result",
            "--rows=1",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 2


def test_job_resumes_after_table_compaction(spark, tmp_path, capsys):
    def sync(seq: int) -> None:
        write_feeds(tmp_path / "input", spu_info=[make_message(seq, id=seq % 2)])
        main(["run", "sync_spu_info", *location_args(tmp_path)])

    sync(1)
    sync(2)
    main(["compact", "dim_spu", f"--tables={tmp_path}/output"])
    assert len(capsys.readouterr().out.splitlines()) == 2
    sync(3)
    assert sorted(
        row.seq
        for row in TABLES["dim_spu"].at(spark, f"{tmp_path}/output").read().collect()
    ) == [2, 3]


def test_list_shows_all_jobs_tables_and_queries(capsys):
    main(["list"])
    listed_names = {
        line.split()[0].rstrip(":") for line in capsys.readouterr().out.splitlines()
    }
    assert listed_names >= {*JOBS, *TABLES, *QUERIES}


@pytest.mark.parametrize(
    ("parameters", "complaint"),
    [
        ({}, "missing parameters: day"),
        ({"day": "soon"}, "yyyy-MM-dd"),
        ({"date": "2024-03-01"}, "unknown parameter"),
    ],
)
def test_invalid_parameters_exit_with_error_message(ask, capsys, parameters, complaint):
    with pytest.raises(SystemExit, match="2"):
        ask("totals", **parameters)
    assert complaint in capsys.readouterr().err


def test_missing_tables_directory_fails_instead_of_returning_zeros(
    spark, tmp_path, capsys
):
    with pytest.raises(SystemExit, match="2"):
        main(["ask", "totals", f"--tables={tmp_path}/mistyped", "--set=day=2024-03-01"])
    assert "no tables at" in capsys.readouterr().err
