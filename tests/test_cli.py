"""End-to-end CLI tests that chain jobs, each reading the previous job's output."""

import pyarrow.parquet as pq
import pytest

from lakeworks.cli import main
from lakeworks.plans.retail.sql import RETAIL_KPI_APP
from lakeworks.plans.rides.sql import RIDE_TABLES_PUBLISH
from lakeworks.sources.parquet import read_table, table_path
from lakeworks.workspace import make_unique_name
from tests.support.builders import assert_rows, collect_rows, make_messages_df
from tests.support.comparison import assert_matches_sql


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that expands ``@`` to a temp directory and returns the report, if any."""

    def run_command(command):
        report_path = tmp_path / make_unique_name("report")
        main(
            [*command.replace("@", f"{tmp_path}/").split(), "--save", str(report_path)],
            spark,
        )
        return spark.read.parquet(str(report_path)) if report_path.exists() else None

    return run_command


def test_retail_app_restart_is_idempotent(data, run, capsys):
    topic = f"{data['sf0.001']}/invoice_messages.parquet"
    for _ in range(2):
        run(
            f"retail kpi_app {topic} @output @checkpoints --start earliest --every once"
        )
    assert_matches_sql(run("retail reconcile @output"), RETAIL_KPI_APP, data["sf0.001"])
    assert capsys.readouterr().out.count("total_cost") == 1


def test_query_accepts_parameters_as_cli_options(data, run):
    forecast_df = run(
        f"query atm_cash_forecast {data['sf0.001']} --first-date 2023-06-01 --days 2"
    )
    assert {str(day) for day, in collect_rows(forecast_df, "forecast_date")} == {
        "2023-06-01",
        "2023-06-02",
    }


def test_conversion_queries_use_given_page_and_button_ids(spark, run, tmp_path):
    page_view = {"page_id": "cart", "is_page_view": "Yes"}
    button_click = {"page_id": "cart", "button_id": "pay", "is_button_click": "Yes"}
    clicks_df = make_messages_df(
        spark, page_view, page_view, button_click, button_click | {"button_id": "back"}
    )
    clicks_df.write.parquet(table_path(tmp_path, "click_messages"))
    id_options = "--page-id cart --button-id pay"
    assert_rows(run(f"query conversion_overall @ {id_options}"), [(2, 1, 0.5)])
    assert_rows(
        run(f"query conversion_per_customer @ {id_options}"), [(None, 2, 1, 0.5)]
    )
    assert_rows(
        run(f"query button_click_through @ {id_options}"),
        [("cart", "pay", 2, 1, 1, 0.5)],
    )


def test_report_prints_all_rows_unless_limited(spark, data, run, capsys):
    command = f"query tips_per_day {data['sf0.001']}"
    num_days = run(command).count()
    for option, expected_row_count in (("", num_days), ("--rows 5", 5)):
        main(f"{command} {option}".split(), spark)
        assert len(capsys.readouterr().out.splitlines()) == 1 + expected_row_count
    assert num_days > 100


# Each case lists commands to run in order and an output directory that must then contain rows.
SHORT_COMMAND_SEQUENCES = [
    (["atm infer_types @atm_extract", "atm validate @atm_extract @out @bad"], "out"),
    (["atm add_extract @atm_extract @out --load-id first"], "out/fact_atm_trans"),
    (["rides count_daily @booking_extract @out --single-file"], "out"),
    (
        [
            "rides create_store @booking_extract @out",
            "rides merge_changes {changes} @out",
        ],
        "out",
    ),
    (["rides stream_earnings {changes} @out @state --every once"], "out/earnings"),
    (["clicks deduplicate {clicks} @out @bad @state --every once"], "out"),
    (["clicks sessions {clicks} @out @state --every once"], "out"),
    (["clicks hourly_conversion {clicks} @out @state --every once"], "out"),
    (
        [
            "clicks watch_visits {clicks} @out @state --every once",
            "clicks finish_visits @out",
        ],
        "out/abandoned",
    ),
    (
        ["clicks report_abandoned {clicks} @out @state --every once --wait-minutes 2"],
        "out",
    ),
    (
        [
            "clicks land {clicks} @landed @state --every once",
            "clicks compact @landed @out",
        ],
        "out",
    ),
    (
        [
            "retail alerts {invoices} @out @state --every once --start earliest --factor 1.5"
        ],
        "out",
    ),
    (
        [
            "retail kpi_feed {invoices} @out @state --every once --start earliest --by-country"
        ],
        "out",
    ),
    (["retail country_totals {invoices} @out @state --every once"], "out/totals"),
    (["retail report {invoices} 2024-04-01T12:00 @out --minutes 30"], "out/by_country"),
    (
        [
            "retail create_archive {archive} @out",
            "retail merge_archive {invoices} @out",
        ],
        "out",
    ),
]


@pytest.mark.parametrize(
    ("lines", "output"),
    SHORT_COMMAND_SEQUENCES,
    ids=[commands[-1].split()[1] for commands, _ in SHORT_COMMAND_SEQUENCES],
)
def test_command_writes_non_empty_output(spark, data, run, tmp_path, lines, output):
    data_dir = data["sf0.001"]
    for extract_name in ("atm_extract", "booking_extract"):
        csv_lines = pq.read_table(table_path(data_dir, extract_name))[
            "line_text"
        ].to_pylist()
        (tmp_path / extract_name).write_text("\n".join(csv_lines), encoding="utf-8")
    input_paths = {
        "changes": table_path(data_dir, "booking_updates"),
        "clicks": table_path(data_dir, "click_messages"),
        "invoices": table_path(data_dir, "invoice_messages"),
        "archive": table_path(data_dir, "invoice_archive"),
    }
    for command in lines:
        run(command.format(**input_paths))
    file_format = next((tmp_path / output).rglob("part-*")).suffix.lstrip(".")
    output_df = spark.read.load(
        str(tmp_path / output), file_format, recursiveFileLookup=True
    )
    assert not output_df.isEmpty()
