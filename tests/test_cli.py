import pytest

from shopstrata.cli import main
from shopstrata.queries.sales_sql import ELIGIBILITY_FUNNEL, MONTHLY_SALES
from shopstrata.schema import sales_schema
from shopstrata.sources.tables import read_table
from shopstrata.streaming.sales import MonthlySales
from tests.comparing import assert_matches_sql, read_current_version
from tests.odd_tables import sales_rows, write_rows


def test_analyse_writes_query_result(spark, small_data, tmp_path):
    main(["analyse", "eligibility_funnel", small_data, str(tmp_path)])
    assert_matches_sql(
        read_current_version(spark, tmp_path), ELIGIBILITY_FUNNEL, small_data
    )


def test_stream_monthly_processes_available_landing_files(spark, odd_data, tmp_path):
    write_rows(tmp_path / "landing" / "sales.parquet", sales_rows(), sales_schema())
    main(["stream-monthly", str(tmp_path / "landing"), str(tmp_path / "job")])
    assert_matches_sql(
        MonthlySales(spark, str(tmp_path / "job")).monthly(), MONTHLY_SALES, odd_data
    )


@pytest.mark.parametrize(
    ("arguments", "shown"),
    [
        (["--help"], "stream-scores"),
        (["run", "--help"], "--latent-size"),
        (["analyse", "--help"], "segment_migration"),
    ],
)
def test_help(capsys, arguments, shown):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 0 and shown in capsys.readouterr().out
