import json

from helpers import fresh_dir

from shoplens.__main__ import main


def test_chain_command_runs_and_resumes(spark, small, capsys):
    out = fresh_dir()
    main(["chain", "--input", small, "--output", out])
    first = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert set(first) == {"category_fix", "rich_sales", "monthly_sales"}
    assert spark.read.parquet(first["monthly_sales"]).count() > 0
    main(["chain", "--input", small, "--output", out])
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1]) == first
