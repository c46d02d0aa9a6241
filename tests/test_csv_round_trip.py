"""Logs written as CSV come back exactly."""

from learnflow.session import run_dir
from learnflow.sources.csv_io import read_csv_log, write_csv_log


def test_every_text_survives(spark):
    texts = ["", None, '""', '"', 'a "b", c', " viewed ", "line\nbreak\r\nend", "é \\ \\\" x", ",", "\t"]
    rows = [(i, t, 5) for i, t in enumerate(texts)]
    for columns in ({"user_id": "long", "action": "string", "timestamp": "long"}, {"user_id": "long", "submission_status": "string", "timestamp": "long"}):
        df = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in columns.items()))
        path = run_dir(spark, "csv")
        write_csv_log(df, path)
        assert sorted(map(tuple, read_csv_log(spark, path, columns).collect())) == rows
