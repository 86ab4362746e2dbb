import os
import sys

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from pyspark.sql import SparkSession

    ck = str(tmp_path_factory.mktemp("checkpoints"))
    s = (SparkSession.builder.master("local[4]").appName("crawlframe-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.checkpoint.dir", ck)
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(ck)
    from crawlframe.session import ship_package

    ship_package(s)
    yield s
    s.stop()


def duck(root: str):
    import duckdb

    con = duckdb.connect()
    for t in ["url_index", "cdx_lines", "warc_records", "lang_samples", "stop_words"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def _norm(v):
    import numbers

    import pandas as pd

    if v is None:
        return None
    if not isinstance(v, (list, tuple, dict)) and not hasattr(v, "__len__") or isinstance(v, str):
        try:
            if pd.isna(v):
                return None
        except (TypeError, ValueError):
            pass
    if isinstance(v, bool):
        return v
    if isinstance(v, numbers.Integral):
        return int(v)
    if isinstance(v, numbers.Real):
        f = float(v)
        return int(f) if f.is_integer() else round(f, 9)
    if hasattr(v, "isoformat"):
        return str(v)[:19]
    return v if isinstance(v, str) else str(v)


def rows_of(pdf):
    out = [tuple(_norm(v) for v in rec) for rec in pdf.itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))
