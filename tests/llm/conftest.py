import duckdb
import pytest


@pytest.fixture(scope="session")
def corpus_sql():
    """Runs SQL over the corpus tables of a folder."""
    def run(source, sql):
        con = duckdb.connect()
        for table in ("documents", "benchmark", "embeddings"):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source}/{table}.parquet')")
        return con.execute(sql).fetchdf()
    return run
