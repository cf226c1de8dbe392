"""Fixtures shared by the corpus operator tests."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def empty_corpus(small_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in (
        "documents",
        "embeddings",
        "pages",
        "benchmark",
        "labels",
        "conversations",
    ):
        pq.write_table(
            pq.read_table(f"{small_data}/{name}.parquet")[:0],
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
