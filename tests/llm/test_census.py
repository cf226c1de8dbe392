"""Tests for the multi-hop shuffle that routes fingerprints to their buckets in very large corpora."""

import numpy as np
import pytest

from tallybridge.llm.census import DuplicateFinder
from tallybridge.llm.jaccard import jaccard_join
from tallybridge.llm.parcels import DEFAULT_FANOUT, FANOUT_CONF_KEY, ShuffleRoute
from tallybridge.llm.substrings import remove_repeated_passages
from tallybridge.llm.suffixes import remove_repeated_bytes
from tallybridge.llm.texts import mix64
from tallybridge.session import checkpoint
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import documents, make_corpus_with_duplicates

ROWS = make_corpus_with_duplicates(seed=7)


def session_with_fanout(spark, fanout):
    session = spark.newSession()
    session.conf.set(FANOUT_CONF_KEY, str(fanout))
    return session


@pytest.fixture(scope="module")
def relayed(spark):
    """Documents spread over so many partitions that common passages only become frequent at intermediate hops."""
    docs_df = checkpoint(
        documents(session_with_fanout(spark, 2), ROWS).repartition(24, "doc_id")
    )
    assert DuplicateFinder(docs_df).route.n_hops == 3
    return docs_df


@pytest.mark.parametrize(
    "n_buckets, n_hops",
    [(1, 1), (DEFAULT_FANOUT, 1), (DEFAULT_FANOUT + 1, 2), (10**8, 2)],
)
def test_route_uses_fewest_hops_to_reach_all_buckets(spark, n_buckets, n_hops):
    route = ShuffleRoute.to(spark, n_buckets)
    assert (
        route.n_hops == n_hops
        and route.fanout <= DEFAULT_FANOUT
        and route.fanout**n_hops >= n_buckets
    )
    records = np.arange(1, 50_000)
    assert len(route.send(records, mix64(records))["parcel"]) <= route.fanout


def test_skewed_fingerprint_is_fully_counted_without_forming_a_single_group(spark):
    def constant_fingerprint(column):
        row_indices = np.arange(len(column))
        return (
            row_indices,
            np.zeros_like(row_indices),
            np.full(len(row_indices), 7, np.uint64),
        )

    def summarize_groups(duplicates):
        ids = [
            group_ids.tolist()
            for group_ids in np.split(duplicates.marks["doc_id"], duplicates.starts)[1:]
        ]
        return {"total": duplicates.totals, "ids": ids}

    docs_df = (
        session_with_fanout(spark, 2)
        .range(0, 160, numPartitions=32)
        .selectExpr("id AS doc_id", "'same' AS text")
    )
    groups = (
        DuplicateFinder(docs_df)
        .repeats(constant_fingerprint, summarize_groups, "total long, ids array<long>")
        .collect()
    )
    assert sum(group.total for group in groups) == 160
    assert max(len(group.ids) for group in groups) <= 80
    assert {
        doc_id for group in groups for doc_id in group.ids if doc_id > min(group.ids)
    } == set(range(1, 160))


def test_multi_hop_jaccard_join_matches_brute_force(relayed):
    result_df = jaccard_join(relayed, 4, 0.85).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )
    assert_same_rows(result_df, brute_force.cluster_by_jaccard(ROWS, 4, 0.85))


def test_multi_hop_remove_repeated_bytes_matches_brute_force(relayed):
    result_df = remove_repeated_bytes(relayed).select(
        "doc_id", "n_bytes", "n_removed", "removed_spans", "kept_bytes"
    )
    assert_same_rows(result_df, brute_force.repeated_bytes(ROWS, 100))


def test_multi_hop_remove_repeated_passages_matches_brute_force(relayed):
    result_df = remove_repeated_passages(relayed, 5).select(
        "doc_id", "n_words", "n_removed", "removed_spans", "kept_text"
    )
    assert_same_rows(result_df, brute_force.repeated_passages(ROWS, 5))
