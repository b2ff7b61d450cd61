"""Tests that the Bloom filter avoids shuffling most rows without changing results. All texts are synthetic."""

import pytest

from bidyard.llm.corpus import pack_rows_with_key, exclude_documents
from bidyard.llm.decontamination import drop_contaminated
from bidyard.llm.sieve import bloom_prefilter
from bidyard.operators.joins import Lookup
from bidyard.runtime import BROADCAST_BYTES, create_local_dataframe, session_setting
from tests.llm.corpora import (
    documents,
    in_order,
    make_edge_case_rows,
    collect_sorted_rows,
    text,
)


@pytest.mark.parametrize(
    ("limit", "least_cleared"), [(12_000, 18_900), (1_600, 15_000), (1_000, 0), (0, 0)]
)
def test_prefilter_has_no_false_negatives_and_prunes_most_non_matches(
    spark, limit, least_cleared
):
    with session_setting(spark, BROADCAST_BYTES, str(limit)):
        split_dfs = bloom_prefilter(
            spark.range(20_000), Lookup.store(spark.range(0, 20_000, 20), ["id"])
        )
    unmatched_ids, candidate_ids = (
        [row.id for row in df.collect()] for df in split_dfs
    )
    assert sorted(unmatched_ids + candidate_ids) == list(range(20_000))
    assert (
        all(row_id % 20 for row_id in unmatched_ids)
        and len(unmatched_ids) >= least_cleared
    )


def test_excludes_exactly_the_rejected_rows_including_edge_cases(spark):
    rows = [
        *make_edge_case_rows(),
        *((doc_id, text(doc_id, 5)) for doc_id in range(400)),
    ]
    docs_df = documents(spark, rows)
    with session_setting(spark, BROADCAST_BYTES, "500"):
        filtered_df = exclude_documents(
            docs_df, pack_rows_with_key(docs_df.filter("coalesce(doc_id, 0) % 3 = 0"))
        )
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == in_order(
        row for row in rows if (row[0] or 0) % 3
    )


def test_drops_all_contaminated_rows_when_too_large_to_broadcast(spark):
    item_text = text("exam", 30)
    clean_rows = [
        *make_edge_case_rows(),
        *((doc_id, text(doc_id, 40)) for doc_id in range(100)),
    ]
    contaminated_rows = [
        (doc_id, f"{text(doc_id, 40)} {item_text}")
        for doc_id in [None, *range(90, 130)]
    ]
    benchmark_df = create_local_dataframe(
        spark, [(1, item_text)], "item_id long, text string"
    )
    with session_setting(spark, BROADCAST_BYTES, "1000"):
        clean_df = drop_contaminated(
            documents(spark, clean_rows + contaminated_rows), benchmark_df
        )
    assert collect_sorted_rows(clean_df, "doc_id", "text") == in_order(clean_rows)
