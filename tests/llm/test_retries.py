"""Tests that results are unchanged when tasks fail after emitting rows and are retried, as on executor loss."""

import pytest

from bidyard.llm.jaccard_join import group_similar
from bidyard.llm.packing import chunk_documents, pack
from bidyard.llm.storage import workspace
from bidyard.llm.substring_dedup import remove_repeats
from bidyard.llm.tokenizing import default_tokenizer
from bidyard.sources import files
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_words,
    collect_sorted_rows,
)
from tests.support import fail_first_task_attempt


def packed(table):
    return pack(chunk_documents(table, default_tokenizer()))


@pytest.mark.parametrize("operator", [group_similar, remove_repeats, packed])
def test_task_retries_do_not_change_results(spark, operator):
    docs_df = documents(
        spark,
        [
            (n, " ".join(apply_random_edits(generate_words(n % 9, 120), n, n % 3)))
            for n in range(40)
        ],
    )
    assert collect_sorted_rows(
        operator(fail_first_task_attempt(docs_df))
    ) == collect_sorted_rows(operator(docs_df))


def test_workspace_is_cleaned_up_after_failure(spark):
    with pytest.raises(RuntimeError), workspace(spark) as ws:
        assert ws.store(spark.range(3)).count() == 3
        raise RuntimeError("stopped for the test")
    assert not files.exists(spark, ws.folder)
