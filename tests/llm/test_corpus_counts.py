from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedmill.llm.batches import unique_with_inverse, stable_argsort
from feedmill.llm.corpus_counts import BlockPartitioner, map_with_corpus_counts
from feedmill.llm.words import TokenizedTexts


class WordCounter:
    """Reports a block's row count and the highest corpus-wide count among its words."""

    def __init__(self, documents: pa.Table, texts: pa.Array):
        words = TokenizedTexts(texts)
        self._rows = len(documents)
        self.keys = words.hashes()
        self.counts = np.bincount(words.codes)

    def result(self, corpus_counts: np.ndarray) -> pa.Table:
        return pa.table(
            {"rows": [self._rows], "commonest": [corpus_counts.max(initial=0)]}
        )


def test_block_assignment_is_independent_of_row_order_and_batching():
    rng = np.random.default_rng(0)
    hashes = rng.choice(rng.integers(-(2**63), 2**63 - 1, 40), 500)

    def count_assignments(n_batches: int) -> Counter:
        partitioner = BlockPartitioner(16, task_no=3)
        shuffled = rng.permutation(hashes)
        blocks = [
            partitioner.deal(batch) for batch in np.array_split(shuffled, n_batches)
        ]
        return Counter(zip(shuffled, np.concatenate(blocks)))

    assert count_assignments(1) == count_assignments(7) == count_assignments(600)


def test_tasks_assign_duplicates_to_different_blocks():
    blocks = [
        BlockPartitioner(10_000, task_no).deal(np.full(5, 77)) for task_no in range(50)
    ]
    assert len(np.unique(blocks)) > 180


def test_skewed_input_yields_balanced_blocks_and_exact_counts(spark):
    documents_df = spark.range(0, 6000, numPartitions=3).selectExpr(
        "if(id % 2 = 0, NULL, id) AS doc_id",
        "if(id % 2 = 0, 'again', 'word' || id) AS text",
    )
    blocks_df = map_with_corpus_counts(
        documents_df, WordCounter, "rows long, commonest long", 6, 20_000
    )
    block_sizes, max_word_counts = zip(*blocks_df.collect())
    assert sum(block_sizes) == 6000 and max(block_sizes) < 600
    assert max(max_word_counts) == 3000

    final_plan = (
        blocks_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("ArrowEvalPython") == final_plan.count("deal(") == 1


@pytest.mark.parametrize("size", [0, 1, 1024, 5000])
@pytest.mark.parametrize("bits", [0, 3, 48, 64])
def test_bit_packed_argsort_and_unique_match_numpy(size, bits):
    rng = np.random.default_rng(0)
    values = rng.choice(rng.integers(0, 2**bits, 300, np.uint64), size)
    assert np.array_equal(stable_argsort(values), np.argsort(values, kind="stable"))
    for actual, expected in zip(
        unique_with_inverse(values), np.unique(values, return_inverse=True)
    ):
        assert np.array_equal(actual, expected)
