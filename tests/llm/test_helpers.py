"""Tests for the array, tokenization and page serialization helpers shared by all operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from leadlight.llm import pages
from leadlight.llm.arrays import merge_intervals, stable_argsort
from leadlight.llm.corpus import iter_chunks, skew_join_aggregate, bloom_might_contain
from leadlight.llm.words import WordCache, TokenizedWords, hashes_of
from tests.llm.brute_force import find_marked_intervals
from tests.support import settings as session_settings

no_deadline = settings(deadline=None)


@no_deadline
@given(st.lists(st.text("ab é\t\n\x00\x0c", max_size=12).map(str.encode), max_size=6))
def test_tokenization_matches_bytes_split(texts):
    words = TokenizedWords(texts)
    vocabulary, ids = words.encode()
    decoded = vocabulary.take(ids).to_pylist()
    assert [
        decoded[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
    ] == [t.split() for t in texts]


@no_deadline
@given(st.lists(st.integers(0, 2**64 - 1)), st.lists(st.binary(max_size=9), min_size=1))
def test_page_serialization_round_trips(numbers, values):
    integers, strings = pages.unpack_page(
        pages.pack(np.array(numbers, np.uint64), pa.array(values, pa.binary())[1:])
    )
    assert integers.view(np.uint64).tolist() == numbers
    assert strings.to_pylist() == values[1:]


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(1, 5))))
def test_merge_intervals_returns_maximal_covered_runs(intervals):
    covered = np.zeros((3, 30), bool)
    for row_index, start, length in intervals:
        covered[row_index, start : start + length] = True
    row_index, start, length = np.array(intervals, np.int64).reshape(-1, 3).T
    expected = [
        (row, run["start"], run["stop"])
        for row in range(3)
        for run in find_marked_intervals(covered[row])
    ]
    assert list(zip(*merge_intervals(row_index, start, start + length))) == expected


@no_deadline
@given(st.lists(st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1)))
def test_stable_argsort_matches_builtin_sort(keys):
    assert stable_argsort(np.array(keys, np.uint64)).tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )


def test_single_byte_difference_changes_word_hash():
    words = [
        b"\0" * prefix_len + b"\1" + b"\0" * suffix_len
        for prefix_len in range(40)
        for suffix_len in range(12)
    ]
    hashes = TokenizedWords(words).hashes()
    assert (
        len(set(hashes)) == len(words) and (hashes == hashes_of(pa.array(words))).all()
    )


def test_encode_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        TokenizedWords, "hashes", lambda words: np.zeros(len(words.starts), np.uint64)
    )
    vocabulary, ids = TokenizedWords([b"colliding conflicting colliding"]).encode()
    assert vocabulary.take(ids).to_pylist() == [
        b"colliding",
        b"conflicting",
        b"colliding",
    ]


def test_iter_chunks_preserves_rows_and_stays_near_target_size():
    values = [b"x" * size for size in (10, 5000, 0, 0, 300, 400, 500, 10)]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": values})], 1000)
    ]
    assert sum(chunks, []) == values
    assert all(sum(map(len, chunk[:-1])) <= 1000 for chunk in chunks)


def test_word_cache_computes_each_word_once():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words) or list(map(len, words)), pa.int32()
    )
    assert cache(pa.array([b"a", b""])).to_pylist() == [1, 0]
    assert cache(pa.array([b"", b"ccc", b"a"])).to_pylist() == [0, 3, 1]
    assert sorted(cache_misses) == [b"", b"a", b"ccc"]


def test_word_cache_handles_overflow_and_hash_collisions(monkeypatch):
    monkeypatch.setattr("leadlight.llm.words._CACHE_BYTES", 2000)
    monkeypatch.setattr(
        "leadlight.llm.words.hashes_of", lambda words: hashes_of(words) % np.uint64(50)
    )
    cache = WordCache(lambda words: [word.upper() for word in words], pa.binary())
    for start in (0, 60, 10, 100, 0):
        vocabulary = [b"w%d" % i for i in range(start, start + 90)]
        assert cache(pa.array(vocabulary)).to_pylist() == [
            word.upper() for word in vocabulary
        ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    matched_ids = (
        spark.range(100_000)
        .filter(bloom_might_contain(spark.range(0, 100_000, 50), "id"))
        .toArrow()["id"]
        .to_numpy()
    )
    assert (matched_ids % 50 == 0).sum() == 2000 and len(matched_ids) < 5000


def test_skew_join_aggregate_splits_hot_key(spark, large_data_plans):
    skewed_df = spark.range(300_000, numPartitions=8).selectExpr(
        "IF(id % 20 = 0, id, 0) AS key", "xxhash64(id) AS value"
    )
    aqe_size_configs = [
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ]
    with session_settings(
        spark, {f"spark.sql.adaptive.{name}": "100k" for name in aqe_size_configs}
    ):
        joined_df = skew_join_aggregate(
            skewed_df, skewed_df.groupBy("key").count(), "key"
        )
        assert joined_df.toArrow().num_rows == 300_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
