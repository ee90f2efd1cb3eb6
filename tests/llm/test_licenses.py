"""Tests for license scanning against a brute-force comparison of every block with every template."""

import itertools
import random
import re

import pytest

from leadlight.llm.license_templates import LICENSE_NOTICES, LICENSE_PHRASES
from leadlight.llm.licenses import WORD_PATTERN, scan_licenses
from tests.llm.corpora import (
    make_corpus_df,
    sort_rows,
    make_edge_case_rows,
    prose,
    collect_sorted_rows,
)
from tests.support import collect_by_key


def split(text):
    return re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def reference_license_scan(doc_id, text, min_containment):
    words = split(text)
    templates = [
        (label, split(license_text))
        for label, license_text in (*LICENSE_PHRASES, *LICENSE_NOTICES)
    ]
    mentions = [
        (offset, label)
        for label, phrase in templates[: len(LICENSE_PHRASES)]
        for offset in range(len(words))
        if words[offset : offset + len(phrase)] == phrase
    ]
    stride = max(len(template) for _, template in templates)
    matches = []
    for start in range(0, max(len(words) - stride, 1), stride):
        block_bigrams = set(itertools.pairwise(words[start : start + 2 * stride + 1]))
        for label, template in templates:
            template_bigrams = set(itertools.pairwise(template))
            if (
                len(block_bigrams & template_bigrams) / len(template_bigrams)
                >= min_containment
            ):
                matches.append(
                    (
                        start,
                        label,
                        len(block_bigrams & template_bigrams) / len(template_bigrams),
                    )
                )
    return (
        doc_id,
        len(words),
        [dict(zip(("word", "label"), mention)) for mention in sorted(mentions)],
        [
            dict(zip(("word", "label", "containment"), match))
            for match in sorted(matches)
        ],
    )


@pytest.mark.parametrize("share", [0.8, 0.5, 1.0])
def test_filtered_join_matches_brute_force_on_corrupted_notices(spark, share):
    rng = random.Random(7)
    rows = make_edge_case_rows(long_words=30_000)
    for doc_id in range(200):
        license_words = [
            word
            for _, text in rng.sample([*LICENSE_PHRASES, *LICENSE_NOTICES], 2)
            for word in text.split()
        ]
        corrupted_words = [
            word if rng.random() > 0.1 else "other" for word in license_words
        ]
        rows.append(
            (
                doc_id,
                f"{prose(rng.randrange(70), doc_id)} {' '.join(corrupted_words)} {prose(doc_id % 40, 0)}",
            )
        )
    result_df = scan_licenses(make_corpus_df(spark, rows), min_containment=share)
    expected = sort_rows(reference_license_scan(*row, share) for row in rows)
    assert (
        collect_sorted_rows(result_df, "doc_id", "n_words", "mentions", "matches")
        == expected
    )


def test_assigns_expected_labels_to_known_examples(spark):
    lines = [
        "Released UNDER the\nMIT-License; cc_by_nc",
        "This work is licensed under the GNU General Public License, version 3.",
        "under the MİT licenses, thunder the mit",
        None,
    ]
    results = collect_by_key(
        scan_licenses(make_corpus_df(spark, list(enumerate(lines)))), "doc_id"
    )
    assert results[0]["mentions"] == [
        {"word": 1, "label": "mit"},
        {"word": 5, "label": "cc-by-nc"},
    ]
    assert [
        (results[doc_id]["labels"], results[doc_id]["score"]) for doc_id in range(4)
    ] == [
        (["cc-by-nc", "mit"], 1.0),
        (["gpl"], 1.0),
        ([], 0.0),
        ([], 0.0),
    ]


def test_empty_corpus_returns_no_rows_and_plan_has_no_python_udfs_or_cross_joins(spark):
    result_df = scan_licenses(make_corpus_df(spark, []))
    assert result_df.count() == 0
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        result_df._jdf.queryExecution().simpleString(),
    )


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(make_corpus_df(spark, []), notices=[("mit", "MIT")])
