from __future__ import annotations

import numpy as np
import pytest

from starmart.llm.substring_dedup import remove_repeated_windows, rolling_hashes
from tests.llm.corpora import to_multiset, make_documents_df, rank, split_words


def brute_force(rows, window):
    """Yield the expected (doc_id, word count, removed positions, kept words) for each row."""

    def enumerate_ngrams(text):
        words = split_words(text)
        return enumerate(zip(*(words[offset:] for offset in range(window))))

    first_occurrence = {}
    for doc_id, text in rows:
        for start, ngram in enumerate_ngrams(text):
            first_occurrence[ngram] = min(
                first_occurrence.get(ngram, (2**64,)), (rank(doc_id), start)
            )
    for doc_id, text in rows:
        duplicate_starts = (
            start
            for start, ngram in enumerate_ngrams(text)
            if first_occurrence[ngram] < (rank(doc_id), start)
        )
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        kept_words = [
            word
            for position, word in enumerate(split_words(text))
            if position not in removed_positions
        ]
        yield doc_id, len(split_words(text)), tuple(sorted(removed_positions)), tuple(
            kept_words
        )


@pytest.mark.parametrize("window", [2, 20])
def test_dedup_matches_brute_force(documents, corpus, window):
    actual = []
    for row in remove_repeated_windows(documents, window).collect():
        bounds = [bound for span in row["removed_spans"] for bound in span]
        assert bounds == sorted(set(bounds)), "spans must be maximal"
        removed_positions = tuple(
            position for span in row["removed_spans"] for position in range(*span)
        )
        assert len(removed_positions) == row["n_removed"]
        actual.append(
            (
                row["doc_id"],
                row["n_words"],
                removed_positions,
                tuple(split_words(row["text"])),
            )
        )
    assert to_multiset(actual) == to_multiset(brute_force(corpus, window))


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, " a b c\n"),
        (2, "x\ta  b c\ny\n\nz "),
        (3, "q a b c"),
        (4, "a b c"),
        (5, None),
    ]
    deduped_df = remove_repeated_windows(make_documents_df(spark, rows), 3)
    expected = [rows[0], (2, "x\ty\n\nz "), (3, "q "), (4, ""), (5, None)]
    assert to_multiset(deduped_df, "doc_id", "text") == to_multiset(expected)


def test_rolling_hashes_match_polynomial_hash_of_each_window():
    tokens = [2**64 - 1, 5, 2**40, 7]
    expected = [
        (a * 31**2 + b * 31 + c) % 2**64 for a, b, c in (tokens[:3], tokens[1:])
    ]
    assert rolling_hashes(np.array(tokens, np.uint64), 3, 31).tolist() == expected
    assert rolling_hashes(np.array(tokens, np.uint64), 9, 31).tolist() == []
