"""Compare spelling variant grouping with a pure-Python reference implementation. All words are synthetic."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skillgrade.llm.frequency_trie import LeafWordIndex, WordBuffer, WordTrie
from skillgrade.llm.spelling_variants import (
    _compute_branch_boundaries,
    _route_to_branches,
    group_variants,
    find_one_edit_pairs,
    word_occurrences,
)
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, table


def are_spelling_variants(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def reference_variant_groups(counts: Counter, min_letters: int = 7) -> list[tuple]:
    """Compute the expected rows using symmetric deletes: words one edit apart match after at most one deletion each."""
    counts = {
        word: n for word, n in counts.items() if len(word) >= min_letters and n >= 2
    }
    deletion_index = defaultdict(set)
    neighbours = defaultdict(set)
    for word in counts:
        for i in range(len(word) + 1):
            deletion_index[word[:i] + word[i + 1 :]].add(word)
    for a, b in {
        pair for words in deletion_index.values() for pair in permutations(words, 2)
    }:
        if are_spelling_variants(a, b):
            neighbours[a].add(b)
    top_neighbours = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbours.items()
        if counts[form] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return [
        (
            word,
            preferred_forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(preferred_forms.get(word)),
        )
        for word, n in sorted(counts.items())
    ]


def create_words_df(spark, counts: Counter):
    return table(spark, [(word,) for word in counts.elements()], word=pa.string())


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@settings(max_examples=150, deadline=None)
@given(
    st.sets(st.text("abnoé😀", min_size=1, max_size=5), max_size=120),
    st.sampled_from([1, 2, 13]),
)
def test_trie_one_edit_pairs_match_brute_force(words, n_groups):
    words = sorted(words)
    word_array = pa.array(words, pa.string())
    actual = {
        tuple(sorted((words[a], words[b])))
        for a, b in zip(*WordTrie(word_array, n_groups).near(word_array))
    }
    assert actual == {
        pair for pair in combinations(words, 2) if are_spelling_variants(*pair)
    }


@pytest.mark.parametrize("search", [{}, {"n_groups": 3, "branch_words": 60}])
def test_variant_groups_match_reference(spark, search):
    rng = random.Random(5)
    random_words = (
        "".join(rng.choices("abné", k=rng.randint(6, 8))) for _ in range(1500)
    )
    counts = Counter({word: rng.choice([1, 2, 2, 3, 25]) for word in random_words})
    chained_words = {
        "kkkkkkkkk": 2,
        "kkkkkkkkx": 20,
        "kkkkkkkxx": 200,
        "kkkkkkxxx": 2000,
        "kkkkkxxx": 20_000,
    }
    tied_words = {"mmmmmmmm": 2, "mmmmmmm😀": 20, "mmmmmmm\uffee": 20}
    # Cover letter counts that overflow a byte, and words far longer than the rest.
    long_words = {
        "z" * 255: 2,
        "z" * 256: 20,
        "z" * 512: 2,
        "yz" * 2000: 20,
        "yz" * 1000 + "z" + "yz" * 1000: 2,
    }
    counts.update(chained_words | tied_words | long_words)
    actual = rows(
        group_variants(
            create_words_df(spark, counts + Counter({None: 3, "": 3})), **search
        )
    )
    assert actual == reference_variant_groups(counts)
    rows_by_word = {row[0]: row for row in actual}
    assert rows_by_word["kkkkkkkkk"] == ("kkkkkkkkk", "kkkkkkkkx", "kkkkkxxx", 2, 1, 20)
    assert (
        rows_by_word["mmmmmmmm"][1] == "mmmmmmm\uffee"
        and rows_by_word["z" * 255][1] == "z" * 256
    )


def test_anagram_leaf_is_split_across_branches_and_avoids_all_pairs_comparison(spark):
    anagrams = ["".join(letters) for letters in permutations("abcdefg")]
    counts = Counter(dict.fromkeys([*anagrams, "abcdef", "abcdefgh", "gfedcbx"], 2))
    words_df = table(spark, counts.items(), word=pa.string(), n=pa.int64())
    neighbour_counts = Counter(
        word
        for pair in find_one_edit_pairs(words_df, branch_words=500).collect()
        for word in (pair.word, pair.other)
    )
    assert neighbour_counts == {
        row[0]: row[4] for row in reference_variant_groups(counts, 1) if row[4]
    }

    routed = pa.Table.from_batches(
        _route_to_branches(
            _compute_branch_boundaries(words_df, 13, 10),
            words_df.select("word", "n").toArrow().to_batches(),
        )
    )
    assert (
        max(
            Counter(
                row["branch"] for row in routed.to_pylist() if not row["is_visitor"]
            ).values()
        )
        < 800
    )

    word_buffer = WordBuffer(pa.array(anagrams))
    word_indices = np.arange(len(anagrams))
    leaf_ids = np.zeros(len(anagrams), np.int64)
    candidate_batches = LeafWordIndex(word_buffer, word_indices, leaf_ids).candidates(
        word_buffer, word_indices, leaf_ids, 0
    )
    assert sum(
        len(query_indices) for query_indices, _ in candidate_batches
    ) <= 10 * len(anagrams)


def test_word_occurrences_handles_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "Mixed-CASE wörter×ÉCOLE x1y", "long" * 50_000]
    docs_df = create_documents_df(
        spark, [*enumerate(texts), (3, "one"), (None, "without an id")]
    )
    expected = [
        (doc_id, word.encode().lower().decode())
        for doc_id, text in [*enumerate(texts), (3, "one")]
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]
    assert rows(word_occurrences(docs_df)) == sorted(expected)
    assert rows(word_occurrences(docs_df, 4)) == sorted(
        row for row in expected if len(row[1]) >= 4
    )


def test_empty_input_isolated_word_and_invalid_dominance(spark):
    assert rows(group_variants(word_occurrences(create_documents_df(spark, [])))) == []
    assert rows(group_variants(create_words_df(spark, Counter(solitary=2)))) == [
        ("solitary", None, "solitary", 2, 0, None)
    ]
    with pytest.raises(ValueError, match="dominance"):
        group_variants(create_words_df(spark, Counter()), dominance=1)
