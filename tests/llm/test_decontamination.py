"""Test template matching on synthetic questions, and on the sample corpus against an n-gram baseline."""

import random
import re

import pyarrow as pa
import pytest

from skillgrade.llm.decontamination import (
    benchmark_contamination,
    find_benchmark_matches,
    find_contamination,
)
from skillgrade.operators import joins
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_random_text,
    table,
    build_rows_with_edge_cases,
)
from tests.support import get_physical_plan

QUESTION_TEMPLATE = "{} walks {} {} to the old market and {} walks {} {} to the lake, so how much further does {} walk than {}?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Mara", 3, "miles", "Ivo", 5, "miles", "Ivo", "Mara"
)
PASSAGE = generate_random_text(random.Random(7), 40)
SHORT_QUESTION = "which planet has the longest night"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, PASSAGE),
    (2, PASSAGE),
    (3, SHORT_QUESTION),
    (4, None),
    (5, "yes"),
    (9, ORIGINAL_QUESTION),
    (None, ""),
]

CONTAMINATED_CASES = {
    "verbatim": (ORIGINAL_QUESTION, 1, False),
    "upper case": (ORIGINAL_QUESTION.upper(), 1, False),
    "lower case and other spacing": (
        ORIGINAL_QUESTION.lower().replace(" ", " -\n"),
        1,
        False,
    ),
    "title case": (ORIGINAL_QUESTION.title(), 1, False),
    "other values": (
        QUESTION_TEMPLATE.format(
            "Émile", "1,200.5", "km", "Noor", "twelve", "km", "Noor", "Émile"
        ),
        1,
        True,
    ),
    "thirteen words of an item": (" ".join(PASSAGE.split()[11:24]), 2, False),
    "short item": (SHORT_QUESTION, 3, False),
    "item of one word": ("Yes!", 5, False),
}
CLEAN_CASES = {
    "one name becomes two": QUESTION_TEMPLATE.format(
        "Ana", 4, "km", "Bo", 9, "km", "Cy", "Di"
    ),
    "two names become one": QUESTION_TEMPLATE.format(
        "Ana", 4, "km", "Ana", 9, "km", "Ana", "Ana"
    ),
    "a name where a number was": QUESTION_TEMPLATE.format(
        "Ana", "Bo", "Cy", 4, "Di", "Ed", 5, 6
    ),
    "twelve words of an item": " ".join(PASSAGE.split()[11:23]),
}


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    cases = [
        *(text for text, _, _ in CONTAMINATED_CASES.values()),
        *CLEAN_CASES.values(),
    ]
    padded_texts = {
        10 * case
        + offset: f"{generate_random_text(rng, offset)} {text} {generate_random_text(rng, offset % 2 * 30)}"
        for case, text in enumerate(cases)
        for offset in range(5)
    }
    return (
        padded_texts
        | dict(enumerate(EDGE_CASE_TEXTS, 900))
        | {999: f"{generate_random_text(rng, 100_000)} {PASSAGE}"}
    )


@pytest.fixture(scope="module")
def verdicts(spark, texts):
    return collect_by_doc_id(
        find_contamination(
            create_documents_df(spark, build_rows_with_edge_cases(texts)),
            create_benchmark_df(spark),
        )
    )


@pytest.mark.parametrize("case, name", list(enumerate(CONTAMINATED_CASES)))
def test_detects_contamination_at_every_offset(verdicts, case, name):
    for row in (verdicts[10 * case + offset] for offset in range(5)):
        assert (row["contaminated"], row["item_id"], row["reparameterised"]) == (
            True,
            *CONTAMINATED_CASES[name][1:],
        )


@pytest.mark.parametrize(
    "case, name", list(enumerate(CLEAN_CASES, len(CONTAMINATED_CASES)))
)
def test_does_not_flag_near_misses(verdicts, case, name):
    assert not any(verdicts[10 * case + offset]["contaminated"] for offset in range(5))


def test_detects_reparameterised_questions_with_many_slots(spark):
    train_template = (
        "A train travels {} km in {} hours. How many km does it travel in {} hours?"
    )
    run_template = "{} runs {} km in {} minutes. How many km in {} minutes?"
    convert_template = "Convert {} km to miles and {} kg to pounds"
    series_template = (
        "first read {} {} {} {} {} then add them to {} {} {} {} {} and stop there"
    )
    items = [
        train_template.format(120, 2, 5),
        run_template.format("Tom", 5, 20, 60),
        convert_template.format(5, 3),
        series_template.format(*range(10)),
    ]
    cases = [
        (train_template.format(300, 4, 7), 0, 1.0),
        (run_template.format("Noor", 8, 30, 90), 1, 1.0),
        (convert_template.format(12, 40), 2, 1.0),
        (" ".join(series_template.format(*range(20, 30)).split()[2:-3]), 3, 14 / 19),
        ("Noor runs 8 km in 30 minutes. How many miles in 2 hours?", None, 0.0),
        (" ".join(map(str, range(50, 80))), None, 0.0),
        ("This is New York", None, 0.0),
    ]
    rng, texts, expected = random.Random(9), {}, {}
    for case, (text, *expected_match) in enumerate(cases):
        for offset in range(5):
            texts[10 * case + offset] = (
                f"{generate_random_text(rng, offset)} {text} {generate_random_text(rng, offset % 2 * 30)}"
            )
            expected[10 * case + offset] = expected_match
    benchmark_df = create_benchmark_df(
        spark, enumerate([*items, "Who is Ada Lovelace"])
    )
    actual = collect_by_doc_id(
        find_contamination(create_documents_df(spark, texts.items()), benchmark_df)
    )
    assert sum(row["reparameterised"] for row in actual.values()) == 20
    assert {
        doc_id: [row["item_id"], row["coverage"]] for doc_id, row in actual.items()
    } == expected


def test_slots_match_full_names_and_numbers(spark):
    apples_template = "{} has {} apples and buys {} more apples at the market. How many apples does {} have now?"
    pens_template = "A shop sells {} pens for {} dollars and {} books for {} dollars. What does a pen cost?"
    cjk_template = "小明有{}个苹果，又买了{}个，现在一共有多少个苹果？"
    items = [
        apples_template.format("Tom", 5, 3, "Tom"),
        pens_template.format(2, 6, 2, 10),
        "Which planet has the longest night?",
    ]
    items += [
        cjk_template.format(5, 3),
        "Define osmosis.",
        f"find the mean of {list(range(20))} and round it down",
    ]
    cases = {
        apples_template.format("Mary Ann", "twenty five", 9, "Mary Ann"): (
            0,
            True,
            True,
        ),
        apples_template.format("Exercise Four: Little Ana", 7, 9, "Ana"): (
            0,
            True,
            True,
        ),
        apples_template.format("Mary Ann", 7, 9, "Jo Beth"): None,
        pens_template.format(3, 9, 4, 20): (1, True, False),
        pens_template.format(3, 9, 3, 20): (1, True, True),
        "Our planet has the longest night in June": None,
        f"请回答{cjk_template.format(5, 3)}谢谢": (3, False, True),
        cjk_template.format(70, 12): (3, True, True),
        "First, define osmosis; then rest.": (4, False, True),
        "Explain osmosis.": None,
        "find the mean of 7": None,
    }
    actual = find_benchmark_matches(
        create_documents_df(spark, enumerate(cases)),
        create_benchmark_df(spark, enumerate(items)),
    ).collect()
    assert sorted(actual) == [
        (doc_id, case[0], 1.0, *case[1:])
        for doc_id, case in enumerate(cases.values())
        if case
    ]


def test_random_substitutions_match_regex_baseline(spark):
    rng = random.Random(10)
    values = {
        "N": ["Ana", "Bo Li", "Cy", "Di Van Ek"],
        "D": ["4", "0.5", "forty two"],
        "U": ["km", "hours", "%"],
    }
    patterns = {
        kind: "|".join(map(re.escape, options)) for kind, options in values.items()
    }

    def fill_template(parts: list[str], slots: list[str]) -> str:
        return " ".join(f"{slot} {part}" for slot, part in zip(slots, parts))

    def matches_template(
        text: str, parts: list[str], kinds: list[str], slots: list[str]
    ) -> bool:
        match = re.search(
            fill_template(parts, [f"({patterns[kind]})" for kind in kinds]), text
        )
        substitutions = {
            sub
            for sub in zip(kinds, slots, match.groups() if match else ())
            if sub[0] != "D"
        }
        names = [new for kind, _, new in substitutions if kind == "N"]
        return (
            bool(match)
            and len({old for _, old, _ in substitutions}) == len(substitutions)
            and len(set(names)) == len(names)
        )

    items, texts = [], []
    for _ in range(30):
        kinds = rng.choices("NNDU", k=3)
        items.append(
            (
                [f"x{generate_random_text(rng, n)}" for n in (1, 2, 1)],
                kinds,
                [rng.choice(values[kind]) for kind in kinds],
            )
        )
        for _ in range(15):
            slots = [
                rng.choice(values[rng.choice([kind] * 9 + ["D"])]) for kind in kinds
            ]
            texts.append(
                f"{generate_random_text(rng, rng.randrange(6))} {fill_template(items[-1][0], slots)} {generate_random_text(rng, 3)}"
            )
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if matches_template(text, *item)
    ]
    benchmark_df = create_benchmark_df(
        spark, enumerate(fill_template(parts, slots) for parts, _, slots in items)
    )
    matches_df = find_benchmark_matches(
        create_documents_df(spark, enumerate(texts)), benchmark_df
    ).select("doc_id", "item_id")
    assert sorted(matches_df.collect()) == expected and 100 < len(expected) < 350


def test_handles_edge_case_rows(verdicts, texts):
    assert set(verdicts) == set(texts)
    assert (
        verdicts[0]["n_items"],
        verdicts[999]["n_items"],
        verdicts[999]["coverage"],
    ) == (2, 1, 1.0)
    assert all(
        list(verdicts[doc_id].values())[1:] == [False, 0, None, 0.0, False]
        for doc_id in range(900, 907)
    )


def test_results_are_unchanged_without_broadcast_join(
    spark, texts, verdicts, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    assert (
        collect_by_doc_id(
            find_contamination(
                create_documents_df(spark, texts.items()), create_benchmark_df(spark)
            )
        )
        == verdicts
    )


def test_sample_corpus_matches_ngram_baseline_without_python_workers(spark, medium_dir):
    def extract_ngrams(text: str) -> set[tuple]:
        tokens = re.findall(r"\w+", text.lower())
        return {tuple(tokens[i : i + 13]) for i in range(len(tokens) - 12)}

    docs, items = (
        spark.read.parquet(f"{medium_dir}/{name}.parquet").collect()
        for name in ("documents", "benchmark")
    )
    benchmark_ngrams = set().union(*(extract_ngrams(item.text) for item in items))
    result_df = benchmark_contamination(spark, medium_dir)
    flagged_ids = {row.doc_id for row in result_df.collect() if row.contaminated}
    assert (
        flagged_ids
        == {doc.doc_id for doc in docs if extract_ngrams(doc.text) & benchmark_ngrams}
        != set()
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(result_df)
    )


def test_handles_empty_tables(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark)
        ).collect()
        == []
    )
    assert (
        not find_contamination(
            create_documents_df(spark, [(1, ORIGINAL_QUESTION)]),
            create_benchmark_df(spark, []),
        )
        .first()
        .contaminated
    )
