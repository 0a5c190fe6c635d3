"""Test paragraph deduplication against a brute-force, all-pairs reference."""

import random
import re
from itertools import groupby

import pytest

from skillgrade.llm.paragraph_dedup import (
    ParagraphRules,
    remove_repeated_paragraphs,
    tune_bands,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_similar_pairs,
    collect_by_doc_id,
    create_documents_df,
    apply_random_edits,
    compute_component_ids,
    generate_random_text,
    shingle_set,
    build_rows_with_edge_cases,
)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_lsh_bands_meet_target_recall(threshold):
    n_bands, rows_per_band = tune_bands(threshold, 0.999)
    assert (
        1 - (1 - threshold**rows_per_band) ** n_bands >= 0.999
        and n_bands * rows_per_band <= 64
    )


def test_keeps_first_paragraph_of_each_component(spark):
    rng, lines = random.Random(13), []
    for _ in range(8):
        variants = [generate_random_text(rng, rng.randint(40, 150))]
        for _ in range(40):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randint(0, 3))
            )
        lines += [*variants, *(generate_random_text(rng, 50) for _ in range(10))]
    lines += [lines[0].upper().replace("É", "é").replace("Ñ", "ñ")] * 150
    rng.shuffle(lines)
    paragraphs = {divmod(index, 4): line for index, line in enumerate(lines)}
    component_ids = compute_component_ids(
        paragraphs,
        brute_force_similar_pairs(
            {position: shingle_set(line, 5) for position, line in paragraphs.items()},
            "0.8",
        ),
    )
    texts, expected = {}, {}
    for position, line in paragraphs.items():
        doc_id, title = position[0], f"a short title {position[0]}"
        texts[doc_id] = f"{texts.get(doc_id, title)}\n{line}"
        expected[doc_id] = (
            f"{expected.get(doc_id, title)}\n{line if component_ids[position] == position else ''}"
        )

    whole_paragraph_rules = ParagraphRules(passage_words=5000, excerpt_words=5000)
    result_df = remove_repeated_paragraphs(
        create_documents_df(spark, texts.items()),
        whole_paragraph_rules,
        block_bytes=30_000,
    )
    assert {
        doc_id: row["text"] for doc_id, row in collect_by_doc_id(result_df).items()
    } == expected


def test_removes_embedded_duplicate_passages_and_handles_edge_cases(spark):
    rng = random.Random(14)
    passages = [generate_random_text(rng, 51) for _ in range(30)]
    texts_with_passages = {
        doc_id: f"{generate_random_text(rng, 80)} {passages[doc_id % 30]} {generate_random_text(rng, doc_id % 2 * 80)}"
        for doc_id in range(90)
    }
    clean_texts = {
        doc_id: f"a short notice on page {doc_id}\n{generate_random_text(rng, 200)}"
        for doc_id in range(100, 150)
    }
    clean_texts |= dict(
        enumerate([*EDGE_CASE_TEXTS, generate_random_text(rng, 200_000)], 200)
    )
    result = remove_repeated_paragraphs(
        create_documents_df(
            spark,
            build_rows_with_edge_cases(
                texts_with_passages | clean_texts | {300: clean_texts[100]}
            ),
        )
    ).collect()
    rows_by_id = {row.doc_id: row for row in result}

    assert (
        len(result) == len(texts_with_passages) + len(clean_texts) + 1
        and rows_by_id[300].text == ""
    )
    assert all(
        rows_by_id[doc_id].text == (text or "") and not rows_by_id[doc_id].spans
        for doc_id, text in clean_texts.items()
    )
    for doc_id, text in texts_with_passages.items():
        start = text.encode().index(passages[doc_id % 30].encode())
        end = start + len(passages[doc_id % 30].encode())
        assert [tuple(span) for span in rows_by_id[doc_id].spans] == (
            [(start, end)] if doc_id >= 30 else []
        )


def test_removes_entire_passage_regardless_of_whitespace_and_position(spark):
    rng = random.Random(15)
    words = generate_random_text(rng, 120).split()
    texts = {0: " ".join(words)}
    expected = dict(texts)
    for doc_id in range(1, 300):
        start = rng.choice([0, rng.randrange(70)])
        passage_words = words[start : rng.choice([120, rng.randint(start + 51, 120)])]
        prefix, suffix = rng.choice(
            [
                (f"before{doc_id} ", ""),
                ("", f" after{doc_id}"),
                (f"before{doc_id} ", f" after{doc_id}"),
            ]
        )
        passage = "".join(
            word + rng.choice([" ", "  ", "\t", "\n"]) for word in passage_words
        ).rstrip()
        texts[doc_id], expected[doc_id] = prefix + passage + suffix, prefix + suffix

    exact_match_rules = ParagraphRules(threshold=1)
    result_df = remove_repeated_paragraphs(
        create_documents_df(spark, texts.items()), exact_match_rules, block_bytes=10_000
    )
    assert {
        doc_id: row["text"] for doc_id, row in collect_by_doc_id(result_df).items()
    } == expected


def test_treats_near_duplicate_split_across_short_lines_as_one_paragraph(spark):
    rng = random.Random(16)
    passage = generate_random_text(rng, 27)
    texts = {0: f"{passage} ending"}
    expected = dict(texts)
    for doc_id in range(1, 13):
        words = f"{passage} ending{doc_id}".split()
        wrapped_text = ["\n", "\n\n", "\n \n"][doc_id % 3].join(
            " ".join(words[offset : offset + doc_id]) for offset in range(0, 28, doc_id)
        )
        prefix, suffix = (
            (f"{generate_random_text(rng, 40)}\n", f"\n{generate_random_text(rng, 40)}")
            if doc_id > 6
            else ("", "")
        )
        texts[doc_id], expected[doc_id] = (
            prefix + wrapped_text + suffix,
            prefix + suffix,
        )

    result_df = remove_repeated_paragraphs(create_documents_df(spark, texts.items()))
    assert {
        doc_id: row["text"] for doc_id, row in collect_by_doc_id(result_df).items()
    } == expected


def reference_paragraph_dedup(texts: dict[int, str]) -> dict[int, list[str]]:
    """Return the words retained in each document under the default rules.

    Assumes that no repeated passage within a line is 30 to 50 words long.
    """
    words, paragraph_spans, short_line_spans = (
        {doc_id: text.split() for doc_id, text in texts.items()},
        [],
        [],
    )
    for doc_id, text in texts.items():
        line_matches = re.finditer(r"\S.*", text)
        line_spans = [
            (doc_id, len(text[: line.start()].split()), len(text[: line.end()].split()))
            for line in line_matches
        ]
        for is_long, group in groupby(line_spans, lambda line: line[2] - line[1] >= 20):
            group = list(group)
            paragraph_spans += (
                group if is_long else [(doc_id, group[0][1], group[-1][2])]
            )
            short_line_spans += [] if is_long else group
    shingle_sets = {
        span: shingle_set(" ".join(words[span[0]][span[1] : span[2]]), 5)
        for span in paragraph_spans + short_line_spans
    }
    component_ids, removed_positions, near_duplicate_positions = (
        compute_component_ids(
            shingle_sets, brute_force_similar_pairs(shingle_sets, "0.8")
        ),
        set(),
        set(),
    )
    starts = [
        (doc_id, offset)
        for doc_id, doc_words in words.items()
        for offset in range(len(doc_words) - 50)
    ]
    passages = {
        (doc_id, offset, offset + 51): tuple(words[doc_id][offset : offset + 51])
        for doc_id, offset in starts
    }

    for keys_by_span in (
        {span: component_ids[span] for span in paragraph_spans},
        component_ids,
        passages,
    ):
        first_spans = {}
        ineligible_positions = set(near_duplicate_positions)
        for span, dedup_key in sorted(keys_by_span.items()):
            positions = {(span[0], offset) for offset in range(*span[1:])}
            first_span = first_spans.get(dedup_key)
            if first_span and span[:2] >= first_span[::2]:
                removed_positions |= positions
                near_duplicate_positions |= (
                    positions
                    if shingle_sets.get(span) != shingle_sets.get(first_span)
                    else set()
                )
            elif not first_span and not positions & ineligible_positions:
                first_spans[dedup_key] = span
    return {
        doc_id: [
            word
            for offset, word in enumerate(doc_words)
            if (doc_id, offset) not in removed_positions
        ]
        for doc_id, doc_words in words.items()
    }


def test_default_rules_keep_one_copy_of_duplicated_content(spark):
    rng = random.Random(18)
    base_text, added_passage, trailing_paragraph, boilerplate, short_line = (
        generate_random_text(rng, count) for count in (600, 60, 60, 9, 6)
    )
    multiline_text = "\n".join(generate_random_text(rng, 10) for _ in range(12))
    # Removing the near-duplicates in texts 1 and 5 also removes the first occurrences of the content they add.
    texts = [
        base_text,
        f"{base_text} {added_passage}\n{trailing_paragraph}",
        f"{generate_random_text(rng, 99)} {added_passage} {trailing_paragraph}",
        f"{added_passage} {generate_random_text(rng, 99)}",
    ]
    texts += [
        multiline_text,
        f"{multiline_text}\n{short_line}",
        short_line,
        f"{short_line}\n{generate_random_text(rng, 3)}",
        multiline_text,
    ]
    shared_passages = [
        boilerplate,
        *(
            generate_random_text(rng, rng.choice([1, 4, 19, 20, 25, 70]))
            for _ in range(25)
        ),
    ]
    line_factories = [
        lambda: rng.choice(shared_passages),
        lambda: f"{rng.choice(shared_passages)} w{rng.random()}",
        lambda: f"{generate_random_text(rng, 40)} {rng.choice(shared_passages)} {generate_random_text(rng, 40)}",
    ]
    for text_index in range(80):
        lines = [boilerplate, *(rng.choice(line_factories)() for _ in range(3))]
        texts.append(
            "".join(
                f"{line}\n{text_index}:{line_index}\n"
                for line_index, line in enumerate(lines)
            )
        )

    rows_by_id = collect_by_doc_id(
        remove_repeated_paragraphs(
            create_documents_df(spark, enumerate(texts)), block_bytes=30_000
        )
    )
    assert {
        doc_id: row["text"].split() for doc_id, row in rows_by_id.items()
    } == reference_paragraph_dedup(dict(enumerate(texts)))
    for passage, expected_doc_id in (
        (added_passage, 2),
        (trailing_paragraph, 1),
        (short_line, 6),
        (boilerplate, 9),
    ):
        assert (
            min(doc_id for doc_id, row in rows_by_id.items() if passage in row["text"])
            == expected_doc_id
        )
    assert (
        sum(row["text"].split("\n").count(boilerplate) for row in rows_by_id.values())
        == 1
    )
    removed_bytes = {
        doc_id: list(row.values())[3:7] for doc_id, row in rows_by_id.items()
    }
    assert all(
        sum(removed_bytes[doc_id]) == row["n_bytes"] - len(row["text"].encode())
        for doc_id, row in rows_by_id.items()
    )
    assert [
        [bool(n_bytes) for n_bytes in removed_bytes[doc_id]].index(True)
        for doc_id in (8, 1, 3, 7)
    ] == [0, 1, 2, 3]


def test_empty_table(spark):
    assert remove_repeated_paragraphs(create_documents_df(spark, [])).collect() == []
