"""Tests for patience diff and line-level deduplication across documents."""

from itertools import combinations, pairwise
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.line_dedup import dedup_lines
from starloom.llm.patience import find_common_blocks, find_blocks_by_min_weight
from tests.llm.support import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    collect_dicts,
)
from tests.support import collect_sorted_rows


@settings(database=None, deadline=None)
@given(st.text("abcdef"), st.text("abcdef"))
def test_common_blocks_match_in_order_and_exist_when_inputs_overlap(left, right):
    blocks = find_common_blocks(left, right)
    assert all(left[a : a + n] == right[b : b + n] for a, b, n in blocks)
    assert all(a + n <= c and b + n <= d for (a, b, n), (c, d, _) in pairwise(blocks))
    assert bool(blocks) == bool(set(left) & set(right))


def test_alignment_anchors_on_unique_lines_and_extends_to_repeated_lines():
    assert find_common_blocks("x}}A}B}y", "}A}B}}z") == [(2, 0, 5)]
    assert find_common_blocks("CDEAB", "ABCDE") == [(0, 2, 3)]


@settings(database=None, deadline=None)
@given(st.text("abcdef"), st.text("abcdef"), st.integers(1, 4))
def test_weighted_blocks_are_disjoint_shared_and_meet_min_weight(
    left, right, min_weight
):
    blocks = find_blocks_by_min_weight(left, right, [1] * len(left), min_weight)
    assert all(
        end - start >= min_weight and left[start:end] in right for start, end in blocks
    )
    assert all(end <= start for (_, end), (start, _) in pairwise(blocks))
    if min_weight == 1:
        assert sum(end - start for start, end in blocks) == sum(
            item in right for item in left
        )


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from(["ABC", "DEFG", "HIJ", "KLMNO", "x"])))
def test_finds_reordered_and_repeated_blocks(fragments):
    text = "".join(fragments)
    blocks = find_blocks_by_min_weight(text, "ABC-DEFG-HIJKLMNO", [1] * len(text), 3)
    assert "".join(text[start:end] for start, end in blocks) == text.replace("x", "")


def test_removes_reordered_paragraphs_from_later_document(spark):
    first, second, third, unique = (random_text(Random(seed), 15) for seed in range(4))
    menu = ["Home", "News", "About"]
    texts = [
        [first, second, third, *menu],
        [*menu, third, unique, second, first, third],
    ]
    result = dedup_lines(documents(spark, enumerate(map("\n".join, texts))))
    remaining = [
        text.split("\n")
        for _, text in collect_sorted_rows(result.select("doc_id", "text"))
    ]
    assert remaining == [texts[0], [*menu, unique]]


@pytest.mark.usefixtures("many_tasks")
def test_keeps_common_blocks_only_in_first_document(spark):
    rng = Random(7)
    unique = [random_text(rng, 15) for _ in range(400)]
    poem = [random_text(rng, 3) for _ in range(8)]
    poem[3] = ""
    footer = random_text(rng, 15)
    cases = [
        ([unique[0], *poem, "Share this"], None),
        ([unique[1], "Share this", unique[2]], None),
        (
            [unique[3], *(f"  {line}\r" for line in poem), unique[4]],
            [unique[3], unique[4]],
        ),
        ([unique[2], unique[5], unique[0], unique[5]], [unique[5], unique[5]]),
        ([unique[6], footer], None),
        *(([line, *poem, footer], [line]) for line in unique[7:]),
    ]
    rows = [(n, "\n".join(lines)) for n, (lines, _) in enumerate(cases)]
    result = sorted(
        collect_dicts(dedup_lines(documents(spark, rows))),
        key=lambda row: row["doc_id"],
    )
    assert [row["text"].split("\n") for row in result] == [
        remaining or lines for lines, remaining in cases
    ]
    assert [row["n_removed_lines"] for row in result[:6]] == [0, 0, 8, 2, 0, 9]
    assert [tuple(block.values()) for block in result[3]["blocks"]] == [
        (0, 1, 1),
        (2, 3, 0),
    ]


def test_preserves_edge_case_rows_except_duplicate_with_null_id(spark):
    rows = [row[:2] for row in edge_case_rows()]
    long_text, duplicate_text = rows[4][1], rows[9][1]
    result = dedup_lines(documents(spark, [*rows, (5, f"new\n{long_text}")]))
    expected = [(None, "") if row == (None, duplicate_text) else row for row in rows]
    assert collect_sorted_rows(result.select("doc_id", "text")) == sort_rows(
        [*expected, (5, "new")]
    )


def test_handles_long_documents_overlapping_thousands_of_others(spark):
    rng = Random(21)
    lines = [random_text(rng, 18) for _ in range(6000)]
    long_text = "\n".join(lines[:3000])
    rows = [
        (0, long_text),
        *enumerate(lines, 1),
        (9999, "\n".join(["Digest", *lines[3000:]])),
    ]
    result = collect_sorted_rows(
        dedup_lines(documents(spark, rows)).select("doc_id", "text")
    )
    assert [text for _, text in result] == [
        long_text,
        *[""] * 3000,
        *lines[3000:],
        "Digest",
    ]


def dedup_lines_brute_force(texts, min_chars=50):
    """Remove every run of lines that has at least `min_chars` characters and occurs in an earlier text."""
    seen, deduped_texts = set(), []
    for lines in texts:
        spans = combinations(range(len(lines) + 1), 2)
        runs = {(start, end): tuple(lines[start:end]) for start, end in spans}
        runs = {
            span: run for span, run in runs.items() if sum(map(len, run)) >= min_chars
        }
        removed = {n for span, run in runs.items() if run in seen for n in range(*span)}
        deduped_texts.append(
            "\n".join(line for n, line in enumerate(lines) if n not in removed)
        )
        seen.update(runs.values())
    return deduped_texts


def run_line_dedup(spark, texts, min_chars=50):
    """Return the deduplicated texts, asserting each removed block meets `min_chars` and occurs in its source."""
    docs = documents(spark, enumerate(map("\n".join, texts)))
    result = sorted(
        collect_dicts(dedup_lines(docs, min_chars)), key=lambda row: row["doc_id"]
    )
    for row in result:
        removed = set()
        for start, end, source_id in (block.values() for block in row["blocks"]):
            run = texts[row["doc_id"]][start:end]
            assert source_id < row["doc_id"] and sum(map(len, run)) >= min_chars
            assert "\n".join(["", *run, ""]) in "\n".join(["", *texts[source_id], ""])
            removed.update(range(start, end))
        assert row["n_removed_lines"] == len(removed)
    return [row["text"] for row in result]


def test_removes_block_whose_lines_first_appeared_separately(spark):
    a, b = "a" * 30, "b" * 30
    texts = [[a, "x"], [b, "y"], *[[a, b]] * 4]
    deduped_texts = run_line_dedup(spark, texts)
    assert deduped_texts == dedup_lines_brute_force(texts)
    assert deduped_texts[2:] == [f"{a}\n{b}", "", "", ""]


def test_removes_block_whose_lines_also_align_elsewhere(spark):
    a, b = "a" * 30, "b" * 30
    assert run_line_dedup(spark, [[a, "x", a, b], [a, b]])[1] == ""


def test_removes_short_lines_repeated_with_long_line_first_seen_alone(spark):
    long_line = "a" * 60
    texts = [[long_line], *[["Home", long_line]] * 2, *[[long_line, "Share"]] * 2]
    assert run_line_dedup(spark, texts) == [long_line, "Home", "", "Share", ""]


@pytest.mark.parametrize("min_chars", [1, 50, 120])
def test_line_dedup_matches_brute_force(spark, min_chars):
    rng = Random(min_chars)
    lines = ["", *(letter * n for letter in "abc" for n in (1, 12, 25, 30, 49, 50))]
    texts = [rng.choices(lines, k=rng.randint(1, 20)) for _ in range(300)]
    assert run_line_dedup(spark, texts, min_chars) == dedup_lines_brute_force(
        texts, min_chars
    )


def test_removes_block_found_at_any_offset_in_long_earlier_document(spark):
    texts = []
    for offset in (127, 300, 383, 600, 998):
        heading = f"heading {offset}".ljust(30, ".")
        common = f"common {offset}".ljust(30, ".")
        long_doc = [f"{offset}:{n}" for n in range(1000)]
        long_doc[3], long_doc[offset : offset + 2] = heading, [heading, common]
        texts += [long_doc, *[[common]] * 3, [heading, common]]
    expected = ["" if len(lines) == 2 else "\n".join(lines) for lines in texts]
    assert run_line_dedup(spark, texts) == expected


def test_removes_block_spanning_many_blank_lines(spark):
    blanks = [""] * 1000
    block = [*blanks, "a" * 30, *blanks, "b" * 30, *blanks]
    texts = [["one", *block, "two"], ["three", "four", *block, "five"]]
    assert run_line_dedup(spark, texts) == ["\n".join(texts[0]), "three\nfour\nfive"]
