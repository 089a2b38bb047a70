"""Tests for dropping lines whose template recurs across documents. Log lines, names and addresses are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.support import write_data_dir, documents, generate_text
from tests.support import assert_same_rows
from tremorgrid.llm import line_parsing
from tremorgrid.llm.line_templates import drop_template_lines, template_line_report
from tremorgrid.llm.queries import documents_without_boilerplate, line_dedup


def common(a: tuple, b: tuple) -> int:
    return sum(left == right for left, right in zip(a, b))


def are_similar(a: tuple, b: tuple) -> bool:
    return (
        len(a) == len(b) and a[:2] == b[:2] and 10 * common(a, b) >= max(6 * len(a), 40)
    )


def have_similar_suffixes(a: tuple, b: tuple) -> bool:
    return len(a) == len(b) and len(a[2:]) - common(a[2:], b[2:]) < len(a) // 10


def brute_force_dropped_lines(
    texts: list[str], min_documents: int, keep_first: bool
) -> list[tuple]:
    """Return the expected ``(doc_id, dropped line numbers)`` pair for each text."""

    def parse_line(line: str) -> tuple:
        masked = tuple(
            None if re.search(r"[\d@]|://", token) else token for token in line.split()
        )
        return masked if any(masked) else tuple(line.split())

    lines = [
        (doc_id, line_no, parse_line(line))
        for doc_id, text in enumerate(texts)
        for line_no, line in enumerate(text.split("\n"))
    ]
    distinct_lines = {tokens for *_, tokens in lines if tokens}
    support = Counter(
        (len(tokens), tokens[:2], *field)
        for tokens in distinct_lines
        for field in enumerate(tokens)
    )

    def extract_template(tokens: tuple) -> tuple:
        counts = [
            support[len(tokens), tokens[:2], *field] for field in enumerate(tokens)
        ]
        min_support = sorted(counts, reverse=True)[
            : max(math.ceil(len(tokens) * 6 / 10), 4)
        ][-1]
        return tuple(
            token if count >= min_support else ...
            for token, count in zip(tokens, counts)
        )

    docs_by_template = defaultdict(set)
    docs_by_line = defaultdict(set)
    for doc_id, _, tokens in lines:
        if tokens:
            docs_by_template[extract_template(tokens)].add(doc_id)
            docs_by_line[tokens].add(doc_id)
    recurring = {
        template: min(doc_ids)
        for template, doc_ids in docs_by_template.items()
        if len(doc_ids) >= min_documents
    }
    patterns = recurring | {
        line: recurring[extract_template(line)]
        for line in docs_by_line
        if len(docs_by_line[line]) >= min_documents
    }

    def find_first_doc(tokens: tuple) -> int | None:
        matches = [
            (-common(tokens, pattern), first_doc)
            for pattern, first_doc in patterns.items()
            if are_similar(tokens, pattern)
        ]
        return recurring.get(
            extract_template(tokens), min(matches, default=(0, None))[1]
        )

    dropped = [[] for _ in texts]
    for doc_id, line_no, tokens in lines:
        if tokens and (first_doc := find_first_doc(tokens)) is not None:
            dropped[doc_id] += [line_no] * (not keep_first or doc_id != first_doc)
        elif any(
            have_similar_suffixes(tokens, line)
            for line in docs_by_line
            if len(docs_by_line[line]) >= min_documents
        ):
            dropped[doc_id].append(line_no)
    return list(enumerate(dropped))


def test_generalises_variable_fields_and_preserves_prose(spark, tmp_path):
    names = "ann bob cem dua eli".split()
    topics = "travel garden music chess bread".split()
    bodies = [
        f"{generate_text(n, 30)}\n\n{n}\n"
        + "Seen in four documents.\n" * 3 * (n > 0)
        + "." * n
        for n in range(5)
    ]
    texts = [
        f"Posted by {name} on the {topic} forum\n{body}\n10.0.0.{n}  sent {name}@example.org to http://{topic}.test\r"
        for n, (name, topic, body) in enumerate(zip(names, topics, bodies))
    ]
    same_leaf_line = "Posted by hand, a letter takes weeks"
    result_df = line_dedup(spark, write_data_dir(tmp_path, [*texts, same_leaf_line]))
    expected = [(doc_id, body, 2) for doc_id, body in enumerate(bodies)] + [
        (5, same_leaf_line, 0)
    ]
    assert_same_rows(result_df.select("doc_id", "text", "n_dropped"), expected)
    cleaned_df = documents_without_boilerplate(spark, str(tmp_path))
    assert_same_rows(
        cleaned_df,
        [(doc_id, text, None, None, len(text)) for doc_id, text, _ in expected],
    )


@pytest.mark.parametrize("keep_first", [False, True])
def test_large_leaf_matches_brute_force(cluster, keep_first):
    rng = random.Random(3)

    def generate_line() -> str:
        length = rng.choice([0, 1, 3, 6, 6, 11])
        tokens = rng.choices(
            ["a", "b", "c", "d", "e7", "f:g"], [9, 4, 2, 1, 1, 1], k=length
        )
        return " ".join(["same", "leaf"] * rng.randint(0, 1) + tokens)

    texts = ["\n".join(generate_line() for _ in range(5)) for _ in range(80)]
    result_df = template_line_report(documents(cluster, texts), 3, keep_first).select(
        "doc_id", "dropped_lines"
    )
    assert_same_rows(result_df, brute_force_dropped_lines(texts, 3, keep_first))


def variants(seed: int, length: int, n_variable: int, count: int) -> list[str]:
    """Generate lines of ``length`` tokens that differ at the same ``n_variable`` random positions after the second."""
    words = generate_text(seed, length).split()
    positions = set(random.Random(seed).sample(range(2, length), n_variable))
    return [
        " ".join(word + "x" * n * (pos in positions) for pos, word in enumerate(words))
        for n in range(count)
    ]


def make_long_line_texts() -> list[str]:
    rng, lines = random.Random(5), []
    for length in range(20, 101):
        lines += variants(
            length, length, rng.randint(1, length // 2), rng.randint(1, 6)
        )
        lines += variants(
            length, length, rng.randint(1, length // 2), rng.randint(0, 2)
        )
    rng.shuffle(lines)
    return ["\n".join(lines[start::60]) for start in range(60)]


@pytest.mark.parametrize("keep_first", [False, True])
def test_long_lines_with_scattered_variable_words_match_brute_force(
    cluster, keep_first
):
    texts = make_long_line_texts()
    result_df = template_line_report(documents(cluster, texts), 3, keep_first).select(
        "doc_id", "dropped_lines"
    )
    assert_same_rows(result_df, brute_force_dropped_lines(texts, 3, keep_first))


def test_drops_near_duplicates_of_frequent_lines_regardless_of_variant_count(spark):
    rng = random.Random(6)
    originals = [
        tuple(generate_text(length, length).split()) for length in (10, 11, 30, 200)
    ]

    def mutate_tokens(tokens: tuple, positions: list[int]) -> tuple:
        return tuple(
            token + rng.choice("xyz") * (pos in positions)
            for pos, token in enumerate(tokens)
        )

    lines = originals * 100 + [
        mutate_tokens(originals[0], [pos]) for pos in range(2, 7)
    ]
    lines += [mutate_tokens(originals[1], [pos]) for pos in range(11)]
    lines += [
        mutate_tokens(line, rng.sample(range(2, len(line)), n))
        for line in originals[2:]
        for n in range(1, 20)
    ]
    lines += [
        (f"{'w' * n}w", *mutate_tokens(originals[3], rng.sample(range(2, 200), n))[1:])
        for n in range(15, 25)
    ]
    lines += [
        (*originals[0][:2], *generate_text(seed, 8).split()) for seed in range(900, 950)
    ]
    result_df = template_line_report(
        documents(spark, [" ".join(tokens) for tokens in lines])
    ).select("doc_id", "n_dropped")
    should_drop = [
        any(
            are_similar(line, o) or 10 * common(line, o) >= 9 * len(line)
            for o in originals
        )
        for line in lines
    ]
    assert_same_rows(result_df, list(enumerate(map(int, should_drop))))


def test_lines_with_different_prefixes_match_brute_force_in_rare_and_frequent_leaves(
    spark,
):
    rng, lines = random.Random(8), []
    for length in (9, 10, 19, 20, 29, 30, 47):
        words = generate_text(length, length).split()
        lines += [" ".join([*words[:4], f"no.{i}", *words[5:]]) for i in range(5)]
        lines += [
            f"busy leaf {generate_text(1000 * length + i, length - 2)}"
            for i in range(5)
        ]
        for n_changes in range(length // 10 + 1):
            for prefix in ("busy leaf", f"rare {'x' * n_changes}leaf"):
                # Put each change in a different ten-token block to leave as few blocks intact as possible.
                positions = {
                    10 * block + rng.randrange(5, 10)
                    for block in rng.sample(range(length // 10), n_changes)
                }
                tokens = [
                    word + "q" * (pos in positions) for pos, word in enumerate(words)
                ]
                lines.append(" ".join([prefix, *tokens[2:4], "12345", *tokens[5:]]))
    expected = brute_force_dropped_lines(lines, 5, False)
    assert {"busy", "rare"} < {
        lines[i].split()[0] for i, dropped in expected if dropped
    }
    assert_same_rows(
        template_line_report(documents(spark, lines)).select("doc_id", "dropped_lines"),
        expected,
    )


def test_counts_lines_by_line_feeds(spark):
    result_df = template_line_report(
        documents(spark, [None, "", "\n", "één", "a\r\nb\n", "ç\n\nş"])
    )
    assert_same_rows(
        result_df.select("doc_id", "n_lines"), list(enumerate([0, 0, 2, 1, 3, 3]))
    )


def test_drops_lines_of_any_length_with_at_least_60_percent_constant_tokens(spark):
    cases = [(20, 8), (25, 11), (100, 40), (105, 43), (5000, 2000), (5005, 2003)]
    texts = [
        "\n".join(lines)
        for lines in zip(
            *(variants(1, length, n_variable, 5) for length, n_variable in cases)
        )
    ]
    result_df = template_line_report(documents(spark, texts)).select(
        "doc_id", "dropped_lines"
    )
    assert_same_rows(result_df, [(doc_id, [0, 2, 4]) for doc_id in range(5)])


def test_leaf_prefilter_false_positives_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(line_parsing, "_SIEVE_WORDS", 1)
    texts = make_long_line_texts()
    result_df = template_line_report(documents(spark, texts)).select(
        "doc_id", "dropped_lines"
    )
    assert_same_rows(result_df, brute_force_dropped_lines(texts, 5, False))


def test_preserves_columns_for_edge_case_rows(spark):
    long_text = generate_text(1, 50_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "repeated row"),
        (3, "repeated row"),
        (None, "menu\nx"),
        (4, "menu"),
        (4, " \n"),
    ]
    input_df = documents(
        spark,
        [
            *rows,
            (5, f"{long_text} ends\ny"),
            (6, f"{long_text} differently"),
            (7, f"{long_text} is longer"),
        ],
    )
    cleaned_df = drop_template_lines(input_df, min_documents=2)
    assert cleaned_df.columns == input_df.columns
    expected = [
        *rows[:4],
        (None, "x"),
        (4, ""),
        (4, " \n"),
        (5, "y"),
        (6, ""),
        (7, f"{long_text} is longer"),
    ]
    assert_same_rows(
        cleaned_df.where("lines = 'extra' AND dropped = 'extra'").select(
            "doc_id", "text"
        ),
        expected,
    )


def test_empty_input(spark):
    assert template_line_report(documents(spark, [])).isEmpty()
