"""Line removal against a search of all lines, on small made-up texts with odd ones among them."""

from __future__ import annotations

import random

import pytest

from turnaround.llm import repeated_lines

rng = random.Random(11)
SCHEMA = "doc_id long, text string, place int, digest string, version long, kept string"
BLANKS = " \t\n\x0b\x0c\r"
LOWER = str.maketrans(repeated_lines.UPPER, repeated_lines.LOWER)


def plain(texts: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, str]]:
    """The rule line by line, in memory."""
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    lines = {i: (text or "").split("\n") for i, text in texts}
    held: dict[str, set[int]] = {}
    for i, own in lines.items():
        for line in own:
            held.setdefault(key(line), set()).add(i)
    out = {}
    for i, own in lines.items():
        left = [x for x in own if len(key(x)) < 20 or len(held[key(x)]) < 3 or max(held[key(x)]) == i]
        out[i] = (len(own), len(own) - len(left), "\n".join(left))
    return out


def made_up_texts() -> list[tuple[int, str | None]]:
    shared = [f"shared line number {i} of them all" for i in range(12)] + ["ÉCOLE des Beaux-Arts, Paris", "short one"]
    forms = [str, str.upper, lambda s: f"\t {s}\x0b ", lambda s: f" {s}"]
    texts = [None, "", "\n\n", "\n".join(shared * 3), "\n".join(["the same line twice over"] * 2)]
    for _ in range(60):
        own = [rng.choice(forms)(line) for line in rng.choices(shared, k=rng.randrange(6))]
        texts.append("\n".join([*own, f"a line of its own: {rng.random()}", ""]))
    return [(i * 7 - 50, text) for i, text in enumerate([*texts, "very long " * 50_000, "the same line twice over"])]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


def found(rows):
    return {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept"]) for r in rows.collect()}


def frame(spark, texts):
    return spark.createDataFrame([(i, text, 1, "x", 2, "y") for i, text in texts], SCHEMA)


def test_equals_a_search_of_all_lines(spark, texts):
    assert found(repeated_lines.without_repeated_lines(frame(spark, texts))) == plain(texts)


def test_without_broadcast_of_frequent_lines(spark, texts, monkeypatch):
    monkeypatch.setattr(repeated_lines, "FREQUENT", 0)
    assert found(repeated_lines.without_repeated_lines(frame(spark, texts))) == plain(texts)


def test_later_documents_know_earlier_lines(spark, texts, scratch_dir):
    first, second = texts[::2], texts[1::2]
    repeated_lines.without_repeated_lines(frame(spark, first), folder=scratch_dir)
    later = found(repeated_lines.without_repeated_lines(frame(spark, second), folder=scratch_dir))
    assert later == {i: row for i, row in plain(texts).items() if i in later} and len(later) == len(second)


def test_runs_are_merged_level_by_level(spark, scratch_dir):
    runs = repeated_lines.LineRuns(spark, scratch_dir)
    for batch in range(10):
        runs.add(spark.createDataFrame([(bytes([n]), batch) for n in range(batch, 12)], "digest binary, doc_id long"))
    assert [run[:2] for run in runs.runs()] == [(0, 8), (9, 9)]
    assert {(r["digest"][0], r["last_id"]) for r in runs.repeated().collect()} == {(n, min(n, 9)) for n in range(2, 12)}
    runs.close()


def test_repeated_rows_missing_ids_and_no_rows(spark):
    line = "a line that all of these rows share"
    rows = spark.createDataFrame([(1, line), (1, line), (1, f"{line}\nmore"), (2, line), (None, line)], "doc_id long, text string")
    kept = repeated_lines.without_repeated_lines(rows)
    assert all(r["n_dropped"] == 0 for r in kept.collect()) and kept.count() == 5
    more = repeated_lines.without_repeated_lines(rows.union(spark.createDataFrame([(3, line)], "doc_id long, text string")))
    assert sorted((r["doc_id"] or 0, r["kept"]) for r in more.collect()) == [(0, ""), (1, ""), (1, ""), (1, "more"), (2, ""), (3, line)]
    assert repeated_lines.without_repeated_lines(rows.limit(0)).count() == 0
