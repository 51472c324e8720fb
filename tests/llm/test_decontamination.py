"""Test MinHash contamination search against brute-force containment over all item-document pairs."""

from feedgauge.llm import decontamination, plans
from tests.builders import frame
from tests.compare import assert_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    intersection_sizes,
    generate_text,
    read_sample_table,
    shingle_set,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(texts, items):
    doc_shingles, item_shingles = (
        {key: shingle_set((text or "").casefold()) for key, text in rows}
        for rows in (texts, items)
    )
    overlaps = intersection_sizes(doc_shingles, item_shingles)
    return [
        (doc_id, item_id, n / len(item_shingles[item_id]))
        for (doc_id, item_id), n in overlaps.items()
        if 4 * n >= 3 * len(item_shingles[item_id])
    ]


def test_finds_all_leaks_in_sample_corpus(spark, data_dir):
    texts = [(row["doc_id"], row["text"]) for row in read_sample_table(data_dir)]
    leaks = brute_force_contamination(
        texts,
        [
            (row["item_id"], row["text"])
            for row in read_sample_table(data_dir, "benchmark")
        ],
    )
    expected = [
        (key, sorted(item_id for doc_id, item_id, _ in leaks if doc_id == key))
        for key, _ in texts
    ]
    assert leaks
    assert_rows(
        plans.benchmark_leaks(spark, data_dir).drop("containment"),
        [(k, bool(v), v) for k, v in expected],
    )


def test_finds_edited_fragmented_and_embedded_items_of_varying_length(spark):
    items = [
        *(
            (size, generate_text(size, size, 10**6))
            for size in (*range(5, 70, 3), 400, 3000)
        ),
        (1, "One"),
        (2, None),
    ]
    words = items[-4][1].split()
    texts = [
        *(
            f"{generate_text(item_id, 300)} {replace_random_words(text, item_id, item_id % 4).upper()} {generate_text(item_id, 40)}"
            for item_id, text in items[:-2]
        ),
        " and so on ".join(
            " ".join(words[start : start + 40]) for start in range(0, 400, 40)
        ),
        f"{generate_text(1, 100_000)} {items[0][1]} {items[9][1]}",
        "One of several",
        *EDGE_CASE_TEXTS,
    ]
    expected = brute_force_contamination(enumerate(texts), items)
    benchmark = frame(spark, items + items[:3], ITEMS_SCHEMA)
    assert 15 < len(expected) < len(items) + 3
    assert_rows(
        decontamination.find_leaks(
            documents(spark, enumerate(texts)), benchmark, block_bytes=12_000
        ),
        expected,
    )


def test_matching_is_case_insensitive_for_non_ascii_text(spark):
    items = [
        "où étè déjà né cet élève très âgé",
        "größe straße für übel maß süß",
        "это один из вопросов нашего теста",
    ]
    texts = [
        *(
            f"{generate_text(item_id, 50)} {item.upper()} {generate_text(item_id, 9)}"
            for item_id, item in enumerate(items)
        ),
        generate_text(7, 50),
    ]
    leaks = decontamination.find_leaks(
        documents(spark, enumerate(texts)), frame(spark, enumerate(items), ITEMS_SCHEMA)
    )
    assert_rows(leaks, [(0, 0, 1.0), (1, 1, 1.0), (2, 2, 1.0)])


def test_handles_null_and_duplicate_ids(spark):
    docs = documents(
        spark,
        [(None, "a b c d e"), (1, "a b c d e f"), (1, "a b c d e f"), (2, "clean")],
    )
    leaks = decontamination.find_leaks(
        docs, frame(spark, [(None, "a b c d e")], ITEMS_SCHEMA)
    )
    assert_rows(leaks, [(None, None, 1.0), (1, None, 1.0), (1, None, 1.0)])
    report = decontamination.build_contamination_report(docs, leaks)
    assert_rows(
        report.select("doc_id", "contaminated"), [(None, True), (1, True), (2, False)]
    )


def test_empty_input_returns_no_leaks(spark):
    for rows, items in ([[], [(1, "a b")]], [[(1, "a b")], []]):
        assert decontamination.find_leaks(
            documents(spark, rows), frame(spark, items, ITEMS_SCHEMA)
        ).isEmpty()
